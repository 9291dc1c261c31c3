"""Tests for the challenger models and the yearly refit, evaluated on held-out loans."""

from math import log
from statistics import fmean

import pytest

from lendgauge.functions.columns import column_mapping
from lendgauge.plans import experiments
from lendgauge.plans.experiments import (
    COEFFICIENT_TABLE,
    COMPARISON_TABLE,
    PREDICTION_TABLE,
)
from lendgauge.scorecard.challengers import ForestModel, LogisticModel
from lendgauge.scorecard.model import Scorecard
from lendgauge.scorecard.scoring import compute_metric_points, with_scores
from tests import brute_force
from tests.builders import collect_by_key


def assert_calibrated_on_train(predictions, tolerance):
    train = [loan for loan in predictions if loan.split == "train"]
    assert fmean(
        loan.default_probability - loan.is_bad for loan in train
    ) == pytest.approx(0, abs=tolerance)


def test_logistic_predictions_match_stored_coefficients(warehouse, features, fit):
    stored = experiments.store_logistic(
        warehouse, LogisticModel.fit(features, fit.scorecard), features
    )
    coefs = dict(stored.table(COEFFICIENT_TABLE).collect())
    predictions = stored.table(PREDICTION_TABLE).collect()

    log_odds = {loan.loan_id: coefs["intercept"] for loan in predictions}
    for row in compute_metric_points(features, fit.scorecard).collect():
        log_odds[row.loan_id] += coefs[row.metric] * row.points
    assert {
        loan_id: log(p / (1 - p)) for loan_id, _, _, p in predictions
    } == pytest.approx(log_odds)
    assert_calibrated_on_train(predictions, 0.001)
    assert all(
        row.challenger_gini > row.scorecard_gini - 0.02
        for row in stored.table(COMPARISON_TABLE).collect()
    )


def test_holdout_labels_do_not_leak_into_logistic_model(features, fit):
    flipped_df = features.withColumns(
        column_mapping(is_bad="is_bad != (split = 'test')")
    )
    original_model, flipped_model = (
        LogisticModel.fit(loans, fit.scorecard) for loans in (features, flipped_df)
    )
    assert original_model.coefficients == pytest.approx(flipped_model.coefficients)


def test_forest_captures_interaction_missed_by_scorecard(
    warehouse, features, fit, settings
):
    stored = experiments.store_forest(
        warehouse, ForestModel.fit(features, settings.metrics), features, fit.scorecard
    )
    predictions = stored.table(PREDICTION_TABLE).collect()
    held_out = [
        (loan.default_probability, loan.is_bad)
        for loan in predictions
        if loan.split == "test"
    ]
    comparison = collect_by_key(stored.table(COMPARISON_TABLE), "split")["test"]

    assert len(predictions) == features.count()
    assert all(0 <= loan.default_probability <= 1 for loan in predictions)
    assert_calibrated_on_train(predictions, 0.02)
    assert comparison.challenger_gini == pytest.approx(brute_force.gini(held_out))
    assert comparison.challenger_gini > comparison.scorecard_gini + 0.1


def test_rolling_refit_trains_on_prior_years(warehouse, features, fit, settings):
    refits = collect_by_key(
        experiments.rolling_refit(warehouse, features, [1995, 1998, 1999], settings),
        "test_year",
    )
    test_loans = with_scores(
        features.filter("year(loan_date) = 1998"), fit.scorecard
    ).collect()
    calibration = fit.scorecard.calibration

    assert refits[1995] == (1995, 0, 600, None, None, None, None, None, None)
    assert refits[1998].asDict() == {
        "test_year": 1998,
        "n_train": 1800,
        "n_test": 600,
        "kept_metrics": "burden,has_savings",
        "shrink_k": calibration.shrink_k,
        "approve_cutoff": calibration.approve_cutoff,
        "train_gini": calibration.train_gini,
        "test_gini": round(
            brute_force.gini((-loan.score, loan.is_bad) for loan in test_loans), 4
        ),
        "test_approval_rate": round(fmean(loan.approved for loan in test_loans), 4),
    }
    assert (refits[1999].n_train, refits[1999].n_test, refits[1999].test_gini) == (
        2400,
        0,
        None,
    )
    assert (
        Scorecard.from_tables(warehouse.dataset("refits/1998").current().tables())
        == fit.scorecard
    )
