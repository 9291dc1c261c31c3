from fractions import Fraction

import pytest

from lendgauge.errors import NoUsableMetricError
from lendgauge.functions.columns import column_mapping
from lendgauge.functions.literals import create_literal_df
from lendgauge.plans import stages
from lendgauge.scorecard.calibration import TrainingScores
from lendgauge.scorecard.fit import ScorecardFit
from lendgauge.scorecard.model import Band, KeptMetric, Outcomes
from lendgauge.scorecard.settings import Candidate


def calibrate(spark, loans):
    """Calibrate on `(score, is_bad)` pairs, using a single metric whose points equal its value."""
    values = sorted({score for score, _ in loans})
    bands = tuple(
        Band(None if value == values[-1] else float(value), Outcomes(1, 0), value)
        for value in values
    )
    metric = KeptMetric(Candidate("value", "income"), Fraction(1), bands, 0)
    df = create_literal_df(
        spark,
        [(*loan, "train") for loan in loans],
        "value int, is_bad boolean, split string",
    )
    return TrainingScores(df, [metric], (3, 6)).calibration()


def test_fit_keeps_predictive_metrics_and_drops_correlated_or_weak_ones(fit):
    verdicts = {row.metric: row.verdict for row in fit.evidence().collect()}
    assert verdicts == {
        "burden": "kept",
        "echo": "dropped_duplicate",
        "has_savings": "kept",
        "left": "dropped_weak",
        "right": "dropped_weak",
    }


def test_fit_is_independent_of_holdout_labels_and_partitioning(
    features, settings, fit, as_if_large
):
    flipped_df = features.withColumns(
        column_mapping(is_bad="is_bad != (split = 'test')")
    ).repartition(7)
    assert ScorecardFit(flipped_df, settings).scorecard == fit.scorecard


def test_stored_model_round_trips(warehouse, fit):
    assert len(stages.release_fit(warehouse, fit).schemas) == 6
    assert stages.load_scorecard(warehouse) == fit.scorecard


def test_fit_without_usable_metric_preserves_stored_model(
    warehouse, features, settings, fit
):
    stages.release_fit(warehouse, fit)
    with pytest.raises(NoUsableMetricError):
        stages.release_fit(
            warehouse, ScorecardFit(features.filter("not is_bad"), settings)
        )
    assert stages.load_scorecard(warehouse) == fit.scorecard


def test_thresholds_are_midpoints_of_adjacent_scores(spark):
    low_risk = [(90 + i % 10, i % 50 == 0) for i in range(100)]
    high_risk = [(30 + i % 20, i % 5 < 2) for i in range(100)]
    calibration = calibrate(spark, low_risk + high_risk)
    assert calibration.thresholds == {"A": 95.5, "B": 92.5, "C": 69.5, "D": 39.5}
    assert calibration.train_grade_counts == {
        "A": 40,
        "B": 30,
        "C": 30,
        "D": 50,
        "E": 50,
    }
    assert calibration.shrink_k == 3


def test_only_top_score_is_approved_when_best_decile_is_high_risk(spark):
    calibration = calibrate(
        spark, [(score, score in (99, 71)) for score in range(71, 101)]
    )
    assert calibration.thresholds == {"A": 99.5, "B": 99.5, "C": 99.5, "D": 84.5}
