"""Tests that quality gates pass on valid output and that each check detects the defect it targets."""

import pytest

from lendgauge.functions.columns import column_mapping
from lendgauge.functions.literals import create_literal_df
from lendgauge.scorecard import gates, model, scoring


def get_failed_checks(checks):
    return {row.check_name for row in checks.collect() if not row.ok}


@pytest.mark.parametrize(
    ("damage", "expected"),
    [
        ({}, set()),
        ({"is_bad": "split = 'test'"}, {"counts_ok"}),
        ({"min_balance": "if(has_card = 1, null, min_balance)"}, {"nulls_ok"}),
        ({"last_trans_date": "loan_date"}, {"no_leak_ok"}),
        ({"first_trans_date": "date_sub(loan_date, 366)"}, {"no_leak_ok"}),
        ({"months_observed": "12.01d"}, {"months_ok"}),
        ({"penalty_events": "1"}, {"penalty_ok"}),
    ],
)
def test_feature_gate(book, damage, expected):
    assert (
        get_failed_checks(
            gates.check_features(
                book.features.withColumns(column_mapping(**damage)), book.tables["loan"]
            )
        )
        == expected
    )


def test_feature_gate_validates_expected_counts(book):
    expectations = gates.FeatureExpectations(n_rows=book.features.count() + 1)
    assert get_failed_checks(
        gates.check_features(book.features, book.tables["loan"], expectations)
    ) == {"counts_ok"}


@pytest.mark.parametrize(
    ("table", "damage", "expected"),
    [
        (model.WEIGHTS, {}, set()),
        (model.WEIGHTS, {"weight": "weight * 1.01"}, {"weights_sum_ok"}),
        (model.WEIGHTS, {"strength": "0.0994d"}, {"strength_ok"}),
        (model.WEIGHTS, {"metric": "'age_at_loan'"}, {"two_bands_ok", "age_ok"}),
        (model.BANDS, {"bad_rate": "band % 2"}, {"monotonic_ok"}),
        (model.BANDS, {"points": "points - 10"}, {"points_ok"}),
    ],
)
def test_model_gate(fit, table, damage, expected):
    tables = fit.tables()
    assert (
        get_failed_checks(
            gates.check_model(
                tables | {table: tables[table].withColumns(column_mapping(**damage))}
            )
        )
        == expected
    )


def test_empty_model_fails_checks_that_cannot_be_evaluated(fit):
    empty_tables = {name: df.limit(0) for name, df in fit.tables().items()}
    assert get_failed_checks(gates.check_model(empty_tables)) == {
        "weights_sum_ok",
        "params_ok",
        "strength_ok",
        "points_ok",
    }


@pytest.mark.parametrize(
    ("damage", "expected"),
    [
        ({}, set()),
        ({"score": "score + 100"}, {"range_ok", "sum_ok"}),
        ({"is_bad": "not is_bad"}, {"grade_monotonic_ok", "gini_matches_fit_ok"}),
        ({"grade": "'C'"}, {"grade_counts_match_fit_ok"}),
    ],
)
def test_score_gate(features, fit, damage, expected):
    scores = scoring.loan_score(features, fit.scorecard).withColumns(
        column_mapping(**damage)
    )
    points = scoring.compute_metric_points(features, fit.scorecard)
    assert (
        get_failed_checks(gates.check_scores(scores, points, features, fit.scorecard))
        == expected
    )


def test_score_gate_detects_missing_loan(features, fit):
    scores = scoring.loan_score(features, fit.scorecard).filter("loan_id != 2399")
    points = scoring.compute_metric_points(features, fit.scorecard)
    assert "rows_ok" in get_failed_checks(
        gates.check_scores(scores, points, features, fit.scorecard)
    )


def test_grade_summary_is_sorted_skips_empty_grades_and_rounds_half_up(spark):
    outcomes = {"E": (3, 3), "A": (0, 7), "D": (2, 3), "B": (1, 16)}
    loans = [
        ("train", grade, i < n_bad)
        for grade, (n_bad, n) in outcomes.items()
        for i in range(n)
    ]
    scores = create_literal_df(
        spark,
        [*loans, ("test", "C", True)],
        "split string, grade string, is_bad boolean",
    )
    assert gates.train_bad_rate_by_grade(scores.repartition(3)).collect() == [
        ("A:0.0 B:6.3 D:66.7 E:100.0",)
    ]
    assert gates.train_bad_rate_by_grade(scores.filter("split = 'test'")).collect() == [
        (None,)
    ]
