"""Quality gates between pipeline stages.

Each gate returns rows of `check_name`, `observed` and `ok`; the caller decides whether to abort the run. A check
that cannot be evaluated is reported as failed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame

from lendgauge.bank.features import DAYS_IN_100_MONTHS
from lendgauge.bank.ledger import LOOKBACK_DAYS
from lendgauge.functions.arithmetic import to_big_integer, count_sum, rounded_ratio
from lendgauge.functions.columns import aliased_columns
from lendgauge.functions.literals import literal
from lendgauge.operators.shaping import merge_summaries, union_by_name
from lendgauge.scorecard import model
from lendgauge.scorecard.evidence import filter_training_loans
from lendgauge.scorecard.fit import EVIDENCE_DECIMALS, KEPT
from lendgauge.scorecard.scoring import metric_weight_expr
from lendgauge.scorecard.settings import (
    DEFAULT_FIT_SETTINGS,
    GRADES,
    RISKIEST_POINTS,
    SAFEST_POINTS,
    FitSettings,
)
from lendgauge.scorecard.validation import validation_summary

N_PARAMETERS = 15
WEIGHT_TOLERANCE = 0.001
SCORE_TOLERANCE = 0.01
GINI_TOLERANCE = 0.005


@dataclass(frozen=True)
class FeatureExpectations:
    """Data quality thresholds for a feature table. The optional exact counts are for datasets of known size."""

    min_share_of_loans: Fraction = Fraction(3, 4)
    max_share_with_penalties: Fraction = Fraction(3, 10)
    n_rows: int | None = None
    n_bad: int | None = None
    n_train: int | None = None


DEFAULT_EXPECTATIONS = FeatureExpectations()


def check_features(
    features: DataFrame,
    loans: DataFrame,
    expected: FeatureExpectations = DEFAULT_EXPECTATIONS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Check row and class counts, required values, data leakage from outside the lookback window, and value ranges."""
    max_months = ceil(lookback_days * 100 / DAYS_IN_100_MONTHS)
    required_cols = (
        "months_observed",
        "penalty_events",
        "min_balance",
        "history_months",
    )
    counts = features.selectExpr(
        "count(*) as n_rows",
        "count_if(is_bad) as n_bad",
        "count_if(split = 'train') as n_train",
        "count_if(split = 'train' and is_bad) as n_train_bad",
        f"count_if({' or '.join(f'{column} is null' for column in required_cols)}) as n_incomplete",
        f"count_if(last_trans_date >= loan_date or datediff(loan_date, first_trans_date) > {lookback_days}) as n_leaks",
        f"count_if(months_observed <= 0 or months_observed > {max_months}) as n_odd_months",
        "count_if(penalty_events > 0) as n_penalised",
    )
    min_coverage = expected.min_share_of_loans
    max_penalty_rate = expected.max_share_with_penalties
    expected_counts = {
        "n_rows": expected.n_rows,
        "n_bad": expected.n_bad,
        "n_train": expected.n_train,
    }
    count_conditions = [
        f"n_rows * {min_coverage.denominator} >= n_loans * {min_coverage.numerator}",
        "n_train_bad between 1 and n_train - 1",
        *(
            f"{count_col} = {value}"
            for count_col, value in expected_counts.items()
            if value is not None
        ),
    ]
    return _build_check_report(
        merge_summaries([counts, loans.selectExpr("count(*) as n_loans")]),
        "bigint",
        counts_ok=("n_rows", " and ".join(count_conditions)),
        nulls_ok=_expect_zero("n_incomplete"),
        no_leak_ok=_expect_zero("n_leaks"),
        months_ok=_expect_zero("n_odd_months"),
        penalty_ok=(
            "n_penalised",
            f"n_penalised * {max_penalty_rate.denominator} <= n_rows * {max_penalty_rate.numerator}",
        ),
    )


def check_model(
    tables: Mapping[str, DataFrame], settings: FitSettings = DEFAULT_FIT_SETTINGS
) -> DataFrame:
    """Check that a saved model's tables are consistent with each other and satisfy the fitting constraints.

    A model has only a few rows per metric regardless of loan count, so the checks run in one task with no shuffle.
    """
    rate_change_expr = (
        "bad_rate - lag(bad_rate) over (partition by metric order by band) as change"
    )
    model_dfs = [
        tables[model.WEIGHTS].select("metric", "weight", "strength"),
        tables[model.BANDS]
        .coalesce(1)
        .selectExpr("metric", "band", "points", rate_change_expr),
        tables[model.EVIDENCE]
        .filter(f"verdict = {literal(KEPT)}")
        .select("metric", "reason"),
        tables[model.PARAMETERS].selectExpr("true as is_parameter"),
    ]
    agg_exprs = aliased_columns(
        weight="sum(weight)",
        strength="min(strength)",
        n_bands="count(band)",
        turns="min(change) < 0 and max(change) > 0",
        min_points="min(points)",
        max_points="max(points)",
        has_reason="count_if(trim(reason) != '') > 0",
        n_parameters="count(is_parameter)",
    )
    metric_stats = (
        union_by_name(model_dfs)
        .coalesce(1)
        .groupBy("metric", "is_parameter")
        .agg(*agg_exprs)
    )
    summary = metric_stats.selectExpr(
        "sum(weight) as total_weight",
        "count_if(is_parameter is null and n_bands < 2) as n_unbanded",
        "count_if(turns) as n_turning",
        "count_if(metric = 'age_at_loan' and not has_reason) as n_unexplained",
        f"round(min(strength), {EVIDENCE_DECIMALS}) as min_strength",
        "min(min_points) as min_points",
        "max(max_points) as max_points",
        f"{count_sum('n_parameters')} as n_parameters",
    )
    return _build_check_report(
        summary,
        "double",
        weights_sum_ok=("total_weight", f"abs(total_weight - 1) < {WEIGHT_TOLERANCE}"),
        two_bands_ok=_expect_zero("n_unbanded"),
        monotonic_ok=_expect_zero("n_turning"),
        age_ok=_expect_zero("n_unexplained"),
        params_ok=("n_parameters", f"n_parameters = {N_PARAMETERS}"),
        strength_ok=("min_strength", f"min_strength >= {float(settings.min_strength)}"),
        points_ok=(
            "max_points - min_points",
            f"max_points = {SAFEST_POINTS} and min_points = {RISKIEST_POINTS}",
        ),
    )


def check_scores(
    scores: DataFrame,
    points: DataFrame,
    features: DataFrame,
    scorecard: model.Scorecard,
) -> DataFrame:
    """Check that scores are complete, in range and equal to the sum of their weighted points.

    On the training set, default rates must be monotonic by grade, and the Gini and grade counts must match the fit.
    """
    calibration = scorecard.calibration
    contributions = points.selectExpr(
        "loan_id", f"{metric_weight_expr(scorecard)} * points as contribution"
    )
    mismatches = (
        union_by_name([scores.select("loan_id", "score"), contributions])
        .groupBy("loan_id")
        .agg(*aliased_columns(gap="abs(max(score) - sum(contribution))"))
        .selectExpr(
            f"count_if(gap is null or gap >= {SCORE_TOLERANCE}) as n_wrong_sums"
        )
    )
    gini = validation_summary(filter_training_loans(scores)).select("gini")
    return _build_check_report(
        merge_summaries(
            [
                _compute_grade_counts(scores, calibration),
                mismatches,
                gini,
                features.selectExpr("count(*) as n_features"),
            ]
        ),
        "double",
        rows_ok=("n_scored", "n_scored = n_features"),
        range_ok=_expect_zero("n_out_of_range"),
        sum_ok=_expect_zero("n_wrong_sums"),
        grade_monotonic_ok=_expect_zero("n_inversions"),
        gini_matches_fit_ok=(
            "gini",
            f"abs(gini - {literal(calibration.train_gini)}) < {GINI_TOLERANCE}",
        ),
        grade_counts_match_fit_ok=_expect_zero("n_miscounted"),
    )


def train_bad_rate_by_grade(scores: DataFrame) -> DataFrame:
    """Return one row with each non-empty grade's training default percentage as a string: `A:0.0 B:4.5 D:20.0`.

    It is stored alongside the score gate results to help diagnose `grade_monotonic_ok` failures. Percentages are
    rounded half up, and the string is null if there are no training loans.
    """
    percent_expr = rounded_ratio(
        "100 * count_if(is_bad)", "count(*)", 1, "decimal(4,1)"
    )
    summary_expr = (
        "listagg(concat(grade, ':', percent), ' ') within group (order by grade)"
    )
    grade_rates = (
        filter_training_loans(scores)
        .groupBy("grade")
        .agg(*aliased_columns(percent=percent_expr))
    )
    return grade_rates.agg(*aliased_columns(train_bad_rate_by_grade=summary_expr))


def _compute_grade_counts(
    scores: DataFrame, calibration: model.Calibration
) -> DataFrame:
    """Return one row counting scores, out-of-range scores, and training grades that fail a check.

    A grade is miscounted if its size differs from the calibration, and inverted if its default rate is lower than
    that of the preceding non-empty grade.
    """
    predicates = [f"split = 'train' and grade = '{grade}'" for grade in GRADES]
    grades_sql = ", ".join(
        f"struct(count_if({pred}) as n, count_if({pred} and is_bad) as n_bad)"
        for pred in predicates
    )
    mismatch_exprs = (
        f"int(grades[{i}].n != {calibration.train_grade_counts[grade]})"
        for i, grade in enumerate(GRADES)
    )
    is_inversion = f"{to_big_integer('g.n_bad')} * get(used, i - 1).n < {to_big_integer('g.n')} * get(used, i - 1).n_bad"
    return (
        scores.selectExpr(
            "count(*) as n_scored",
            "count_if(score is null or score not between 0 and 100) as n_out_of_range",
            f"array({grades_sql}) as grades",
        )
        .selectExpr("*", "filter(grades, g -> g.n > 0) as used")
        .selectExpr(
            "n_scored",
            "n_out_of_range",
            f"{' + '.join(mismatch_exprs)} as n_miscounted",
            f"size(filter(used, (g, i) -> {is_inversion})) as n_inversions",
        )
    )


def _expect_zero(count_col: str) -> tuple[str, str]:
    return count_col, f"{count_col} = 0"


def _build_check_report(
    summary: DataFrame, observed_type: str, **checks: tuple[str, str]
) -> DataFrame:
    """Unpivot a one-row summary into one row per check, each given as SQL for (observed value, pass condition)."""
    row_exprs = (
        f"'{name}', cast({observed} as {observed_type}), coalesce({condition}, false)"
        for name, (observed, condition) in checks.items()
    )
    return summary.selectExpr(
        f"stack({len(checks)}, {', '.join(row_exprs)}) as (check_name, observed, ok)"
    )
