"""Compute the rule-based score (300 to 850), track its history and compare it with the legacy scoring system."""

from collections.abc import Mapping, Sequence
from datetime import date
from math import lcm

from pyspark.sql import DataFrame

from lendgauge.functions.arithmetic import map_by_threshold
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.functions.literals import literal, nested_literal
from lendgauge.operators.correlation import pearson
from lendgauge.operators.shaping import select_with_barrier
from lendgauge.retail import measures
from lendgauge.retail.criteria import CRITERIA, with_points
from lendgauge.retail.customers import latest_prior_score
from lendgauge.retail.tables import RetailTables

# Weight of each criterion as a percentage of the composite score.
CRITERION_WEIGHTS = {
    "payment_behavior": 35,
    "income_capacity": 25,
    "transaction_behavior": 20,
    "account_relationship": 10,
    "demographics": 10,
}
# A customer who has never borrowed is scored on the other criteria. If any of those is missing, the score is null.
OPTIONAL_CRITERION = "payment_behavior"

MIN_SCORE, MAX_SCORE = 300, 850
GRADE_THRESHOLDS = ((750, "A"), (680, "B"), (600, "C"), (500, "D"))
LOWEST_GRADE = "E"


def customer_scorecard(
    tables: RetailTables, as_of: date, weights: Mapping[str, int] = CRITERION_WEIGHTS
) -> DataFrame:
    """Return one row per customer with the points per criterion, their weighted mean, the scaled score and its grade."""
    return combine_points(customer_points(tables, as_of), weights).withColumns(
        column_mapping(calculated_date=literal(as_of))
    )


def customer_points(tables: RetailTables, as_of: date) -> DataFrame:
    """Return one row per customer with all measures and points, and `has_<criterion>` set where data is available."""

    def with_criterion_flag(criterion: str, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"true as has_{criterion}")

    customers = (
        with_criterion_flag("demographics", measures.demographics(tables, as_of))
        .join(
            with_criterion_flag("income_capacity", measures.income(tables)),
            "customer_id",
            "left",
        )
        .join(
            with_criterion_flag("payment_behavior", measures.repayment(tables, as_of)),
            "customer_id",
            "left",
        )
    )
    account_holders = with_criterion_flag(
        "account_relationship", measures.relationship(tables, as_of)
    ).join(
        with_criterion_flag("transaction_behavior", measures.account_use(tables)),
        "customer_id",
        "left",
    )
    # Account holders missing from the customer table are not scored, but are included when computing quartiles.
    population = customers.join(account_holders, "customer_id", "full")
    return with_points(population, list(CRITERIA)).filter("has_demographics")


def combine_points(
    points: DataFrame,
    weights: Mapping[str, int] = CRITERION_WEIGHTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute scores from the output of `customer_points`, passing through the `carry` columns.

    Uses integer arithmetic until the final division, so rounding ties and grade boundaries are exact. The grade
    is based on the unrounded score: 749.6 is reported as 750 and graded B.
    """
    common_denominator = lcm(*map(len, CRITERIA.values()))
    sums = {
        c: f"if(has_{c}, {' + '.join(rules)}, null)" for c, rules in CRITERIA.items()
    }
    weighted_terms = {
        c: f"{weights[c] * common_denominator // len(rules)} * {sums[c]}"
        for c, rules in CRITERIA.items()
    }
    weighted_terms[OPTIONAL_CRITERION] = (
        f"coalesce({weighted_terms[OPTIONAL_CRITERION]}, 0)"
    )
    total_weight = f"{sum(weights.values())} - if(has_{OPTIONAL_CRITERION}, 0, {weights[OPTIONAL_CRITERION]})"
    scaled_score = f"({MIN_SCORE} * 100 * divisor + {MAX_SCORE - MIN_SCORE} * earned) / (100 * divisor)"
    means = {
        f"{c}_points": f"cast({sums[c]} / {len(rules)} as decimal(5,2))"
        for c, rules in CRITERIA.items()
    }
    weighted_sum = " + ".join(weighted_terms.values())
    divisor = f"({total_weight}) * {common_denominator}"
    totals = select_with_barrier(
        points, ["customer_id", *carry], **means, earned=weighted_sum, divisor=divisor
    )
    return totals.selectExpr(
        "customer_id",
        *means,
        "cast(earned / divisor as decimal(5,2)) as composite_score",
        f"int(round({scaled_score})) as score_value",
        f"{map_by_threshold(scaled_score, GRADE_THRESHOLDS, LOWEST_GRADE)} as risk_grade",
        *carry,
    )


def score_changes(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Add the previous grade and the score change since the preceding date. `dates` must be in ascending order."""
    run_no = f"array_position({nested_literal(dates, 'array<date>')}, calculated_date)"
    indexed_history = history.withColumns(column_mapping(run_no=run_no))
    previous_run_window = "over (partition by customer_id order by run_no range between 1 preceding and 1 preceding)"
    changes = aliased_columns(
        previous_grade=f"max(risk_grade) {previous_run_window}",
        score_change=f"score_value - max(score_value) {previous_run_window}",
    )
    return indexed_history.select(
        "customer_id",
        "calculated_date",
        "composite_score",
        "score_value",
        "risk_grade",
        *changes,
    )


def grade_distribution(scores: DataFrame) -> DataFrame:
    """Count customers per grade. Unscored customers are counted under the null grade."""
    return scores.groupBy("risk_grade").agg(*aliased_columns(n_customers="count(*)"))


def grade_crosstab(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customers by new grade and latest legacy grade. Nulls form their own group in both columns."""
    return (
        _with_prior_score(scores, customers)
        .groupBy("risk_grade", "prior_grade")
        .agg(*aliased_columns(n_customers="count(*)"))
        .withColumns(
            column_mapping(n_in_grade="sum(n_customers) over (partition by risk_grade)")
        )
    )


def score_agreement(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row with the Pearson correlation of the new and latest legacy scores, for customers with both."""
    paired_scores = _with_prior_score(scores, customers).dropna(
        subset=["score_value", "prior_value"]
    )
    return paired_scores.agg(
        *aliased_columns(
            correlation=pearson("score_value", "prior_value"), n_customers="count(*)"
        )
    )


def _with_prior_score(scores: DataFrame, customers: DataFrame) -> DataFrame:
    prior_scores = customers.select(
        "customer_id", *aliased_columns(prior=latest_prior_score())
    )
    prior_scores = prior_scores.selectExpr(
        "customer_id",
        "prior.score_value as prior_value",
        "prior.risk_grade as prior_grade",
    )
    return scores.join(prior_scores, "customer_id", "left")
