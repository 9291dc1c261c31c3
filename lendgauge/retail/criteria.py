"""The five criteria of the rule-based scorecard and the rules that map measures to points."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from lendgauge.functions.arithmetic import map_by_threshold
from lendgauge.functions.columns import column_mapping
from lendgauge.functions.literals import literal
from lendgauge.operators.ranking import tile_columns
from lendgauge.retail import measures
from lendgauge.retail.tables import RetailTables
from lendgauge.sources.scratch import materialize

# Points per quartile across all customers, lowest quartile first. Null values get the neutral points.
ASCENDING_POINTS = (10, 40, 70, 100)
DESCENDING_POINTS = (100, 70, 40, 10)
NEUTRAL_POINTS = 55


class QuartileRule(NamedTuple):
    """Assigns points by a measure's quartile across all customers."""

    measure: str
    awards: tuple[int, ...]


class ThresholdRule(NamedTuple):
    """Assigns the points of the first `(threshold, points)` pair whose threshold an expression meets or exceeds."""

    measure: str
    steps: tuple[tuple[int, int], ...]
    otherwise: int


CRITERIA: dict[str, dict[str, QuartileRule | ThresholdRule]] = {
    "payment_behavior": {
        "points_on_time": ThresholdRule(
            "on_time_share", ((95, 100), (85, 70), (70, 40)), 10
        ),
        "points_delinquency": ThresholdRule(
            "worst_severity", ((3, 0), (2, 30), (1, 60)), 100
        ),
    },
    "income_capacity": {
        "points_income_level": QuartileRule("total_monthly_income", ASCENDING_POINTS),
        "points_diversification": ThresholdRule("income_type_count", ((2, 100),), 60),
        "points_debt_to_income": QuartileRule(
            "amount_to_income_ratio", DESCENDING_POINTS
        ),
    },
    "transaction_behavior": {
        "points_tx_volume": QuartileRule("volume_gap", DESCENDING_POINTS),
        "points_spend_ratio": QuartileRule("spend_to_income_ratio", DESCENDING_POINTS),
        "points_balance_trend": QuartileRule("balance_slope", ASCENDING_POINTS),
    },
    "account_relationship": {
        "points_tenure": QuartileRule("tenure_days", ASCENDING_POINTS),
        "points_status": ThresholdRule(
            "sign(n_active) + int(n_active = n_accounts)", ((2, 100), (1, 40)), 0
        ),
    },
    "demographics": {
        "points_age": QuartileRule("age_gap", DESCENDING_POINTS),
        "points_amount_range": QuartileRule("pct_of_range", DESCENDING_POINTS),
    },
}


def with_points(measures_df: DataFrame, criteria: Sequence[str]) -> DataFrame:
    """Add the points columns for `criteria` to a DataFrame with one row of measures per customer.

    Quartiles are exact and equal in size, so ties are broken by `customer_id`. All ranked measures
    share a single sort.
    """
    rules = {
        name: rule
        for criterion in criteria
        for name, rule in CRITERIA[criterion].items()
    }
    points = {
        name: map_by_threshold(*rule)
        for name, rule in rules.items()
        if isinstance(rule, ThresholdRule)
    }
    quartile_rules = {
        name: rule for name, rule in rules.items() if isinstance(rule, QuartileRule)
    }
    if quartile_rules:
        measures_df = materialize(measures_df, "customer-measures")
        if "points_tx_volume" in quartile_rules:
            measures_df = measures.with_volume_gap(measures_df)
        quartiles = tile_columns(
            measures_df,
            [rule.measure for rule in quartile_rules.values()],
            "customer_id",
            len(ASCENDING_POINTS),
        )
        for name, rule in quartile_rules.items():
            points[name] = (
                f"coalesce(get({literal(rule.awards)}, {quartiles[rule.measure]}), {NEUTRAL_POINTS})"
            )
    return measures_df.withColumns(column_mapping(**points))


def payment_behavior(tables: RetailTables, as_of: date) -> DataFrame:
    """Assign points for the on-time payment rate, using the rounded percentage, and for the worst delinquency."""
    measures_df = measures.repayment(tables, as_of).withColumns(
        column_mapping(on_time_share="pct_on_time")
    )
    return with_points(measures_df, ["payment_behavior"]).select(
        "customer_id",
        "pct_on_time",
        "points_on_time",
        "worst_severity",
        "points_delinquency",
    )


def income_capacity(tables: RetailTables) -> DataFrame:
    """Assign points for high income, multiple income types, and a low ratio of requested amount to income."""
    return with_points(measures.income(tables), ["income_capacity"]).select(
        "customer_id",
        "total_monthly_income",
        "income_type_count",
        "points_income_level",
        "points_diversification",
        "amount_to_income_ratio",
        "points_debt_to_income",
    )


def transaction_behavior(tables: RetailTables) -> DataFrame:
    """Assign points for transaction volume near the median, a low spend-to-income ratio, and a rising balance."""
    return with_points(measures.account_use(tables), ["transaction_behavior"]).select(
        "customer_id",
        "avg_monthly_tx_count",
        "points_tx_volume",
        "spend_to_income_ratio",
        "points_spend_ratio",
        "balance_slope",
        "points_balance_trend",
    )


def account_relationship(tables: RetailTables, as_of: date) -> DataFrame:
    """Assign points for long tenure and for having all or some accounts active."""
    return with_points(
        measures.relationship(tables, as_of), ["account_relationship"]
    ).select(
        "customer_id",
        "earliest_open_date",
        "tenure_years",
        "points_tenure",
        "points_status",
    )


def demographics(tables: RetailTables, as_of: date) -> DataFrame:
    """Assign points for an age near the prime age and a requested amount at the low end of the product's range."""
    return with_points(measures.demographics(tables, as_of), ["demographics"]).select(
        "customer_id", "age", "points_age", "pct_of_range", "points_amount_range"
    )
