"""Latest income, score and application per customer. Short histories are nested arrays, so they need no shuffle."""

from pyspark.sql import DataFrame

from lendgauge.functions.arithmetic import money_array_sum
from lendgauge.functions.columns import aliased_columns

_INCOME_FIELDS = ("income_id", "income_type", "monthly_income", "effective_date")
_SCORE_FIELDS = ("score_id", "score_value", "risk_grade", "score_date")


def declared_income(customers: DataFrame) -> DataFrame:
    """Compute `total_monthly_income` and `income_type_count` from the latest complete entry per income type.

    An entry is complete if it has no null fields. Customers without a complete entry are excluded.
    """
    is_complete = f"e -> {_all_fields_not_null(_INCOME_FIELDS)}"
    sort_key = "(e, i) -> struct(e.income_type, e.effective_date, e.income_id, i, e.monthly_income)"
    is_latest = (
        "(e, i) -> e.income_type is distinct from get(history, i + 1).income_type"
    )
    totals = aliased_columns(
        total_monthly_income=money_array_sum("amounts"),
        income_type_count="size(amounts)",
    )
    return (
        customers.filter(f"exists(incomes, {is_complete})")
        .selectExpr(
            "customer_id",
            f"sort_array(transform(filter(incomes, {is_complete}), {sort_key})) as history",
        )
        .selectExpr(
            "customer_id", f"filter(history, {is_latest}).monthly_income as amounts"
        )
        .select("customer_id", *totals)
    )


def latest_prior_score(until: str | None = None) -> str:
    """Build a SQL expression for the latest complete `prior_scores` entry, optionally on or before `until`.

    Evaluates to null if no entry qualifies. Ties are broken by the higher `score_id`, then by the later array position.
    """
    condition = _all_fields_not_null(_SCORE_FIELDS) + (
        f" and e.score_date <= {until}" if until else ""
    )
    sort_key = "(e, i) -> struct(e.score_date, e.score_id, i, e as entry)"
    return f"array_max(transform(filter(prior_scores, e -> {condition}), {sort_key})).entry"


def latest_applications(applications: DataFrame) -> DataFrame:
    """Return the `product_id` and `requested_amount` of each customer's latest application, regardless of status."""
    return (
        applications.groupBy("customer_id")
        .agg(
            *aliased_columns(
                latest="max(struct(application_date, application_id, product_id, requested_amount))"
            )
        )
        .select("customer_id", "latest.product_id", "latest.requested_amount")
    )


def _all_fields_not_null(fields: tuple[str, ...]) -> str:
    return " and ".join(f"e.{field} is not null" for field in fields)
