"""Transaction aggregates per customer, overall and by calendar month.

Income is signed, so reversals net out; all other rows count as spending at their absolute amount. Transactions with
no matching account are dropped. Transactions are pre-aggregated per account before the join to accounts, so
high-volume accounts and customers with many accounts do not skew the join.
"""

from pyspark.sql import DataFrame

from lendgauge.functions.arithmetic import money_sum
from lendgauge.functions.columns import aliased_columns
from lendgauge.functions.dates import month_number, month_start, utc_date

IS_INCOME = "category = 'income'"
MONTH_KEY = ["customer_id", "month_start"]

_INCOME = f"if({IS_INCOME}, amount, null)"
_SPENDING = f"if({IS_INCOME}, null, abs(amount))"
_IS_LATE = f"{utc_date('posted_at')} > last_day(transaction_date)"
_MONTH_TOTALS = {
    "n_transactions": "sum(n_transactions)",
    "income": money_sum("income"),
    "spending": money_sum("spending"),
    "n_late": "sum(n_late)",
    "late_income": money_sum("late_income"),
    "late_spending": money_sum("late_spending"),
}


def activity_totals(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate `n_rows`, active `n_months`, `income` and `spending` per customer. A sum over no rows is null.

    Active months are encoded in 64-bit bitmaps, so an exact distinct count needs only about one row per account.
    """
    month = month_number("transaction_date")
    sum_exprs = {name: f"sum({name})" for name in ("n_rows", "income", "spending")}
    account_aggs = aliased_columns(
        n_rows="count(*)",
        income=f"sum({_INCOME})",
        spending=f"sum({_SPENDING})",
        months=f"bit_or(shiftleft(1L, {month} & 63))",
    )
    return (
        transactions.groupBy(
            "account_id", *aliased_columns(word=f"shiftright({month}, 6)")
        )
        .agg(*account_aggs)
        .join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id", "word")
        .agg(*aliased_columns(**sum_exprs, months="bit_or(months)"))
        .groupBy("customer_id")
        .agg(*aliased_columns(**sum_exprs, n_months="sum(bit_count(months))"))
    )


def monthly_activity(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate count, income and spending per customer and month, with subtotals for rows posted after month end."""
    account_aggs = aliased_columns(
        n_transactions="count(*)",
        income=f"sum({_INCOME})",
        spending=f"sum({_SPENDING})",
        n_late=f"count_if({_IS_LATE})",
        late_income=f"sum({_INCOME}) filter (where {_IS_LATE})",
        late_spending=f"sum({_SPENDING}) filter (where {_IS_LATE})",
    )
    return (
        transactions.groupBy(
            "account_id", *aliased_columns(month_start=month_start("transaction_date"))
        )
        .agg(*account_aggs)
        .join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy(MONTH_KEY)
        .agg(*aliased_columns(**_MONTH_TOTALS))
    )


def merge_monthly_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial monthly totals from multiple loads; `last_load` is the latest load that contributed to each row."""
    return partial_totals.groupBy(MONTH_KEY).agg(
        *aliased_columns(**_MONTH_TOTALS, last_load="max(last_load)")
    )
