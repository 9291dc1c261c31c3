"""End-of-day balances, averaged over calendar months."""

from pyspark.sql import DataFrame

from lendgauge.bank.ledger import Ledger
from lendgauge.functions.arithmetic import ratio
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.functions.dates import month_start

STABILITY_MONTHS = 6


def average_daily_balance(ledger: Ledger) -> DataFrame:
    """Compute average daily balance, days overdrawn and rolling six-month mean and stddev per account and month.

    Each account is covered from its first transaction to the end of its last transaction's month, with balances
    forward-filled. Each balance is weighted by its duration, which avoids generating a row per day. Rows are aggregated
    by day before the per-account sort, and sums use integer cents, so a constant balance has a stddev of exactly 0.
    """
    next_date = "lead(trans_date) over (partition by account_id order by trans_date)"
    exploded_months = f"explode(sequence({month_start('trans_date')}, until, interval 1 month)) as month_start"
    days_at_balance = "datediff(least(until, last_day(month_start)), greatest(trans_date, month_start)) + 1"
    monthly_aggs = aliased_columns(
        n_days="int(sum(days))",
        days_overdrawn="int(sum(if(cents < 0, days, 0)))",
        total="cast(sum(cents * days) as decimal(16,0))",
        squares="sum(cents * cents * days)",
    )
    rolling_window = f"over (partition by account_id order by month_start rows {STABILITY_MONTHS - 1} preceding)"
    variance = ratio(
        "n * recent_squares - recent_total * recent_total", "greatest(n * (n - 1), 1)"
    )
    return (
        ledger.with_copies("trans_date", "balance")
        .groupBy("account_id", "trans_date")
        .agg(
            *aliased_columns(
                cents="cast(max_by(balance, trans_id) * 100 as decimal(12,0))"
            )
        )
        .withColumns(
            column_mapping(
                until=f"coalesce(date_sub({next_date}, 1), last_day(trans_date))"
            )
        )
        .selectExpr("*", exploded_months)
        .withColumns(column_mapping(days=days_at_balance))
        .groupBy("account_id", "month_start")
        .agg(*monthly_aggs)
        .withColumns(
            column_mapping(
                n=f"sum(n_days) {rolling_window}",
                recent_total=f"sum(total) {rolling_window}",
                recent_squares=f"sum(squares) {rolling_window}",
            )
        )
        .selectExpr(
            "account_id",
            "month_start",
            "n_days",
            f"{ratio('total', 'n_days * 100')} as avg_balance",
            "days_overdrawn",
            f"{ratio('recent_total', 'n * 100')} as avg_balance_6m",
            f"sqrt({variance}) / 100 as stddev_balance_6m",
        )
    )
