"""Detect recurring monthly transfers between an account and a counterparty, such as wages, rent and premiums."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.bank.ledger import Ledger
from lendgauge.functions.columns import column_mapping, aliased_columns, named_struct
from lendgauge.functions.dates import month_number

MIN_CONSECUTIVE_MONTHS = 3

_SERIES_KEY = ["account_id", "operation", "bank", "partner_account"]


def find_recurring_transfers(
    ledger: Ledger,
    standing_orders: DataFrame,
    min_consecutive_months: int = MIN_CONSECUTIVE_MONTHS,
) -> DataFrame:
    """Return one row per transfer series active for at least `min_consecutive_months` consecutive calendar months.

    A series is all transfers in one direction between an account and one counterparty; a null bank is treated as a
    distinct bank. `series_id` is its lowest `trans_id`. `n_skipped` counts the inactive months between its first and
    last month, and the median is taken over the totals of its `n_months` active months. `has_order` is true for an
    outgoing series if the account has a standing order to that counterparty, regardless of amount.

    Rows are pre-aggregated by month before `collect_list`, so even a skewed series collects only one entry per month.
    """
    min_max_exprs = {
        "series_id": "min(series_id)",
        "first_date": "min(first_date)",
        "last_date": "max(last_date)",
    }
    transfers = ledger.transfers().transactions(
        *_SERIES_KEY[1:], "trans_date", "amount"
    )
    series = (
        transfers.withColumns(
            column_mapping(
                series_id="trans_id", first_date="trans_date", last_date="trans_date"
            )
        )
        .groupBy(*_SERIES_KEY, *aliased_columns(month=month_number("trans_date")))
        .agg(*aliased_columns(**min_max_exprs, total="sum(amount)"))
        .groupBy(_SERIES_KEY)
        .agg(
            *aliased_columns(
                **min_max_exprs,
                months="sort_array(collect_list(month))",
                totals="sort_array(collect_list(total))",
            )
        )
        .withColumns(
            column_mapping(
                n_months="size(months)", longest_run=_longest_consecutive_run("months")
            )
        )
        .filter(f"longest_run >= {min_consecutive_months}")
    )
    payees = standing_orders.selectExpr(
        "account_id as payer", "bank_to", "account_to"
    ).distinct()
    join_condition = (
        "payer = account_id and bank_to <=> bank and account_to = partner_account"
    )
    return series.join(payees, F.expr(join_condition), "left").selectExpr(
        *"series_id account_id operation first_date last_date n_months".split(),
        "months[n_months - 1] - months[0] + 1 - n_months as n_skipped",
        "longest_run",
        "double(totals[(n_months - 1) div 2] + totals[n_months div 2]) / 2 as median_monthly_amount",
        "operation = 'transfer_out' and payer is not null as has_order",
    )


def _longest_consecutive_run(sorted_array: str) -> str:
    """Return the length of the longest consecutive run in an ascending array of distinct integers."""
    run_length = "if(number = so_far.previous + 1, so_far.length + 1, 1)"
    initial_state = named_struct(previous="int(null)", length="0", longest="0")
    next_state = named_struct(
        previous="number",
        length=run_length,
        longest=f"greatest(so_far.longest, {run_length})",
    )
    return f"aggregate({sorted_array}, {initial_state}, (so_far, number) -> {next_state}).longest"
