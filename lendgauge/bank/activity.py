"""Aggregate each account's transactions over the lookback window before each of its loan dates.

Regular accounts are joined directly to their few loan dates. Hot accounts, those with very many rows or loans, are
pre-aggregated by day, so both sides of the join are bounded by the number of calendar days. Results are keyed by
`WINDOW_KEY`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendgauge.bank.ledger import LOOKBACK_DAYS, WINDOW_KEY, Accounts, Ledger
from lendgauge.bank.movements import (
    MONEY_IN,
    MONEY_OUT,
    RECEIVED_ON,
    SENDER,
    is_overdrawn,
    is_penalty,
)
from lendgauge.functions.arithmetic import money_sum
from lendgauge.functions.columns import column_mapping, aliased_columns, named_struct
from lendgauge.functions.dates import month_number, month_start
from lendgauge.operators.skew import salted_join

# Per-transaction metrics, followed by their daily and monthly aggregations.
_ROW_EXPRESSIONS = {
    "n_transactions": "1",
    "money_in": MONEY_IN,
    "money_out": MONEY_OUT,
    "n_penalties": f"int({is_penalty()})",
    "n_overdrawn": f"int({is_overdrawn()})",
    "min_balance": "balance",
    "end_balance": "balance",
}
_DAILY_AGGREGATIONS = {
    "n_transactions": "sum(n_transactions)",
    "money_in": money_sum("money_in"),
    "money_out": money_sum("money_out"),
    "n_penalties": "sum(n_penalties)",
    "n_overdrawn": "sum(n_overdrawn)",
    "min_balance": "min(min_balance)",
    "end_balance": "max_by(end_balance, trans_id)",
    "trans_id": "max(trans_id)",
}
_MONTHLY_AGGREGATIONS = _DAILY_AGGREGATIONS | {
    "end_balance": "max_by(end_balance, booking_order)",
    "first_day": "min(day)",
    "last_day": "max(day)",
}
_BOOKING_ORDER_WINDOW = "over (partition by account_id order by day, trans_id)"


@dataclass(frozen=True)
class Lookback:
    """The lookback window that selects the ledger rows used for a loan.

    Attributes:
        days: window length in days.
        as_received: include only rows whose `received_at` is before the loan date.
    """

    days: int = LOOKBACK_DAYS
    as_received: bool = False

    @property
    def dates(self) -> dict[str, str]:
        """SQL expressions for a transaction's date (`day`) and the date after which it is visible (`known_on`)."""
        known_on = (
            f"greatest(trans_date, {RECEIVED_ON})" if self.as_received else "trans_date"
        )
        return {"day": "trans_date", "known_on": known_on}

    @property
    def condition(self) -> str:
        """SQL predicate on `dates` for rows in the window as of `loan_date`. Rows with a null `day` never expire."""
        return f"known_on < loan_date and (day is null or day >= date_sub(loan_date, {self.days}))"


DEFAULT_LOOKBACK = Lookback()


def compute_monthly_cashflow(
    loans: DataFrame, ledger: Ledger, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute inflow, outflow and closing balance for each loan and calendar month with rows in its window."""
    monthly_totals = ledger.per_account(
        loans,
        lookback.days,
        lambda accounts: _aggregate_monthly(accounts, lookback, count_senders=False),
    )
    return salted_join(
        loans.select("loan_id", *WINDOW_KEY), monthly_totals, WINDOW_KEY, "loan_id"
    ).select(
        "loan_id",
        "month_start",
        "n_transactions",
        "money_in",
        "money_out",
        "end_balance",
    )


def window_totals(
    loans: DataFrame,
    ledger: Ledger,
    lookback: Lookback = DEFAULT_LOOKBACK,
    count_senders: bool = True,
) -> DataFrame:
    """Return one row per non-empty window with the exact counts and sums needed to derive its metrics.

    In the `sum_*` columns, `x` is the month number and `y` is the month's closing balance in cents. If
    `count_senders` is False, `income_sources` is 0.
    """
    x = f"bigint({month_number('month_start')})"
    y = "cast(end_balance * 100 as decimal(14,0))"
    rollup_exprs = {
        "first_trans_date": "min(first_day)",
        "last_trans_date": "max(last_day)",
        "penalty_events": "sum(n_penalties)",
        "negative_balance_events": "sum(n_overdrawn)",
        "credits": "sum(money_in)",
        "withdrawals": "sum(money_out)",
        "min_balance": "min(min_balance)",
        "sum_x": f"sum({x})",
        "sum_xx": f"sum({x} * {x})",
        "sum_y": f"sum({y})",
        "sum_yy": f"sum({y} * {y})",
        "sum_xy": f"sum({x} * {y})",
    }
    window_aggs = aliased_columns(
        **{
            name: f"{expr} filter (where month_start is not null)"
            for name, expr in rollup_exprs.items()
        },
        n_months="int(count(month_start))",
        income_sources="sum(n_senders)",
    )

    def aggregate_windows(accounts: Accounts) -> DataFrame:
        return (
            _aggregate_monthly(accounts, lookback, count_senders)
            .groupBy(WINDOW_KEY)
            .agg(*window_aggs)
        )

    return ledger.per_account(loans, lookback.days, aggregate_windows).filter(
        "n_months > 0"
    )


def count_late_arriving_rows(
    loans: DataFrame, ledger: Ledger, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count each window's rows received on or after its loan date as `n_late`, omitting windows with none."""

    def count_late_rows(accounts: Accounts) -> DataFrame:
        return (
            accounts.ledger.transactions("trans_date", received_on=RECEIVED_ON)
            .groupBy("account_id", "trans_date", "received_on")
            .count()
            .join(accounts.loan_dates, "account_id")
            .filter(
                f"datediff(loan_date, trans_date) between 1 and {days} and received_on >= loan_date"
            )
            .groupBy(WINDOW_KEY)
            .agg(*aliased_columns(n_late="sum(count)"))
        )

    return ledger.delayed().per_account(loans, days, count_late_rows)


def _aggregate_monthly(
    accounts: Accounts, lookback: Lookback, count_senders: bool
) -> DataFrame:
    """Aggregate by window and month, adding null-month rows whose `n_senders` sum to the window's distinct senders."""
    per_row = (
        lookback.dates
        | _ROW_EXPRESSIONS
        | {"sender": SENDER if count_senders else "string(null)"}
    )
    aggregate = (
        _aggregate_monthly_from_daily
        if accounts.are_busy
        else _aggregate_monthly_from_rows
    )
    return aggregate(accounts, lookback, per_row)


def _aggregate_monthly_from_rows(
    accounts: Accounts, lookback: Lookback, per_row: dict[str, str]
) -> DataFrame:
    """Aggregate rows by month, and transfers also by sender. Deduplication and booking order share one sort."""
    month_key = named_struct(month_start=month_start("day"), counted="string(null)")
    sender_key = named_struct(month_start="date(null)", counted="sender")
    order_columns = column_mapping(
        booking_order=f"row_number() {_BOOKING_ORDER_WINDOW}",
        previous=f"lag(trans_id) {_BOOKING_ORDER_WINDOW}",
    )
    return (
        accounts.ledger.with_copies(**per_row)
        .withColumns(order_columns)
        .filter("trans_id is distinct from previous")
        .join(accounts.loan_dates, "account_id")
        .filter(lookback.condition)
        .selectExpr(
            "*",
            f"inline(nvl2(sender, array({month_key}, {sender_key}), array({month_key})))",
        )
        .groupBy(*WINDOW_KEY, "month_start", "counted")
        .agg(
            *aliased_columns(
                **_MONTHLY_AGGREGATIONS, n_senders="bigint(counted is not null)"
            )
        )
    )


def _aggregate_monthly_from_daily(
    accounts: Accounts, lookback: Lookback, per_row: dict[str, str]
) -> DataFrame:
    """Aggregate by day, then by month. Distinct sender counts are not additive, so they are encoded as deltas.

    A transfer's sender counts for loan dates after `known_on`, up to `days` after the transfer date. Where a sender's
    intervals overlap, the later one is trimmed. Each interval then emits two extra rows with a null `day`: +1 at its
    start and -1 at its end.
    """
    preceding_window = "partition by account_id, sender order by known_on, day rows between unbounded preceding and 1 preceding"
    interval_bounds = column_mapping(
        after=f"greatest(known_on, date_add(max(day) over ({preceding_window}), {lookback.days}))",
        until=f"date_add(day, {lookback.days})",
    )
    daily_entry = named_struct(day="day", known_on="known_on", step="0")
    delta_entries = [
        named_struct(day="date(null)", known_on=bound, step=delta)
        for bound, delta in (("after", "1"), ("until", "-1"))
    ]
    entries = f"if(sender is not null and after < until, array({daily_entry}, {', '.join(delta_entries)}), array({daily_entry}))"
    return (
        accounts.ledger.transactions(**per_row)
        .groupBy("account_id", "sender", "day", "known_on")
        .agg(*aliased_columns(**_DAILY_AGGREGATIONS))
        .withColumns(interval_bounds)
        .selectExpr("account_id", *_DAILY_AGGREGATIONS, f"inline({entries})")
        .groupBy("account_id", "day", "known_on")
        .agg(*aliased_columns(**_DAILY_AGGREGATIONS, step="sum(step)"))
        .withColumns(
            column_mapping(booking_order=f"row_number() {_BOOKING_ORDER_WINDOW}")
        )
        .join(accounts.loan_dates, "account_id")
        .filter(lookback.condition)
        .groupBy(*WINDOW_KEY, *aliased_columns(month_start=month_start("day")))
        .agg(*aliased_columns(**_MONTHLY_AGGREGATIONS, n_senders="sum(step)"))
    )
