"""Transaction-level lookback for each loan. Transactions dated on or after the loan date are always excluded."""

from pyspark.sql import DataFrame

from lendgauge.bank.ledger import LOOKBACK_DAYS, WINDOW_KEY, Accounts, Ledger
from lendgauge.bank.movements import is_overdrawn, is_penalty
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.operators.skew import JoinSide, grid_join, salted_join

_TRANSACTION_COLUMNS = ["trans_type", "operation", "amount", "balance", "k_symbol"]
_COUNTERPARTY_COLUMNS = ["bank", "partner_account"]


def lookback_window(
    loans: DataFrame, ledger: Ledger, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Join each loan to its account's transactions dated 1 to `days` days before the loan date.

    Dates are binned into periods of `days` days, and the period is part of the join key. A window spans at most two
    periods, so a transaction is never compared with loans from distant periods.
    """

    def period(date_expr: str) -> str:
        return f"unix_date({date_expr}) div {max(days, 1)}"

    periods = f"sequence({period(f'date_sub(loan_date, {days})')}, {period('date_sub(loan_date, 1)')})"
    windows = loans.select(
        "loan_id", *WINDOW_KEY, *aliased_columns(period=f"explode({periods})")
    )
    ledger_hot_keys, borrowers = ledger.size_up(loans)
    pruned_ledger = ledger.near(borrowers, days)
    loan_hot_keys = borrowers.many_loans
    transactions = pruned_ledger.transactions(
        "trans_date",
        *_TRANSACTION_COLUMNS,
        *_COUNTERPARTY_COLUMNS,
        period=period("trans_date"),
    )
    return (
        grid_join(
            JoinSide(transactions, ledger_hot_keys, "trans_id"),
            JoinSide(windows, loan_hot_keys, "loan_id"),
            ["account_id", "period"],
        )
        .withColumns(column_mapping(days_before="datediff(loan_date, trans_date)"))
        .filter(f"days_before between 1 and {days}")
        .select(
            "loan_id",
            "trans_id",
            "account_id",
            "trans_date",
            "days_before",
            *_TRANSACTION_COLUMNS,
            *_COUNTERPARTY_COLUMNS,
        )
    )


def find_warning_transactions(
    loans: DataFrame, ledger: Ledger, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return penalty-interest and overdrawn transactions in each loan's lookback window, without counterparty columns."""
    flags = aliased_columns(is_penalty=is_penalty(), is_overdrawn=is_overdrawn())
    lookback_df = lookback_window(loans, ledger.warnings(), days)
    return lookback_df.select(
        "loan_id", "trans_id", "trans_date", "k_symbol", "amount", "balance", *flags
    )


def recent_transactions(
    loans: DataFrame, ledger: Ledger, count: int = 6, gap_days: int = 7
) -> DataFrame:
    """Return the last `count` transactions dated more than `gap_days` before each loan; `recency` 1 is the latest.

    Only the last `count` transactions of a day can qualify, which caps each account's history at `count` rows per day.
    A row is valid until the date of the `count`-th row after it, so the range join emits only the result rows.
    """
    daily_rank = (
        "row_number() over (partition by account_id, trans_date order by trans_id desc)"
    )
    account_window = (
        "over (partition by account_id order by trans_date desc, trans_id desc)"
    )
    cutoff = f"date_sub(loan_date, {gap_days})"
    recency = "row_number() over (partition by account_id, loan_date order by trans_date desc, trans_id desc)"

    def get_latest_per_loan_date(accounts: Accounts) -> DataFrame:
        return (
            accounts.ledger.transactions("trans_date", *_TRANSACTION_COLUMNS)
            .withColumns(column_mapping(place=daily_rank))
            .filter(f"place <= {count}")
            .withColumns(
                column_mapping(
                    displaced_on=f"lag(trans_date, {count}) {account_window}"
                )
            )
            .join(accounts.loan_dates, "account_id")
            .filter(
                f"trans_date < {cutoff} and (displaced_on is null or displaced_on >= {cutoff})"
            )
            .withColumns(column_mapping(recency=recency))
        )

    latest_df = ledger.per_account(loans, None, get_latest_per_loan_date)
    return salted_join(
        loans.select("loan_id", *WINDOW_KEY), latest_df, WINDOW_KEY, "loan_id"
    ).select("loan_id", "recency", "trans_id", "trans_date", *_TRANSACTION_COLUMNS)
