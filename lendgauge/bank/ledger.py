"""Filter and partition the ledger, which is by far the largest table and can be heavily skewed by account."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.bank import ingest
from lendgauge.bank.borrowers import Borrowers
from lendgauge.bank.layouts import LAYOUTS
from lendgauge.bank.movements import RECEIVED_ON, TRANSFERS, is_overdrawn, is_penalty
from lendgauge.concurrency import run_concurrently
from lendgauge.errors import LendgaugeError
from lendgauge.functions.columns import aliased_columns
from lendgauge.functions.literals import is_in, literal
from lendgauge.operators.prefilter import bloom_prefilter
from lendgauge.operators.shaping import union_by_name
from lendgauge.operators.sizing import repartition_by_key
from lendgauge.operators.skew import HotKeys

LOOKBACK_DAYS = 365
# Loans with the same values in these columns share a lookback window.
WINDOW_KEY = ["account_id", "loan_date"]


@dataclass(frozen=True)
class Ledger:
    """Ledger rows as stored: typed transactions, or raw records that still include invalid rows and duplicates.

    Parsing costs several times more than reading, so raw records are filtered before they are parsed.
    """

    rows: DataFrame
    is_raw: bool = False

    def transactions(self, *columns: str, **expressions: str) -> DataFrame:
        """Return one row per transaction with `account_id`, `trans_id`, the typed `columns` and `expressions`.

        Expressions can use any typed column. Optional fields are parsed only if they are used. `received_at` is
        available if the source has it.
        """
        df = self.with_copies(*columns, **expressions)
        return df.distinct() if self.is_raw else df

    def with_copies(self, *columns: str, **expressions: str) -> DataFrame:
        """Return `transactions` without deduplication, for callers that can deduplicate more cheaply."""
        typed_rows = (
            ingest.parse_valid_records(
                self.rows, "trans", ingest.get_arrival_columns(self.rows)
            )
            if self.is_raw
            else self.rows
        )
        return typed_rows.select(
            "account_id", "trans_id", *columns, *aliased_columns(**expressions)
        )

    def warnings(self) -> "Ledger":
        """Filter to rows with penalty interest or an overdrawn balance."""
        return self._where(
            f"{is_penalty(self._column('k_symbol'))} or {is_overdrawn(self._column('balance'))}"
        )

    def transfers(self) -> "Ledger":
        """Filter to transfers to or from a known partner account."""
        is_transfer = is_in(self._column("operation"), TRANSFERS)
        return self._where(
            f"{is_transfer} and {self._column('partner_account')} is not null"
        )

    def require_arrival_times(self) -> None:
        """Raise `LendgaugeError` unless the rows have `received_at`."""
        if not ingest.get_arrival_columns(self.rows):
            raise LendgaugeError(
                "This ledger has no arrival times; load it from a source with received_at"
            )

    def delayed(self) -> "Ledger":
        """Filter to late-arriving rows, those received after their transaction date."""
        self.require_arrival_times()
        return self._where(f"{RECEIVED_ON} > {self._column('trans_date')}")

    def of_accounts(self, account_ids: Sequence[int]) -> "Ledger":
        """Filter to a short list of accounts, which enables bucket pruning on a bucketed ledger."""
        return self._where(is_in("account_id", account_ids) if account_ids else "false")

    def dated(self, start_date: date | None, end_date: date | None) -> "Ledger":
        """Filter to rows from `start_date` (inclusive) to `end_date` (exclusive). No rows match if either is None."""
        trans_date = self._column("trans_date")
        return self._where(
            f"{trans_date} >= {literal(start_date)} and {trans_date} < {literal(end_date)}"
        )

    def near(self, borrowers: Borrowers, days: int | None) -> "Ledger":
        """Prefilter to the `days` before the loans, dropping as many other rows as possible without a ledger shuffle.

        The scan skips dates outside the overall lookback range, unless the dates are still raw text.
        """
        start_date = borrowers.first_date and (
            date.min if days is None else borrowers.first_date - timedelta(days)
        )
        pruned_ledger = (
            self if self.is_raw else self.dated(start_date, borrowers.last_date)
        )
        if not borrowers.are_few:
            return pruned_ledger._filtered(
                lambda df: bloom_prefilter(df, borrowers.accounts, "account_id")
            )
        range_start = (
            literal(date.min)
            if days is None
            else f"date_sub(array_min(loan_dates), {days})"
        )
        bounds = aliased_columns(
            span_start=f"unix_date({range_start})",
            span_end="unix_date(array_max(loan_dates))",
        )
        date_ranges = F.broadcast(
            borrowers.accounts.select(*aliased_columns(borrower="account_id"), *bounds)
        )
        # Unlike two comparisons, `width_bucket` parses a raw date only once.
        in_range = f"width_bucket(unix_date({self._column('trans_date')}), span_start, span_end, 1) = 1"
        join_condition = F.expr(f"account_id = borrower and {in_range}")
        return pruned_ledger._filtered(
            lambda df: df.join(date_ranges, join_condition, "left_semi")
        )

    def size_up(self, loans: DataFrame) -> tuple[HotKeys, Borrowers]:
        """Detect the ledger's hot account keys and summarise the loans concurrently."""
        return tuple(
            run_concurrently(
                loans.sparkSession,
                self._accounts_with_many_rows,
                lambda: Borrowers.of(loans),
            )
        )

    def per_account(
        self,
        loans: DataFrame,
        days: int | None,
        transform: Callable[["Accounts"], DataFrame],
    ) -> DataFrame:
        """Apply `transform`, which must process each account independently, to the rows in the `days` before the loans.

        Its input may include extra rows. If `days` is None, it receives the accounts' full history.

        Regular accounts are shuffled once by account, unless they are already stored that way. Any aggregation, window
        or join in `transform` keyed on the account then needs no further shuffle. Hot accounts, those with very many
        rows or loans, are handled separately, so `transform` distributes them by finer keys, with partial aggregation.
        """
        ledger_hot_keys, borrowers = self.size_up(loans)
        hot_keys = ledger_hot_keys | borrowers.many_loans
        hot_rows, regular_rows = self.near(borrowers, days)._busy_and_ordinary(
            ledger_hot_keys, borrowers.many_loans
        )
        hot_accounts, regular_accounts = hot_keys.split(
            borrowers.accounts, "account_id"
        )

        def build_group(
            accounts: DataFrame, rows: DataFrame, are_busy: bool
        ) -> Accounts:
            loan_dates = accounts.selectExpr(
                "account_id", "explode(loan_dates) as loan_date"
            )
            return Accounts(
                F.broadcast(loan_dates) if borrowers.are_few else loan_dates,
                Ledger(rows, self.is_raw),
                are_busy,
            )

        groups = [build_group(regular_accounts, regular_rows, are_busy=False)]
        if hot_keys:
            groups.append(build_group(hot_accounts, hot_rows, are_busy=True))
        return union_by_name(map(transform, groups))

    def _accounts_with_many_rows(self) -> HotKeys:
        return HotKeys.find(self.rows, ["account_id"])

    def _busy_and_ordinary(
        self, ledger_hot_keys: HotKeys, loan_hot_keys: HotKeys
    ) -> tuple[DataFrame, DataFrame]:
        """Split the rows into hot and regular accounts, partitioning the regular rows by account."""
        hot_rows, regular_rows = (ledger_hot_keys | loan_hot_keys).split(
            self.rows, "trans_id"
        )
        return hot_rows, repartition_by_key(
            regular_rows, ["account_id"], ledger_hot_keys.n_rows
        )

    def _filtered(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Ledger":
        return Ledger(filter_fn(self.rows), self.is_raw)

    def _where(self, condition: str) -> "Ledger":
        return self._filtered(lambda df: df.filter(condition))

    def _column(self, name: str) -> str:
        return LAYOUTS["trans"].expressions[name] if self.is_raw else name


@dataclass(frozen=True)
class Accounts:
    """The ledger for a group of accounts. Unless they are hot (`are_busy`), each account's rows are in one partition.

    `loan_dates` holds their distinct `WINDOW_KEY` values: at most one row per account and day, whatever the loan count.
    """

    loan_dates: DataFrame
    ledger: Ledger
    are_busy: bool
