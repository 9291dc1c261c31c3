"""Loan statistics needed for ledger processing, collected in a single pass."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from lendgauge.functions.columns import aliased_columns
from lendgauge.operators.sizing import fits_broadcast
from lendgauge.operators.skew import HotKeys, key_hash_sql
from lendgauge.sources.scratch import materialize_with_totals

# An account with more loans than this is a hot key, since each of its rows would join to all of them.
LOANS_PER_PIECE = 50


@dataclass(frozen=True)
class Borrowers:
    """The accounts that have loans.

    Attributes:
        accounts: one materialized row per `account_id` with its distinct `loan_dates` (at most one per day).
        many_loans: the accounts with more than `LOANS_PER_PIECE` loans.
        are_few: whether the loans are small enough to broadcast.
        first_date, last_date: the earliest and latest loan dates; None if there are no loans.
    """

    accounts: DataFrame
    many_loans: HotKeys
    are_few: bool
    first_date: date | None
    last_date: date | None

    @classmethod
    def of(cls, loans: DataFrame) -> "Borrowers":
        """Summarise typed loans, collecting the statistics as observed metrics while the accounts table is written."""
        salt_count = (
            f"if(count(*) > {LOANS_PER_PIECE}, count(*) div {LOANS_PER_PIECE} + 1, 0)"
        )
        accounts, stats = materialize_with_totals(
            loans.groupBy("account_id").agg(
                *aliased_columns(
                    loan_dates="collect_set(loan_date)", _pieces=salt_count
                )
            ),
            "borrowers",
            n_pieces="nvl(sum(_pieces), 0)",
            first_date="min(array_min(loan_dates))",
            last_date="max(array_max(loan_dates))",
        )
        key_hash = key_hash_sql(accounts, ["account_id"])
        hot_accounts = accounts.filter("_pieces > 0").selectExpr(
            f"{key_hash} as _hash", "_pieces"
        )
        loan_hot_keys = HotKeys(key_hash, hot_accounts, stats.pop("n_pieces"))
        return cls(
            accounts.drop("_pieces"), loan_hot_keys, fits_broadcast(loans), **stats
        )
