"""Ledger storage in the source layer: partitioned by year, bucketed by account, and sorted in booking order.

The load shuffles by account once, which also co-locates duplicates. Downstream jobs process each account in one task
without a shuffle, and benefit from partition and bucket pruning. A task holds a whole bucket in memory, so a larger
ledger gets more buckets rather than larger ones.

A skewed account would overload the task that processes its bucket. These hot keys are detected during the load and
stored in separate partitions, which many tasks write and read as plain files. The number of tasks that load them
scales with their row count.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from lendgauge.bank import ingest
from lendgauge.bank.layouts import LAYOUTS
from lendgauge.bank.ledger import Ledger
from lendgauge.functions.columns import column_mapping
from lendgauge.functions.literals import literal
from lendgauge.operators.shaping import union_by_name
from lendgauge.operators.sizing import repartition_by_key
from lendgauge.operators.skew import HotKeys
from lendgauge.sources.layout import BucketedTable, estimate_bucket_count
from lendgauge.sources.store import Version

LEDGER_TABLE, YEAR = "trans", "trans_year"
BOOKING_ORDER = ("account_id", "trans_date", "trans_id")

_SKEWED_ACCOUNTS = "busy_accounts"


@dataclass(frozen=True, kw_only=True)
class BucketedLedger(Ledger):
    """A ledger whose `rows` combine bucketed `ordinary_rows` with skewed `busy_rows` for the hot keys in `many_rows`."""

    ordinary_rows: DataFrame
    busy_rows: DataFrame
    many_rows: HotKeys

    @classmethod
    def of(
        cls, non_skewed_df: DataFrame, skewed_df: DataFrame, hot_keys: HotKeys
    ) -> "BucketedLedger":
        """Build a ledger from its non-skewed and skewed rows."""
        df = non_skewed_df.unionByName(skewed_df) if hot_keys else non_skewed_df
        return cls(
            df, ordinary_rows=non_skewed_df, busy_rows=skewed_df, many_rows=hot_keys
        )

    def dated(self, start_date: date | None, end_date: date | None) -> Ledger:
        """Filter to the range [`start_date`, `end_date`), with partition pruning by year."""
        return (
            super()
            .dated(start_date, end_date)
            ._where(year_partition_filter(start_date, end_date))
        )

    def _filtered(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Ledger:
        skewed_df = filter_fn(self.busy_rows) if self.many_rows else self.busy_rows
        return self.of(filter_fn(self.ordinary_rows), skewed_df, self.many_rows)

    def _accounts_with_many_rows(self) -> HotKeys:
        return self.many_rows

    def _busy_and_ordinary(
        self, ledger_hot_keys: HotKeys, loan_hot_keys: HotKeys
    ) -> tuple[DataFrame, DataFrame]:
        loan_skewed_df, non_skewed_df = loan_hot_keys.split(
            self.ordinary_rows, "trans_id"
        )
        return self.busy_rows.unionByName(loan_skewed_df), non_skewed_df


def year_partition_filter(start_date: date | None, end_date: date | None) -> str:
    """Return the year partition predicate for dates from `start_date` (inclusive) to `end_date` (exclusive)."""
    return f"{YEAR} between year({literal(start_date)}) and year(date_sub({literal(end_date)}, 1))"


def write_ledger(layer: Version, records: DataFrame) -> None:
    """Parse, deduplicate and write the raw ledger `records` to a draft layer, quarantining invalid rows."""
    hot_keys = HotKeys.find(records, ["account_id"])
    n_buckets = estimate_bucket_count(records, hot_keys.n_rows)
    skewed_df, non_skewed_df = hot_keys.split(records, "trans_id")
    # Shuffles and buckets use the same hash, so each of these tasks writes exactly one bucket.
    splits = {"false": non_skewed_df.repartition(n_buckets, "account_id")}
    if hot_keys:
        # Partitioning on all raw fields co-locates duplicates while still distributing rows with an unparseable id.
        splits["true"] = repartition_by_key(
            skewed_df, list(LAYOUTS[LEDGER_TABLE].raw_types), hot_keys.n_hot_rows
        )
    ledger_df = union_by_name(
        ingest.validate_and_deduplicate(df, LEDGER_TABLE).withColumns(
            column_mapping(busy=is_skewed)
        )
        for is_skewed, df in splits.items()
    ).withColumns(column_mapping(**{YEAR: "if(quarantined, 0, year(trans_date))"}))

    layer.schemas[LEDGER_TABLE] = ledger_df.schema
    layer.notes[LEDGER_TABLE] = {
        "n_buckets": n_buckets,
        "key_hash": hot_keys.key_hash,
        "n_pieces": hot_keys.n_pieces,
    }
    _table(layer).write(ledger_df)
    if hot_keys:
        hot_keys.table.write.parquet(layer.path(_SKEWED_ACCOUNTS))


def read_ledger(layer: Version) -> BucketedLedger:
    """Read a layer's loaded ledger rows, including `YEAR` and the arrival time if the source provided it."""

    def select_loaded_rows(df: DataFrame) -> DataFrame:
        return ingest.get_loaded_rows(
            df, LEDGER_TABLE, [*ingest.get_arrival_columns(df), YEAR]
        )

    metadata = layer.notes[LEDGER_TABLE]
    hot_keys = HotKeys()
    non_skewed_df = select_loaded_rows(
        _table(layer).read(layer.schemas[LEDGER_TABLE]).filter("not busy")
    )
    if not metadata["n_pieces"]:
        return BucketedLedger.of(non_skewed_df, non_skewed_df.filter("false"), hot_keys)
    hot_keys = HotKeys(
        metadata["key_hash"],
        layer.spark.read.parquet(layer.path(_SKEWED_ACCOUNTS)),
        metadata["n_pieces"],
    )
    return BucketedLedger.of(
        non_skewed_df,
        select_loaded_rows(layer.table(LEDGER_TABLE).filter("busy")),
        hot_keys,
    )


def n_ledger_buckets(layer: Version) -> int:
    """Return the bucket count chosen at load time."""
    return layer.notes[LEDGER_TABLE]["n_buckets"]


def _table(layer: Version) -> BucketedTable:
    partition_by = ["quarantined", "busy", YEAR]
    return BucketedTable(
        layer.spark,
        layer.path(LEDGER_TABLE),
        n_ledger_buckets(layer),
        partition_by,
        BOOKING_ORDER,
    )
