"""Typed source tables used by all downstream stages."""

from collections.abc import Callable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from lendgauge.bank import ingest
from lendgauge.bank.layouts import LAYOUTS
from lendgauge.bank.ledger import Ledger
from lendgauge.bank.records import parquet_records
from lendgauge.bank.stored_ledger import read_ledger
from lendgauge.sources.store import Version
from lendgauge.sources.tables import LazyTables


class BankTables(LazyTables):
    """Typed tables keyed by their name in `LAYOUTS`, backed by any mapping of DataFrames."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        super().__init__(tables, tables.__getitem__)

    @cached_property
    def ledger(self) -> Ledger:
        """The `trans` table, wrapped for per-account processing."""
        return Ledger(self["trans"])


class RawBankTables(BankTables):
    """Tables parsed lazily from the untyped records returned by `read_records`."""

    def __init__(self, read_records: Callable[[str], DataFrame]):
        super().__init__(
            LazyTables(
                LAYOUTS,
                lambda table: ingest.build_typed_table(read_records(table), table),
            )
        )
        self._records = read_records

    @cached_property
    def ledger(self) -> Ledger:
        """The ledger, kept raw so that a job parses only the rows it needs."""
        return Ledger(self._records("trans"), is_raw=True)


class StoredBankTables(BankTables):
    """Tables backed by the loaded rows of a stored source layer."""

    def __init__(self, layer: Version):
        super().__init__(
            LazyTables(
                layer.schemas,
                lambda table: ingest.get_loaded_rows(layer.table(table), table),
            )
        )
        self._layer = layer

    @cached_property
    def ledger(self) -> Ledger:
        """The typed, bucketed ledger, with each row's arrival time if the source provided it."""
        return read_ledger(self._layer)


def read_typed_tables(spark: SparkSession, data_dir: str) -> BankTables:
    """Read typed tables from the `raw_*` Parquet tables in `data_dir`."""
    return RawBankTables(partial(parquet_records, spark, data_dir))


def read_loaded_tables(source_layer: Version) -> BankTables:
    """Read the tables of a stored source layer."""
    return StoredBankTables(source_layer)
