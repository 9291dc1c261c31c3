"""The root storage location for job outputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lendgauge.sources.partitioned import (
    BUCKET,
    AppendTable,
    KeyedTable,
    PartitionedTable,
)
from lendgauge.sources.scratch import new_scratch_path
from lendgauge.sources.staging import StagedFolder
from lendgauge.sources.store import VersionedDataset


@dataclass(frozen=True)
class Warehouse:
    """Named datasets and tables under one location on shared storage."""

    spark: SparkSession
    location: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's checkpoint directory. It lasts until the application ends."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def dataset(self, name: str) -> VersionedDataset:
        """Return a dataset whose tables are replaced atomically, with all previous versions retained."""
        return VersionedDataset(self.spark, f"{self.location}/{name}")

    def folder(self, name: str) -> StagedFolder:
        """Return a directory of tables that are replaced at fixed paths, so they can be read without this library."""
        return StagedFolder(self.spark, f"{self.location}/{name}")

    def append_table(self, name: str) -> AppendTable:
        """Return an append-only table."""
        return AppendTable(self.spark, f"{self.location}/{name}")

    def partitioned_table(self, name: str, partition_by: str) -> PartitionedTable:
        """Return a table that is overwritten one partition at a time."""
        return PartitionedTable(self.spark, f"{self.location}/{name}", partition_by)

    def keyed_table(
        self, name: str, key_columns: Sequence[str], partition_by: str = BUCKET
    ) -> KeyedTable:
        """Return a table that supports upserts by key. By default it is bucketed on the first key column."""
        return KeyedTable(
            self.spark, f"{self.location}/{name}", key_columns, partition_by
        )

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint path, colocated with its output so both are retained or deleted together."""
        return f"{self.location}/_streams/{name}"
