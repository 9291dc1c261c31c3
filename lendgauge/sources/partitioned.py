"""Incrementally loaded tables, where each load reads and writes only the affected partitions.

Each table is a plain partitioned Parquet folder: Spark writes it with `partitionBy` and prunes partitions on read, and
any reader finds the current rows at its path. Loads go through a `StagedFolder`, so they apply atomically and once.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import isqrt
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendgauge.errors import NotPublishedError
from lendgauge.functions.literals import is_in
from lendgauge.operators.totals import observe_aggregates
from lendgauge.sources.scratch import materialized_briefly
from lendgauge.sources.staging import StagedFolder

BUCKET, LOAD = "bucket", "load"
# A table is rebucketed when its row count requires at least this multiple of its current bucket count.
REBUCKET_FACTOR = 4

# Metadata file holding the bucket count and the schema, which cannot be inferred for an empty table.
_DEFINITION = "_definition"


def bucket_count_for_rows(n_rows: int) -> int:
    """Return a power of two near sqrt(n_rows) / 3: 128 for 100,000 rows, and 32,768 for ten billion.

    Every load lists all buckets and rewrites those containing its keys. The square root keeps both costs low.
    """
    return 1 << (isqrt(n_rows) // 4).bit_length()


class Table:
    """Base class for incrementally loaded tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._spark = spark
        self._folder = StagedFolder(spark, location)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.files.exists(f"{self.location}/{_DEFINITION}")

    def has_label(self, label: str) -> bool:
        """Return whether a load was committed under `label`."""
        return self._folder.has_label(label)

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._scan("true")

    def _scan(self, condition: str) -> DataFrame:
        definition = self._definition()
        schema = StructType.fromJson(definition["schema"])
        storage_schema = (
            StructType(list(schema)).add(BUCKET, "integer")
            if definition["n_buckets"]
            else schema
        )
        return (
            self._spark.read.schema(storage_schema)
            .parquet(self.location)
            .filter(condition)
            .select(schema.names)
        )

    def _definition(self) -> dict[str, Any]:
        self._folder.require_whole()
        if not self.exists():
            raise NotPublishedError(f"There is no table at {self.location}")
        return json.loads(
            self._folder.files.first_line(f"{self.location}/{_DEFINITION}")
        )

    @contextmanager
    def _load(
        self, schema: StructType, label: str | None, n_buckets: int | None = None
    ) -> Iterator[str]:
        """Yield the staging folder for a load's partitions, and commit it on success."""
        with self._folder.change(label) as staging_path:
            yield staging_path
            definition = {
                "schema": schema.toNullable().jsonValue(),
                "n_buckets": n_buckets,
            }
            if not self.exists() or self._definition() != definition:
                self._folder.files.create(
                    f"{staging_path}/{_DEFINITION}", json.dumps(definition)
                )


class AppendTable(Table):
    """An append-only table. Each load is written to its own immutable partition."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append `df`, unless a load was already committed under `label`."""
        if not self.has_label(label):
            with self._load(df.schema, label) as staging_path:
                df.write.parquet(f"{staging_path}/{LOAD}={label}")


class PartitionedTable(Table):
    """A table overwritten one partition at a time. The `partition_by` column must hold non-null dates or numbers."""

    def __init__(self, spark: SparkSession, location: str, partition_by: str):
        super().__init__(spark, location)
        self._partition_by = partition_by

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings, in ascending order."""
        fs = self._folder.files
        folders = fs.names(self.location, f"{self._partition_by}=*")
        return sorted(
            name.partition("=")[2]
            for name in folders
            if fs.names(f"{self.location}/{name}", "*.parquet")
        )

    def replace(self, partition: str, df: DataFrame) -> None:
        """Overwrite `partition` with `df`, which may be empty and must contain only rows of that partition."""
        with self._load(df.schema, None) as staging_path:
            self._by_partition(df).write.partitionBy(self._partition_by).parquet(
                staging_path
            )
            self._folder.files.make_folder(
                f"{staging_path}/{self._partition_by}={partition}"
            )

    def _by_partition(self, df: DataFrame) -> DataFrame:
        """Repartition so small partitions get one file and large ones many tasks, even in streams without AQE."""
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return df.hint("rebalance", self._partition_by)
        return df.repartitionByRange(self._partition_by, F.xxhash64(*df.columns))


class KeyedTable(PartitionedTable):
    """A table that supports upserts by `key`. A key may have multiple rows, which are replaced together.

    It is partitioned either by one of the key columns or by a hash `BUCKET` of the first, which must be a numeric id.
    The bucket count scales with the row count. An upsert rewrites only the partitions that contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        partition_by: str = BUCKET,
    ):
        super().__init__(spark, location, partition_by)
        self.key = list(key)

    @property
    def n_buckets(self) -> int | None:
        """The current bucket count, or None if the table is partitioned by a data column."""
        return self._definition()["n_buckets"]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If `keys` is given, return only matching rows and scan only their partitions."""
        if keys is None:
            return super().read()
        df = self._scan_of(keys.selectExpr(self._partitions_touched()).first()[0])
        return df.join(keys.select(self.key).distinct(), self.key, "left_semi").select(
            df.columns
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert `df`, replacing existing rows with the same keys. A given `label` is applied only once."""
        if label and self.has_label(label):
            return
        with self._arrival(df) as (source, n_rows, partitions):
            if not self.exists():
                self._write(
                    source,
                    label,
                    (
                        bucket_count_for_rows(n_rows)
                        if self._partition_by == BUCKET
                        else None
                    ),
                )
            elif n_rows or label:
                target = self._scan_of(partitions)
                keys = source.select(self.key).distinct()
                unchanged = target.join(
                    keys,
                    [target[name].eqNullSafe(keys[name]) for name in self.key],
                    "left_anti",
                )
                merged = source.unionByName(unchanged, allowMissingColumns=True)
                n_written = self._write(
                    merged, label, self.n_buckets, max(len(partitions), 1)
                )
                self._grow(n_written // max(len(partitions), 1))

    def insert_new(self, df: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table."""
        self._upsert_unless_stored(df, self.key)

    def upsert_changed(self, df: DataFrame) -> None:
        """Upsert only new or changed rows. The table must have one row per key."""
        self._upsert_unless_stored(df, df.columns)

    def _upsert_unless_stored(self, df: DataFrame, join_cols: Sequence[str]) -> None:
        self._folder.finish()
        if not self.exists():
            self.upsert(df)
            return
        with self._arrival(df) as (source, _, partitions):
            target = self._scan_of(partitions)
            self.upsert(
                source.join(
                    target,
                    [source[name].eqNullSafe(target[name]) for name in join_cols],
                    "left_anti",
                )
            )

    @contextmanager
    def _arrival(self, df: DataFrame) -> Iterator[tuple[DataFrame, int, list]]:
        """Materialize `df` and yield it with its row count and the partitions it affects in the existing table."""
        self._folder.finish()
        partition_aggregates = (
            {"partitions": self._partitions_touched()} if self.exists() else {}
        )
        observed_df, observation = observe_aggregates(
            df, n_rows="count(*)", **partition_aggregates
        )
        with materialized_briefly(observed_df, "load") as materialized_df:
            yield materialized_df, observation.get["n_rows"], observation.get.get(
                "partitions", []
            )

    def _write(
        self,
        df: DataFrame,
        label: str | None,
        n_buckets: int | None,
        n_affected: int | None = None,
    ) -> int:
        """Overwrite the `n_affected` partitions covered by `df` (all buckets by default) and return the row count."""
        if n_buckets:
            partitioned_df = df.withColumn(BUCKET, F.expr(self._bucket(n_buckets)))
            n_tasks = min(
                n_affected or n_buckets,
                int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            )
            partitioned_df = partitioned_df.repartition(n_tasks, BUCKET)
        else:
            partitioned_df = self._by_partition(df)
        observed_df, observation = observe_aggregates(partitioned_df, n_rows="count(*)")
        with self._load(df.schema, label, n_buckets) as staging_path:
            observed_df.write.partitionBy(self._partition_by).parquet(staging_path)
            for old_bucket in (
                []
                if n_affected
                else self._folder.files.names(self.location, f"{BUCKET}=*")
            ):
                self._folder.files.make_folder(f"{staging_path}/{old_bucket}")
        return observation.get["n_rows"]

    def _grow(self, rows_per_bucket: int) -> None:
        """Rebucket the table if it has outgrown its bucket count, which takes at least fourfold growth."""
        n_buckets = self.n_buckets
        if (
            n_buckets
            and bucket_count_for_rows(rows_per_bucket * n_buckets)
            >= REBUCKET_FACTOR * n_buckets
        ):
            df = self.read()
            if (
                required_buckets := bucket_count_for_rows(df.count())
            ) >= REBUCKET_FACTOR * n_buckets:
                self._write(df, None, required_buckets)

    def _scan_of(self, partitions: Sequence) -> DataFrame:
        return self._scan(
            is_in(self._partition_by, partitions) if partitions else "false"
        )

    def _partitions_touched(self) -> str:
        return f"collect_set({self._bucket(self.n_buckets) if self._partition_by == BUCKET else self._partition_by})"

    def _bucket(self, n_buckets: int) -> str:
        return f"int(pmod(xxhash64(bigint({self.key[0]})), {n_buckets}))"
