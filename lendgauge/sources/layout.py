"""Storage layouts: range clustering for lookups by id, and bucketing for joins and aggregations on a key."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendgauge.functions.literals import literal
from lendgauge.operators.sizing import input_bytes, required_task_count
from lendgauge.sources.files import FileSystem

# Each bucket is processed by one task. Buckets shrink below the maximum size only so that every core gets one.
MIN_BUCKET_BYTES = 1 << 20
MAX_BUCKET_BYTES = 256 << 20
# The size Spark reports for an input without statistics, such as a JDBC table.
_UNKNOWN_SIZE = (1 << 63) - 1
# With these settings Spark neither splits a file nor packs two into one task.
_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "32t",
    "spark.sql.files.openCostInBytes": "32t",
    "spark.sql.files.maxPartitionNum": str((1 << 31) - 1),
}

_table_registration_lock = Lock()


def cluster_by_range(df: DataFrame, *key: str) -> DataFrame:
    """Range-partition and sort `df` so that each output file holds a disjoint, sorted range of `key`.

    Any reader can then use Parquet statistics to skip files when filtering on the first column. Additional columns let
    a skewed value span multiple files. Range boundaries are sampled, so materialize `df` first if it is expensive.
    """
    return df.repartitionByRange(*key).sortWithinPartitions(*key)


def estimate_bucket_count(source_df: DataFrame, n_rows: int) -> int:
    """Estimate a bucket count from the input size of `source_df`, or use the shuffle partition count if it is unknown.

    Compressed file size is a poor proxy for memory use, so the count is raised if `n_rows` requires more tasks.
    """
    spark = source_df.sparkSession
    size = input_bytes(source_df)
    if size >= _UNKNOWN_SIZE:
        target = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        target = max(
            size // MAX_BUCKET_BYTES,
            min(size // MIN_BUCKET_BYTES, spark.sparkContext.defaultParallelism),
            1,
        )
    return min(
        max(target, required_task_count(n_rows)),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def create_task_per_file_session(spark: SparkSession) -> SparkSession:
    """Create a session that reads one file per task and inherits the SQL and file system settings of `spark`."""
    session = spark.newSession()
    overrides = spark.conf.getAll.items() - session.conf.getAll.items()
    inherited_conf = {
        key: value
        for key, value in overrides
        if key.startswith("fs.") or spark.conf.isModifiable(key)
    }
    for key, value in (inherited_conf | _ONE_TASK_PER_FILE_CONF).items():
        session.conf.set(key, value)
    return session


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table at `path`, bucketed into `n_buckets` by its first sort column.

    Spark can group and join on that column without a shuffle, and prunes to one bucket for an equality filter.
    Bucketing metadata lives only in the catalog, so each session registers the files as an external table on demand.

    Attributes:
        edition: distinguishes successive versions of the data at the same path.
    """

    spark: SparkSession
    path: str
    n_buckets: int
    partition_by: Sequence[str]
    sort_by: Sequence[str]
    edition: str = ""

    @property
    def name(self) -> str:
        """The table name in the catalog."""
        return (
            "lendgauge_"
            + sha256(f"{self._location} {self.edition}".encode()).hexdigest()[:24]
        )

    @property
    def _location(self) -> str:
        return FileSystem(self.spark, self.path).absolute(self.path)

    def write(self, df: DataFrame) -> None:
        """Create the table from `df`. Each task writes one file per bucket and partition for which it has rows."""
        writer = df.write.partitionBy(*self.partition_by).bucketBy(
            self.n_buckets, self.sort_by[0]
        )
        writer.sortBy(*self.sort_by).saveAsTable(
            self.name, "parquet", path=self._location
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read the table, registering it if needed. `schema` must be the schema it was written with."""
        with _table_registration_lock:
            if not self.spark.catalog.tableExists(self.name):
                self._declare(schema)
        return self.spark.table(self.name).select(schema.names)

    def forget(self) -> None:
        """Drop the table from the catalog. It is external, so its files are not deleted."""
        self.spark.sql(f"drop table if exists {self.name}")

    def _declare(self, schema: StructType) -> None:
        """Register the table via a temporary name, since it would read as empty until its partitions are recovered."""
        temp_table = f"lendgauge_draft_{uuid.uuid4().hex}"
        self.spark.sql(
            f"""create table {temp_table} ({schema.toNullable().toDDL()}) using parquet
            partitioned by ({", ".join(self.partition_by)})
            clustered by ({self.sort_by[0]}) sorted by ({", ".join(self.sort_by)}) into {self.n_buckets} buckets
            location {literal(self._location)}"""
        )
        self.spark.catalog.recoverPartitions(temp_table)
        self.spark.sql(f"alter table {temp_table} rename to {self.name}")
