"""Streaming reads from an inbox directory, with exactly-once micro-batch writes."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendgauge.plans.warehouse import Warehouse
from lendgauge.sources.partitioned import Table
from lendgauge.sources.scratch import materialized_briefly
from lendgauge.sources.tables import SCHEMAS

# A backlog is split into micro-batches of this size.
MAX_BYTES_PER_BATCH = 4 << 30
# By default Spark ignores files more than a week older than the newest one, which would drop late-arriving files.
_UNLIMITED_FILE_AGE = "36500d"
# State grows with history, so keep it on disk in RocksDB. Spark's default state store would hold it all on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state options for a streaming query.

    Attributes:
        every: Processing-time trigger interval, such as "1 minute". If unset, process the available data and stop.
        state_partitions: Number of state store partitions, fixed when the query first starts. Every partition commits
            in every micro-batch, so use about one per core. Defaults to the session's shuffle partitions.
        horizon: Watermark delay, such as "30 days", that bounds a ledger stream's deduplication state. It assumes no
            row first arrives after one whose `received_at` is that much later; older rows are dropped as duplicates.
            Also fixed when the query first starts. If unset, every id is retained and rows may arrive in any order.
    """

    every: str | None = None
    state_partitions: int | None = None
    horizon: str | None = None


CATCH_UP = StreamOptions()


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    table: str,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under `inbox_path`, oldest first, using the declared schema of the input `table`."""
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_bytes,
        "maxFileAge": _UNLIMITED_FILE_AGE,
    }
    return (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(inbox_path)
    )


def deduplicate_stream(
    df: DataFrame, key: str, watermark_delay: str | None = None
) -> DataFrame:
    """Keep the first row for each numeric `key` in a stream whose duplicates are exact copies.

    Streaming deduplication has no map-side combine, so every duplicate would be shuffled to the task that owns its key.
    To limit skew, each input task first deduplicates within each Arrow batch, shrinking a hot key by up to 10,000x.

    With a `watermark_delay`, keys are evicted from state once their `received_at` is that far behind the latest.
    Duplicates keep their original arrival time, so they are always dropped: by key, or after eviction by the watermark.
    """

    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        is_first = np.zeros(len(keys), bool)
        is_first[
            np.unique(keys.dictionary_encode("encode").indices, return_index=True)[1]
        ] = True
        return pa.array(is_first)

    prefiltered_df = df.filter(
        F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()(key)
    )
    if watermark_delay:
        return prefiltered_df.withWatermark(
            "received_at", watermark_delay
        ).dropDuplicates([key, "received_at"])
    return prefiltered_df.dropDuplicates([key])


def start(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    target: Table,
    write_batch: Callable[[DataFrame, str], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls `write_batch(batch_df, label)` with the new or updated rows of each micro-batch.

    `write_batch` may read the batch repeatedly, and its last step must be to commit to `target` under that label.
    Spark replays the last batch after a crash, and the label shows whether it was already committed.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        # The state store only advances if the batch is computed, so materialize it even on a replay.
        with materialized_briefly(batch_df, "batch") as materialized_df:
            if not target.has_label(label):
                write_batch(materialized_df, label)

    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", warehouse.stream_checkpoint(name)
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    spark = df.sparkSession
    with _stream_start_lock:
        settings = {
            key: value
            for key, value in _ROCKSDB_STATE_CONF.items()
            if spark.conf.get(key, None) is None
        }
        if options.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
        with _override_conf(spark, settings):
            return (
                writer.trigger(**trigger).foreachBatch(write_batch_idempotently).start()
            )


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config so that a streaming query can copy it at startup."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
