"""Broadcast size checks, and task counts for operations that hold their rows in memory.

The size check sums the sizes of a DataFrame's input files, so it triggers no Spark job. An input of unknown size counts
as large. Setting `spark.sql.autoBroadcastJoinThreshold` to -1 makes every input count as large.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Grouping and sorting a ledger row takes about 700 bytes, although it may occupy only 15 in a compressed file.
ROWS_PER_TASK = 500_000


def required_task_count(n_rows: int) -> int:
    """Return the minimum task count for at most `ROWS_PER_TASK` rows per task, assuming an even distribution."""
    return max(-(-n_rows // ROWS_PER_TASK), 1)


def repartition_by_key(df: DataFrame, key: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition `df` by `key` into enough partitions for `n_rows`, and at least one per core.

    Spark relies on `spark.sql.shuffle.partitions` and compressed size, so it picks the count only if one task suffices.
    """
    if (n_tasks := required_task_count(n_rows)) == 1:
        return df.repartition(*key)
    return df.repartition(
        max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), *key
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the session's broadcast threshold."""
    return input_bytes(df) <= _broadcast_threshold(df)


def input_bytes(df: DataFrame) -> int:
    """Return the total input size of `df` in bytes, before any filtering."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
