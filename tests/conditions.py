"""Test helpers for overriding the session config and inspecting data files, query plans and Spark jobs."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lendgauge.operators import skew


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def large_input_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths: no auto-broadcast, multi-partition sorts and a 20-row hot key threshold."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        patch.object(skew, "ROWS_PER_PIECE", 20),
    ):
        yield


def list_data_files(table_path: str) -> set[Path]:
    """List the Parquet files under `table_path`, skipping the underscore-prefixed paths that readers ignore."""
    files = Path(table_path).rglob("*.parquet")
    return {
        file
        for file in files
        if not any(part.startswith("_") for part in file.relative_to(table_path).parts)
    }


def read_rows_without_spark(path: str | Path, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet file or directory with PyArrow."""
    return [
        tuple(row.values())
        for row in pq.read_table(path, columns=list(columns)).to_pylist()
    ]


def list_files_without_account(
    table_path: str, account_id: int, partition: str = ""
) -> set[Path]:
    """List all of a table's data files except the one that contains the account (in `partition`, if given)."""
    files = list_data_files(table_path)
    [account_file] = [
        file
        for file in files
        if partition in str(file)
        and (account_id,) in read_rows_without_spark(file, "account_id")
    ]
    assert len(files) > 1
    return files - {account_file}


@contextmanager
def unreadable(files: set[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any job that opens one fails."""
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(b"?" * len(content))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


class ScanMetrics(NamedTuple):
    text: str
    n_files: int
    n_rows: int


def collect_scan_metrics(df: DataFrame) -> list[ScanMetrics]:
    """Execute `df` and return the number of files selected and rows read by each file scan."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.metrics().contains("numFiles")
    )
    return [
        ScanMetrics(
            s.toString(),
            *(s.metrics().apply(m).value() for m in ("numFiles", "numOutputRows"))
        )
        for s in scans
    ]


def get_operators_above_scan(plan: str, scan_pattern: str) -> list[str]:
    """Return the single scan that matches `scan_pattern`, followed by its ancestor operators in the plan."""
    lines = plan.splitlines()
    [scan_index] = [
        index for index, line in enumerate(lines) if re.search(scan_pattern, line)
    ]
    operators, depth = [], len(lines[scan_index])
    for line in reversed(lines[: scan_index + 1]):
        indent = re.match(r"[ :+-]*", line).end()
        if indent < depth:
            operators.append(line[indent:])
            depth = indent
    return operators


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
