"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from lendgauge.errors import LendgaugeError
from lendgauge.operators.totals import observe_aggregates
from lendgauge.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = (
    WeakKeyDictionary()
)
_single_machine_folder: str | None = None
_scoped_folder: ContextVar[str | None] = ContextVar("brief_folder", default=None)


def set_local_scratch_folder(folder: str | None) -> None:
    """Set the fallback for local sessions with no checkpoint folder. Meant for entry points; ignored on clusters."""
    global _single_machine_folder
    _single_machine_folder = folder


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    fallback = (
        _single_machine_folder if re.fullmatch(r"local(\[.*])?", sc.master) else None
    )
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir() or fallback
    )
    if not folder:
        raise LendgaugeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return folder


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    folders = _application_folders.setdefault(spark.sparkContext, {})
    if shared_folder not in folders:
        folders[shared_folder] = FileSystem(spark, shared_folder).new_temporary_folder(
            shared_folder
        )
    return folders[shared_folder]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage that is valid for the lifetime of the application."""
    return f"{_get_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back, truncating their lineage.

    Uses Parquet rather than an RDD checkpoint, so downstream steps get column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    scoped_folder = _scoped_folder.get()
    path = (
        f"{scoped_folder}/{purpose}-{uuid.uuid4().hex}"
        if scoped_folder
        else new_scratch_path(spark, purpose)
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, so long-running jobs do not accumulate scratch tables.

    Anything else materialized inside the block is also cleaned up on exit.
    """
    parent = _get_application_folder(rows.sparkSession)
    with FileSystem(rows.sparkSession, parent).brief_folder(parent) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield materialize(rows, purpose)
        finally:
            _scoped_folder.reset(token)


def materialize_with_totals(
    rows: DataFrame, purpose: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return them with the global `aggregates` observed during the write."""
    rows, observation = observe_aggregates(rows, **aggregates)
    return materialize(rows, purpose), observation.get
