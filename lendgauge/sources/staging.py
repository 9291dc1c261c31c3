"""Atomically replace a set of entries in a folder while preserving their paths.

Spark's overwrite modes delete the old files before the new ones are in place, so a crash in between loses data. Here,
new entries are written to a staging folder, committed with a one-line marker file, and only then moved into place.
The next writer completes any interrupted commit. Nothing is deleted: replaced entries are archived in `_superseded`.
Spark and Hadoop skip names that begin with an underscore, so a plain reader sees only the current entries.

A folder supports one writer at a time. As with any overwrite, DataFrames read before a change must be read again.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lendgauge.errors import NotPublishedError, IncompleteCommitError
from lendgauge.sources.files import FileSystem


class StagedFolder:
    """A folder on shared storage whose entries, such as partitions or tables, are replaced atomically."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = location.rstrip("/")
        self.files = FileSystem(spark, location)
        self._marker = f"{self.location}/_committed"

    @contextmanager
    def change(self, label: str | None = None) -> Iterator[str]:
        """Yield a new staging folder. If the block succeeds, its entries replace existing ones with the same names."""
        self.finish()
        commit_id = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        )
        yield f"{self.location}/_staged/{commit_id}"
        self.files.create(self._marker, f"{commit_id} {label or commit_id}")
        self.finish()

    def finish(self) -> None:
        """Apply the pending commit, if any. Safe to interrupt and retry at any point."""
        if not self.files.exists(self._marker):
            return
        commit_id, _, label = self.files.first_line(self._marker).partition(" ")
        staging_path = f"{self.location}/_staged/{commit_id}"
        for entry in self.files.names(staging_path, "*"):
            if self.files.exists(target_path := f"{self.location}/{entry}"):
                self.files.rename(
                    target_path, f"{self.location}/_superseded/{commit_id}/{entry}"
                )
            self.files.rename(f"{staging_path}/{entry}", target_path)
        self.files.rename(self._marker, f"{self.location}/_applied/{label}")

    def has_label(self, label: str) -> bool:
        """Return whether `label` was committed, to detect replayed loads. Writer only: applies any pending commit."""
        self.finish()
        return self.files.exists(f"{self.location}/_applied/{label}")

    def table(self, entry: str) -> DataFrame:
        """Read `entry` as a plain Parquet table."""
        self.require_whole()
        if not self.files.exists(path := f"{self.location}/{entry}"):
            raise NotPublishedError(f"Nothing has been published at {path}")
        return self._spark.read.parquet(path)

    def require_whole(self) -> None:
        """Raise `IncompleteCommitError` if a commit is pending, so readers do not see a partially applied change."""
        if self.files.exists(self._marker):
            raise IncompleteCommitError(
                f"A change to {self.location} is being put in place. If its job has died, start that job again"
            )
