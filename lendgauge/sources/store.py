"""Versioned Parquet datasets with atomic commits.

Every write goes to a new folder, and a small commit file written last makes it visible. A job that
fails midway leaves an uncommitted folder, so readers keep seeing the previous version. Nothing
is ever overwritten or deleted. Each location supports one writer at a time.

Commit files are numbered consecutively, so the current version can be found without listing them.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendgauge.concurrency import map_concurrently
from lendgauge.errors import NotPublishedError
from lendgauge.operators.shaping import union_by_name
from lendgauge.sources.files import FileSystem
from lendgauge.sources.tables import LazyTables

_SMALL_TABLES = "small_tables"


@dataclass
class Version:
    """A set of tables written together, with lineage metadata in `notes`. Its name is `<number>-<random>`."""

    spark: SparkSession
    location: str
    name: str
    notes: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)

    @property
    def number(self) -> int:
        """The version number, starting at 1."""
        return _parse_version_number(self.name)

    @property
    def folder(self) -> str:
        """The folder containing this version's tables."""
        return f"{self.location}/{self.name}"

    def path(self, table: str) -> str:
        """Return the path of `table` in this version."""
        return f"{self.folder}/{table}"

    def write(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Write `tables` to a draft version concurrently."""
        self.schemas.update({name: df.schema for name, df in tables.items()})

        def write_table(name: str) -> None:
            tables[name].write.partitionBy(*partition_by).parquet(self.path(name))

        map_concurrently(self.spark, write_table, tables)

    def write_as_one(self, tables: Mapping[str, DataFrame]) -> None:
        """Write small `tables` to a draft version as a single file, with one struct column per table."""
        self.schemas.update({name: df.schema for name, df in tables.items()})
        self.notes[_SMALL_TABLES] = list(tables)
        combined_df = union_by_name(
            df.selectExpr(f"struct(*) as {name}") for name, df in tables.items()
        )
        combined_df.coalesce(1).write.parquet(self.path(_SMALL_TABLES))

    def table(self, name: str) -> DataFrame:
        """Read one table."""
        if name in self.notes.get(_SMALL_TABLES, ()):
            reader = self.spark.read.schema(StructType().add(name, self.schemas[name]))
            return (
                reader.parquet(self.path(_SMALL_TABLES))
                .filter(f"{name} is not null")
                .select(f"{name}.*")
            )
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))

    def tables(self) -> Mapping[str, DataFrame]:
        """Return a lazy mapping of all tables by name."""
        return LazyTables(self.schemas, self.table)


class VersionedDataset:
    """A group of tables with a version history. The latest published version is the current one."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.files = FileSystem(spark, location)
        self._known_versions = 0

    def n_versions(self) -> int:
        """Count the published versions using an exponential search from the last known version."""
        count, stride = self._known_versions, 1
        while stride:
            if self.files.exists(self._commit_path(count + stride)):
                count, stride = count + stride, stride * 2
            else:
                stride //= 2
        self._known_versions = count
        return count

    def exists(self) -> bool:
        """Whether anything has been published."""
        return self.n_versions() > 0

    def version(self, name: str) -> Version:
        """Load the published version identified by the numeric prefix of `name`."""
        commit = json.loads(
            self.files.first_line(self._commit_path(_parse_version_number(name)))
        )
        schemas = {
            table: StructType.fromJson(schema)
            for table, schema in commit["schemas"].items()
        }
        return Version(
            self.spark, self.location, commit["name"], commit["notes"], schemas
        )

    def current(self) -> Version:
        """Return the latest published version."""
        if not (latest_number := self.n_versions()):
            raise NotPublishedError(f"Nothing has been published at {self.location}")
        return self.version(str(latest_number))

    def newest_first(self) -> Iterator[Version]:
        """Iterate lazily over the published versions, newest first."""
        return (self.version(str(number)) for number in range(self.n_versions(), 0, -1))

    def current_if(self, notes: Mapping[str, Any]) -> Version | None:
        """Return the current version if its metadata includes all of `notes` (e.g. the expected inputs), else None."""
        current = self.current() if self.exists() else None
        return current if current and notes.items() <= current.notes.items() else None

    @contextmanager
    def draft(self, notes: Mapping[str, Any] | None = None) -> Iterator[Version]:
        """Yield a draft version to write and inspect. It is published only if the block exits without an error."""
        name = f"{self.n_versions() + 1:010d}-{uuid.uuid4().hex[:12]}"
        version = Version(self.spark, self.location, name, dict(notes or {}))
        yield version
        schemas = {
            table: schema.jsonValue() for table, schema in version.schemas.items()
        }
        commit = {"name": name, "notes": version.notes, "schemas": schemas}
        self.files.create(self._commit_path(version.number), json.dumps(commit))

    def publish(
        self, tables: Mapping[str, DataFrame], notes: Mapping[str, Any] | None = None
    ) -> Version:
        """Write `tables` and commit them as the current version."""
        with self.draft(notes) as version:
            version.write(tables)
        return version

    def _commit_path(self, number: int) -> str:
        return f"{self.location}/_commits/{number:010d}"


def _parse_version_number(name: str) -> int:
    return int(name.partition("-")[0])
