"""File utilities built on the Hadoop API, so they work wherever Spark can read: HDFS, object stores, local disk."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop FileSystem for `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, class_name)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._hadoop.exists(self._path(path))

    def names(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory is missing."""
        matches = self._hadoop.globStatus(self._path(f"{directory}/{pattern}")) or []
        return [status.getPath().getName() for status in matches]

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def first_line(self, path: str) -> str | None:
        """Read the first line of a UTF-8 file, such as one written by `create`."""
        stream_reader = self._java("java.io.InputStreamReader")(
            self._hadoop.open(self._path(path)), "UTF-8"
        )
        with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
            return reader.readLine()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(path))

    def create(self, path: str, line: str) -> None:
        """Create a single-line file atomically, so readers never see a partial write."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        with closing(self._hadoop.create(self._path(temp_path), False)) as stream:
            stream.write(f"{line}\n".encode())
        self.rename(temp_path, path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory, creating parent directories as needed. Fail if the target already exists."""
        target = self._path(new_path)
        self._hadoop.mkdirs(target.getParent())
        if self._hadoop.exists(target) or not self._hadoop.rename(
            self._path(path), target
        ):
            raise OSError(f"Could not rename {path} to {new_path}")

    def new_temporary_folder(self, parent_dir: str) -> str:
        """Create a unique subdirectory of `parent_dir`. Only the subdirectory is deleted on application exit."""
        temp_dir = self._new_folder(parent_dir)
        self._hadoop.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def brief_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique temporary subdirectory of `parent_dir` and delete it when the context exits."""
        temp_dir = self._new_folder(parent_dir)
        try:
            yield temp_dir
        finally:
            self._hadoop.delete(self._path(temp_dir), True)

    def _new_folder(self, parent_dir: str) -> str:
        directory = f"{parent_dir.rstrip('/')}/lendgauge-{uuid.uuid4().hex}"
        self.make_folder(directory)
        return directory
