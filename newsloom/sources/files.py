"""Metadata access to any file system that Spark can read."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system's scheme and authority."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self) -> None:
        """Create this directory and any missing parents."""
        if not self._system.mkdirs(self._path):
            raise OSError(f"Could not create {self._path.toString()}.")

    def take_place_of(self, target: "Location") -> None:
        """Atomically rename this file over ``target``, so that readers see either the old file or the new one."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(self._path, target._path, options)

    def create_text(self, text: str) -> None:
        """Create a small text file via a temporary file and a rename, so that partial writes are never visible."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"Could not create {self._path.toString()}.")


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging directory path that readers of ``parent`` ignore, and delete it on exit."""
    path = f"{parent}/_draft-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        staging_dir = Location(spark, path)
        staging_dir._system.delete(staging_dir._path, True)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value, such as settings, to a new JSON file."""
    Location(spark, path).create_text(json.dumps(value))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by :func:`write_json`."""
    return json.loads(Location(spark, path).read_text())
