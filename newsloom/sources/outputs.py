"""Atomic outputs that are safe against job failures and reruns.

Tables and models are never overwritten in place. Each write goes to a new versioned directory and
becomes visible once its commit marker is written to ``_commits``. Readers see either the old or the new
output, never a partial write, and a rerun supersedes earlier results. Cleanup of superseded directories
is left to the storage retention policy. Concurrent writers to the same output are not supported.

Exports and reports are for consumers that do not use this commit protocol. They have fixed file names,
and each file is replaced atomically.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from newsloom.operators.ordering import latest_per_key
from newsloom.runtime import materialize
from newsloom.sources.files import Location, draft_folder, read_json, write_json

_FULL_SNAPSHOT = "whole"


class MissingOutputError(FileNotFoundError):
    """Raised when an output was never committed or is missing committed files."""


class VersionedOutput:
    """A versioned output directory in which the latest committed version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[str]:
        """Return the committed version names, oldest first."""
        markers = Location(self.spark, f"{self.path}/_commits").names()
        return [
            name.removesuffix(".json") for name in markers if name.endswith(".json")
        ]

    def publish(
        self,
        write_fn: Callable[[str], object],
        label: str = _FULL_SNAPSHOT,
        **metadata: object,
    ) -> str:
        """Write a new version directory with ``write_fn``, commit it and return its path."""
        existing_versions = self.versions()
        version_number = (
            int(existing_versions[-1].split("-")[0]) + 1 if existing_versions else 1
        )
        version = f"{version_number:010d}-{label}-{uuid.uuid4().hex[:8]}"
        version_dir = f"{self.path}/{version}"
        write_fn(version_dir)
        write_json(
            self.spark,
            self._marker(version),
            {"bytes": Location(self.spark, version_dir).size(), **metadata},
        )
        return version_dir

    def current(self) -> str:
        """Return the latest committed version's directory after checking its size against the commit metadata."""
        version = self._live_versions()[-1]
        version_dir = f"{self.path}/{version}"
        expected_bytes = self._notes(version)["bytes"]
        actual_bytes = Location(self.spark, version_dir).size()
        if actual_bytes != expected_bytes:
            raise MissingOutputError(
                f"{version_dir} is incomplete: it holds {actual_bytes:,} of {expected_bytes:,} bytes."
            )
        return version_dir

    def _live_versions(self) -> list[str]:
        """Return the latest full snapshot and the incremental versions committed after it."""
        versions = self.versions()
        if not versions:
            raise MissingOutputError(f"Nothing complete has been saved in {self.path}.")
        start = max(
            (
                i
                for i, version in enumerate(versions)
                if f"-{_FULL_SNAPSHOT}-" in version
            ),
            default=0,
        )
        return versions[start:]

    def _marker(self, version: str) -> str:
        return f"{self.path}/_commits/{version}.json"

    def _notes(self, version: str) -> dict:
        return read_json(self.spark, self._marker(version))


class Table(VersionedOutput):
    """A versioned table stored as Parquet."""

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows, unaffected by later writes."""
        return self._scan(self._live_versions())

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if nothing has been committed yet."""
        return (
            self.read() if self.versions() else self.spark.createDataFrame([], schema)
        )

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Replace the table contents with ``df`` and return the written rows."""
        return self._write(df, _FULL_SNAPSHOT, partition_by)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, skipping it if a restart is replaying the last committed batch."""
        label = f"batch{batch_id}"
        if not any(f"-{label}-" in version for version in self.versions()[-1:]):
            self._write(df, label)

    def _write(
        self, df: DataFrame, label: str, partition_by: str | None = None
    ) -> DataFrame:
        write_fn = partial(df.write.parquet, partitionBy=partition_by)
        version_dir = self.publish(write_fn, label, schema=df.schema.jsonValue())
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def _scan(self, versions: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._notes(versions[-1])["schema"])
        version_dirs = [f"{self.path}/{version}" for version in versions]
        return self.spark.read.schema(schema).parquet(*version_dirs)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Rows are deduplicated by key, keeping the highest value of the ``newest`` column, or the latest write if unset.
    """

    MAX_CHANGE_SETS = 16

    def __init__(
        self, spark: SparkSession, path: str, key: str, newest: str | None = None
    ):
        super().__init__(spark, path)
        self._key = key
        self._order = [newest, "_version"] if newest else ["_version"]

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        version_dfs = [self._scan([version]) for version in self._live_versions()]
        if len(version_dfs) == 1:
            return version_dfs[0]
        indexed_dfs = (
            df.withColumn("_version", lit(i)) for i, df in enumerate(version_dfs)
        )
        return latest_per_key(
            reduce(DataFrame.unionByName, indexed_dfs), self._key, *self._order
        ).drop("_version")

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the written rows.

        The operation is idempotent. Change sets are periodically compacted into a new full snapshot.
        """
        written_df = self._write(df, "changes")
        if len(self._live_versions()) > self.MAX_CHANGE_SETS:
            self.replace(self.read())
        return written_df


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` as JSON Lines to an unversioned directory, replacing any previous export, and read it back.

    All new files are staged before any is moved into place. Surplus files from the previous export are
    truncated. Unrelated files in the directory are left untouched.
    """
    spark = df.sparkSession
    with draft_folder(spark, path) as staging_dir:
        df.write.json(staging_dir)
        part_files = [
            name
            for name in Location(spark, staging_dir).names()
            if name.startswith("part-")
        ]
        source_by_target = {
            f"export-{i:06d}.json": name for i, name in enumerate(part_files)
        }
        for name in Location(spark, path).names():
            if re.fullmatch(r"export-\d+\.json", name) and name not in source_by_target:
                Location(spark, f"{staging_dir}/{name}").create_text("")
                source_by_target[name] = name
        for name, source in source_by_target.items():
            Location(spark, f"{staging_dir}/{source}").take_place_of(
                Location(spark, f"{path}/{name}")
            )
    return spark.read.json(path, df.schema, pathGlobFilter="export-*.json")


def save_report(
    report: DataFrame, path: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Write ``columns`` of a report (one row per model or check) to ``<path>.csv`` and return the full report."""
    spark = report.sparkSession
    materialized_df = materialize(report)
    sorted_df = (
        materialized_df.select(*columns)
        .coalesce(1)
        .sortWithinPartitions(*report.columns[:2])
    )
    with draft_folder(spark, posixpath.dirname(path) or ".") as staging_dir:
        sorted_df.write.csv(staging_dir, header=True, escape='"')
        (part_file,) = (
            name
            for name in Location(spark, staging_dir).names()
            if name.startswith("part-")
        )
        Location(spark, f"{staging_dir}/{part_file}").take_place_of(
            Location(spark, f"{path}.csv")
        )
    return materialized_df
