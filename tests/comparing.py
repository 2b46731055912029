"""Helpers for running jobs and their SQL equivalents, and comparing tables regardless of row order."""

import math
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from newsloom.jobs import JOBS
from newsloom.plans import sql
from newsloom.sources.schemas import TABLE_SCHEMAS

# Scores rounded by Spark and DuckDB may differ by one unit in the ninth decimal place.
TOLERANCE = 1.5e-9


class JobResults:
    """Cached job results for one data directory. A job's exception is raised when its result is accessed."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._results: dict[str, Future] = {}

    def compute(self, names: Iterable[str]) -> None:
        """Run jobs concurrently, since on small data each is dominated by single-threaded query planning."""
        with ThreadPoolExecutor(max_workers=4) as pool:
            for name in names:
                if name not in self._results:
                    self._results[name] = pool.submit(self._run, name)

    def _run(self, name: str) -> pa.Table:
        return JOBS[name](self._spark, self._data_dir).toArrow()

    def __getitem__(self, name: str) -> pa.Table:
        self.compute([name])
        return self._results[name].result()


def run_in_duckdb(name: str, data_dir: str) -> pa.Table:
    """Evaluate the named relation in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def _without_floats(value: object) -> object:
    if isinstance(value, dict):
        return [_without_floats(element) for element in value.values()]
    if isinstance(value, list):
        return [_without_floats(element) for element in value]
    return None if isinstance(value, float) else value


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=TOLERANCE)
    if isinstance(found, dict) and isinstance(expected, dict):
        return list(found) == list(expected) and all(
            map(_is_close, found.values(), expected.values())
        )
    if isinstance(found, list) and isinstance(expected, list):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    return type(found) is type(expected) and found == expected


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, including duplicates."""
    assert found.column_names == expected.column_names
    found_rows, expected_rows = (
        sorted(table.to_pylist(), key=lambda row: repr(_without_floats(row)))
        for table in (found, expected)
    )
    for found_row, expected_row in zip(found_rows, expected_rows):
        assert _is_close(
            found_row, expected_row
        ), f"found {found_row}, expected {expected_row}"
    assert len(found_rows) == len(expected_rows)
