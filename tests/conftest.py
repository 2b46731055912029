"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from newsloom import runtime
from newsloom.session import session_builder
from tests import awkward_data
from tests.comparing import JobResults


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        session_builder("newsloom tests")
        .master("local[*]")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which has about 4,000 impressions and 800 articles."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of small tables covering edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_data.TABLES.items():
        awkward_data.append_parquet_file(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which every table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in awkward_data.TABLES:
        awkward_data.append_parquet_file(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def sample_results(spark: SparkSession, sample_dir: str) -> JobResults:
    return JobResults(spark, sample_dir)


@pytest.fixture(scope="module")
def on_sample(
    request: pytest.FixtureRequest, sample_results: JobResults
) -> Callable[[str], pd.DataFrame]:
    """Look up job results on the sample data. Jobs in the module's ``sample_jobs`` marker run concurrently."""
    marker = request.node.get_closest_marker("sample_jobs")
    sample_results.compute(marker.args if marker else [])
    return lambda name: sample_results[name].to_pandas()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override session config for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(
    set_conf: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Disable broadcast joins so that every join runs as it would on large tables."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
