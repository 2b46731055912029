"""Tests that streaming jobs match the batch results regardless of arrival order or interruptions."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from newsloom.sources.outputs import VersionedOutput
from newsloom.streaming import jobs
from tests import awkward_data
from tests.comparing import assert_same_rows, run_in_duckdb

STREAMED_TABLE = {
    "stream_interactions": "behaviors",
    "stream_user_state": "behaviors",
    "stream_hourly_statistics": "behaviors",
    "stream_recommendations": "dev_behaviors",
    "stream_catalogue_features": "news_lines",
    "stream_ranker_metrics": "ranked_lists",
}


def _fail_after_every_write(monkeypatch):
    """Fail each micro-batch after its output is published but before it is committed to the checkpoint."""
    original_publish = VersionedOutput.publish

    def publish_and_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("stopped for the test")

    monkeypatch.setattr(VersionedOutput, "publish", publish_and_fail)


@pytest.mark.parametrize("name", STREAMED_TABLE)
def test_stream_matches_batch_with_late_data_duplicates_and_restarts(
    spark, tmp_path, monkeypatch, name
):
    job = getattr(jobs, name)
    table = STREAMED_TABLE[name]
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    for other_table, rows in awkward_data.TABLES.items():
        if other_table != table:
            awkward_data.append_parquet_file(data_dir, other_table, rows)
    rows = random.Random(3).sample(
        awkward_data.TABLES[table], len(awkward_data.TABLES[table])
    )
    batch_1, batch_2 = rows[::2], rows[1::2]

    awkward_data.append_parquet_file(data_dir, table, batch_1)
    job(spark, str(data_dir), output_dir)
    awkward_data.append_parquet_file(
        data_dir,
        table,
        batch_2 + batch_1[:5] if table.endswith("behaviors") else batch_2,
    )
    if name != "stream_interactions":
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            _fail_after_every_write(patch)
            job(spark, str(data_dir), output_dir)
    assert_same_rows(
        job(spark, str(data_dir), output_dir).toArrow(),
        run_in_duckdb(name, str(data_dir)),
    )
    assert not spark.streams.active


def test_impressions_are_deduplicated_without_python_udfs(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    append_files = jobs.append_files
    monkeypatch.setattr(
        jobs, "append_files", lambda df, *args: df.explain() or append_files(df, *args)
    )
    jobs.stream_interactions(spark, awkward_dir, str(tmp_path))
    plan = capsys.readouterr().out
    assert (
        "StreamingDeduplicate" in plan and "Arrow" not in plan and "Python" not in plan
    )


def test_malformed_input_is_quarantined(spark, awkward_dir, tmp_path):
    jobs.stream_hourly_statistics(spark, awkward_dir, str(tmp_path))
    bad_timestamp_rows = spark.read.parquet(
        f"{tmp_path}/live_hours/quarantine"
    ).collect()
    assert {row.impression_id for row in bad_timestamp_rows} == {
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        9,
        10,
    }

    jobs.stream_catalogue_features(spark, awkward_dir, str(tmp_path))
    bad_lines = spark.read.parquet(f"{tmp_path}/live_features/quarantine").collect()
    assert {row.reason for row in bad_lines} == {
        "blank line",
        "2 fields, not 8",
        "9 fields, not 8",
        "empty news_id",
    }
    assert {(row.line_no, row.line) for row in bad_lines} < set(awkward_data.NEWS_LINES)


@pytest.mark.parametrize("job", [jobs.stream_interactions, jobs.stream_user_state])
def test_stream_starts_with_empty_source_dir(spark, tmp_path, job):
    (tmp_path / "behaviors.parquet").mkdir()
    assert job(spark, str(tmp_path), str(tmp_path / "output")).isEmpty()
