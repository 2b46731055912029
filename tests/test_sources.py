"""Tests for text inputs, persisted outputs, idempotent reruns and the CLI."""

import pytest
from pyspark.sql.functions import assert_true, col

from newsloom.__main__ import main
from newsloom.operators.factors import ALSSettings
from newsloom.plans import features, ingestion
from newsloom.runtime import OUTPUT_DIR_KEY, resolve_output_dir, get_shared_dir
from newsloom.sources.dataset import Dataset
from newsloom.sources.outputs import (
    KeyedTable,
    MissingOutputError,
    Table,
    export_json,
    save_report,
)
from newsloom.sources.text_files import read_lines
from tests import awkward_data
from tests.comparing import assert_same_rows, run_in_duckdb


@pytest.fixture
def text_dir(tmp_path):
    input_dir = tmp_path / "text"
    input_dir.mkdir()
    files = {
        "behaviors.tsv": map(
            awkward_data.as_line,
            (row for row in awkward_data.BEHAVIORS if row[1] != "fresh"),
        ),
        "news.tsv": (
            line for _, line in sorted(awkward_data.NEWS_LINES) if "\n" not in line
        ),
        "entity_embedding.vec": (line for _, line in sorted(awkward_data.ENTITY_LINES)),
        "relation_embedding.vec": ["P1\t0.5\t0.25"],
    }
    for name, lines in files.items():
        (input_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(input_dir)


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "700")
    set_conf("spark.sql.files.openCostInBytes", "1")
    lines = ["" if i % 7 == 0 else f'"line\t{i}' for i in range(500)]
    for name, chunk in [
        ("b.tsv", lines[20:490]),
        ("a.tsv", lines[:20]),
        ("c.tsv", lines[490:]),
    ]:
        (tmp_path / name).write_text("\n".join(chunk) + "\n")
    assert sorted(map(tuple, read_lines(spark, str(tmp_path)).collect())) == list(
        enumerate(lines, 1)
    )


def test_text_inputs_match_parquet_inputs(spark, text_dir, awkward_dir):
    dataset = Dataset(spark, text_dir)
    expected_requests_df = ingestion.user_requests(spark, awkward_dir).filter(
        "user_id <> 'fresh'"
    )
    assert_same_rows(
        ingestion.user_requests(spark, text_dir).toArrow(),
        expected_requests_df.toArrow(),
    )
    expected_catalogue = run_in_duckdb(
        "ingest_news_catalogue", awkward_dir
    ).drop_columns("line_no")
    assert_same_rows(dataset.articles().toArrow(), expected_catalogue)
    embeddings = ingestion.load_entity_embeddings(spark, text_dir).toArrow()
    assert_same_rows(embeddings, run_in_duckdb("load_entity_embeddings", awkward_dir))
    assert "the" in dataset.stop_words() and dataset.weight_configs().count() == 4
    with pytest.raises(
        FileNotFoundError, match="neither dev_news.parquet nor dev_news.tsv"
    ):
        dataset.table("dev_news")


def test_each_line_is_accepted_or_quarantined_exactly_once_after_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        ingestion.ingest_impression_log(spark, awkward_dir, str(tmp_path))
    accepted = Table(spark, f"{tmp_path}/impression_log").read().collect()
    rejected = Table(spark, f"{tmp_path}/quarantine/impression_log").read().collect()
    assert sorted(row.line_no for row in accepted + rejected) == sorted(
        dict(awkward_data.BEHAVIOR_LINES)
    )
    reasons = {
        "blank line",
        "2 fields, not 5",
        "6 fields, not 5",
        "impression_id is not a number",
        "empty user_id",
    }
    assert {row.reason for row in rejected} == reasons


def test_json_export_and_csv_report_overwrite_previous_output(spark, tmp_path):
    for df in (spark.range(100, numPartitions=5), spark.range(3, numPartitions=2)):
        assert sorted(export_json(df, f"{tmp_path}/export").collect()) == df.collect()
        assert sorted(spark.read.json(f"{tmp_path}/export").collect()) == df.collect()
        save_report(df, f"{tmp_path}/report")
        assert (
            spark.read.csv(f"{tmp_path}/report.csv", "id long", header=True).collect()
            == df.collect()
        )
    (tmp_path / "export/notes.txt").write_text("not part of the export")
    assert export_json(spark.range(0), f"{tmp_path}/export").isEmpty()
    assert (tmp_path / "export/notes.txt").exists() and not list(
        tmp_path.rglob("_draft*")
    )


def test_default_output_dir_is_logged_and_outside_scratch_dir(spark, set_conf, caplog):
    output_dir = resolve_output_dir(spark, None)
    assert (
        output_dir in caplog.text
        and get_shared_dir(spark).removeprefix("file:") not in output_dir
    )
    set_conf(OUTPUT_DIR_KEY, "configured")
    assert (
        resolve_output_dir(spark, None),
        resolve_output_dir(spark, "requested"),
    ) == ("configured", "requested")


def test_malformed_embedding_lines_are_quarantined(spark, awkward_dir):
    rejected = Dataset(spark, awkward_dir).embeddings("entity").rejected.collect()
    expected = dict.fromkeys(
        ["E0", "E3", "E4", "E5", "E6"], "value is not a finite number"
    ) | {"E2": "2 values, not 3"}
    assert {row.line.split()[0]: row.reason for row in rejected} == expected


@pytest.mark.parametrize(
    ("job", "delivery", "statuses"),
    [
        (ingestion.merge_news_catalogue, "dev_news", {"kept", "unchanged"}),
        (ingestion.upsert_user_requests, "behavior_lines", {"kept"}),
    ],
)
def test_upsert_is_idempotent_and_does_not_require_previous_inputs(
    spark, awkward_dir, tmp_path, job, delivery, statuses
):
    first_result = job(spark, awkward_dir, f"{tmp_path}/output").toArrow()
    awkward_data.append_parquet_file(tmp_path, delivery, awkward_data.TABLES[delivery])
    second_result = job(spark, str(tmp_path), f"{tmp_path}/output").toArrow()
    assert_same_rows(
        second_result.drop_columns("status"), first_result.drop_columns("status")
    )
    assert set(second_result["status"].to_pylist()) == statuses


def test_new_article_vectors_are_upserted(spark, awkward_dir, tmp_path):
    feature_rows = features.featurize_new_articles(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    stored_vectors = (
        KeyedTable(spark, f"{tmp_path}/text_features/vectors", "news_id")
        .read()
        .collect()
    )
    all_ids = {row[0] for row in awkward_data.NEWS + awkward_data.DEV_NEWS}
    assert sorted(row.news_id for row in stored_vectors) == sorted(all_ids)
    (updated_vector,) = (row for row in stored_vectors if row.news_id == "N2")
    assert updated_vector.terms == sorted(
        row.bucket for row in feature_rows if row.news_id == "N2"
    )


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(MissingOutputError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped for the test"):
        table.replace(
            spark.range(10).filter(
                assert_true(col("id") < 9, "stopped for the test").isNull()
            )
        )
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert table.read().count() == 5


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(spark, str(tmp_path), "key", newest="number")
    for values in ["('a', 5), ('b', 1)", "('a', 4)", "('b', 2), ('c', 9)", "('c', 8)"]:
        table.upsert(spark.sql(f"VALUES {values} AS rows(key, number)"))
    assert sorted(table.read().collect()) == [("a", 5), ("b", 2), ("c", 9)]
    assert [version.split("-")[1] for version in table.versions()] == [
        *["changes"] * 3,
        "whole",
        "changes",
    ]


def test_cli_saves_and_prints_result(spark, text_dir, tmp_path, capsys):
    main(["validate_references", text_dir, f"{tmp_path}/output"])
    assert "history_in_news" in capsys.readouterr().out
    assert (
        Table(spark, f"{tmp_path}/output/results/validate_references").read().count()
        == 5
    )
    assert (tmp_path / "output/reports/validation.csv").exists()
