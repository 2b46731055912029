"""Test source mixing: hand-computed targets, exact quotas and independence from partitioning."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from newsloom.llm import jobs
from newsloom.llm.mixing import MixSettings, mix_sources
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table, sort_rows

RECIPE = MixSettings(
    weights=(3, 1, 2), volume=1.5, max_epochs=2, shards=5, block_words=40
)


def _make_corpus():
    rng = random.Random(0)
    sources = rng.choices(["hot", "a", "Z", None], weights=[6, 2, 1, 1], k=400)
    return [
        (doc_id, generate_text(doc_id, rng.randint(1, 60)), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def test_redistributes_unfilled_quota_from_small_sources():
    # Z, a, b and null split 1,500 words with weights 3, 1, 2 and 3. Z is capped at 20, then null at 600; a and b split the remaining 880.
    source_sizes = {None: 300, "b": 390, "a": 300, "Z": 10}
    assert RECIPE.targets(source_sizes) == pytest.approx(
        {"Z": 20, "a": 880 / 3, "b": 1760 / 3, None: 600}
    )
    assert MixSettings({"a": 1, "Z": 0, "absent": 5}).targets(source_sizes) == {
        "a": 300,
        "b": 0,
        "Z": 0,
        None: 0,
    }


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="needs weights"):
        MixSettings(weights)


@pytest.mark.parametrize(("whole", "tolerance"), [(True, 30.5), (False, 0.5)])
def test_sources_meet_targets_and_repeat_documents_evenly(spark, whole, tolerance):
    rows = _make_corpus()
    mixed_rows = mix_sources(
        table(spark, rows), replace(RECIPE, whole_documents=whole)
    ).collect()
    source_sizes = Counter(source for _, text, _, source in rows for _ in text.split())
    for source, target in RECIPE.targets(source_sizes).items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (source_sizes[source], float(target))
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(
            float(target), abs=tolerance
        )
        counts_by_doc_id = Counter(row.doc_id for row in source_rows)
        counts = [counts_by_doc_id[row[0]] for row in rows if row[3] == source]
        assert max(counts) <= min(min(counts) + 1, 2)
    assert all(
        row.text.split() == rows[row.doc_id][1].split()[: row.taken]
        for row in mixed_rows
    )
    assert sum(row.taken < row.size for row in mixed_rows) <= (
        0 if whole else len(source_sizes)
    )


def test_shards_have_equal_block_counts_and_shuffled_sources(spark):
    rows = [(doc_id, "one block", "en", "ab"[doc_id % 2]) for doc_id in range(1000)]
    settings = MixSettings({"a": 3, "b": 1}, max_epochs=1.5, shards=4, block_words=2)
    mixed_rows = (
        mix_sources(table(spark, rows), settings)
        .orderBy("shard", "shuffle_key")
        .collect()
    )
    assert Counter(row.source for row in mixed_rows) == {"a": 750, "b": 250}
    assert Counter(row.shard for row in mixed_rows) == dict.fromkeys(range(4), 250)
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == 1000
    for start in range(0, 1000, 125):
        assert (
            15
            <= sum(row.source == "b" for row in mixed_rows[start : start + 125])
            <= 48
        )
        assert 15 <= sum(row.epoch for row in mixed_rows[start : start + 125]) <= 48


def test_mix_is_independent_of_partitioning(spark, set_conf, request):
    docs_df = table(spark, _make_corpus())
    expected = sort_rows(mix_sources(docs_df, RECIPE).collect())
    request.getfixturevalue("without_broadcasts")
    set_conf("spark.sql.shuffle.partitions", "17")
    assert sort_rows(mix_sources(docs_df.repartition(7), RECIPE).collect()) == expected


def test_job_reports_each_edge_case_row_once_without_python_udfs(
    spark, odd_dir, capsys
):
    report_df = jobs.mix_documents(spark, odd_dir)
    actual = report_df.collect()
    expected = (
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected)
    assert all(0 <= row.taken <= 2 * row.size for row in actual)
    assert sum(row.taken for row in actual) == pytest.approx(
        1.5 * sum(row.size for row in actual), abs=3
    )
    report_df.explain()
    assert "Python" not in (plan := capsys.readouterr().out) and "Arrow" not in plan


def test_preserves_extra_columns(odd_docs):
    assert set(
        mix_sources(odd_docs, RECIPE).select("row", "key", "`a.b`").collect()
    ) == {("row", "key", "a.b")}


def test_returns_no_rows_for_input_without_words(spark, no_docs):
    assert mix_sources(no_docs, RECIPE).collect() == []
    assert mix_sources(table(spark, [(1, None), (2, " ")]), RECIPE).collect() == []


def test_duplicate_rows_are_evenly_distributed_independent_of_partitioning(
    crowded_docs, request
):
    settings = MixSettings(weights=(1,), volume=0.5, shards=2)
    mixed_rows = mix_sources(crowded_docs, settings, keep_unused=True).collect()
    assert sorted(row.source_offset for row in mixed_rows) == list(range(0, 9000, 10))
    duplicates_per_bucket = Counter(
        row.source_offset // 3000 for row in mixed_rows if row.doc_id == 0
    )
    assert all(70 <= duplicates_per_bucket[bucket] <= 130 for bucket in range(3))
    request.getfixturevalue("without_broadcasts")
    assert sort_rows(
        mix_sources(crowded_docs.repartition(7), settings, keep_unused=True).collect()
    ) == sort_rows(mixed_rows)
