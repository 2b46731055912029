"""Test the hypergeometric sampler's distribution and the exact shard sizes and uniformity of the shuffle built on it."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from newsloom.llm import jobs, sharding
from newsloom.llm.hypergeometric import sample_group_counts, sample_hypergeometric
from newsloom.llm.sharding import shuffle_into_shards
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows


def _sample_values(spark, count, *parameters):
    sample_col = sample_hypergeometric(
        *(lit(value).cast("long") for value in parameters), col("id")
    )
    return spark.range(count).select(sample_col).toArrow().column(0).to_numpy()


def test_samples_follow_hypergeometric_distribution(spark):
    observed = Counter(_sample_values(spark, 20_000, 12, 20, 11).tolist())
    expected = {
        k: 20_000 * math.comb(12, k) * math.comb(8, 11 - k) / math.comb(20, 11)
        for k in range(3, 12)
    }
    assert set(observed) <= set(expected)
    assert sum((observed[k] - count) ** 2 / count for k, count in expected.items()) < 27


def test_samples_from_large_population_have_expected_mean_and_std(spark):
    population_size = 30 * 10**9
    num_successes = 10**10
    sample_size = 30_000
    samples = _sample_values(spark, 400, num_successes, population_size, sample_size)
    expected_std = math.sqrt(sample_size * 2 / 9)
    assert samples.mean() == pytest.approx(10_000, abs=4 * expected_std / 20)
    assert samples.std() == pytest.approx(expected_std, rel=0.15)


def test_count_matrix_matches_marginal_totals(spark):
    category_sizes = [5000, 0, 1, 1999]
    group_sizes = [0, 1400, *[80] * 70]
    rows = sorted(
        sample_group_counts(spark, category_sizes, group_sizes, seed=1).collect()
    )
    counts = np.array([row.counts for row in rows])
    assert [row.group for row in rows] == list(range(len(group_sizes)))
    assert (counts.sum(axis=0).tolist(), counts.sum(axis=1).tolist(), counts.min()) == (
        category_sizes,
        group_sizes,
        0,
    )
    assert [row.before for row in rows] == (counts.cumsum(axis=0) - counts).tolist()
    assert counts[2:, 0].std() == pytest.approx(math.sqrt(80 * 5 / 7 * 2 / 7), rel=0.3)


def test_skewed_partitions_yield_exact_shard_sizes_and_uniform_order(spark):
    skewed_df = spark.range(3000, numPartitions=1).union(
        spark.range(3000, 6001, numPartitions=9)
    )
    shuffled_rows = (
        shuffle_into_shards(skewed_df, 7, seed=3).orderBy("shard", "slot").collect()
    )
    assert [row[1:] for row in shuffled_rows] == [
        (shard, slot) for shard in range(7) for slot in range(857 + (shard < 2))
    ]
    permutation = np.array([row.id for row in shuffled_rows])
    assert sorted(permutation) == list(range(6001))
    histogram = np.histogram2d(permutation, np.arange(6001), bins=14)[0]
    assert 110 < ((histogram - histogram.mean()) ** 2 / histogram.mean()).sum() < 240
    assert (np.diff(permutation) > 0).mean() == pytest.approx(0.5, abs=0.015)

    assert sorted(
        shuffle_into_shards(skewed_df, 7, seed=3, stored=True).collect()
    ) == sorted(shuffled_rows)
    assert sorted(
        shuffle_into_shards(skewed_df, 7, seed=4, stored=True).collect()
    ) != sorted(shuffled_rows)


def test_handles_edge_case_rows_with_more_shards_than_rows(
    odd_docs, without_broadcasts
):
    sharded_df = shuffle_into_shards(odd_docs, 24)
    assert sorted(sharded_df.select("shard", "slot").collect()) == [
        (shard, 0) for shard in range(len(EDGE_CASE_ROWS))
    ]
    assert sort_rows(sharded_df.drop("shard", "slot").collect()) == sort_rows(
        odd_docs.drop("shard", "slot").collect()
    )


def test_raises_when_partitions_change_after_counting(spark, monkeypatch):
    stale_matrix = sharding.communication_matrix(
        spark.range(10, numPartitions=2), 3, seed=0
    )
    monkeypatch.setattr(sharding, "communication_matrix", lambda *_: stale_matrix)
    with pytest.raises(Exception, match="partitions of the input changed"):
        shuffle_into_shards(spark.range(10, numPartitions=1), 3, stored=True).collect()


def test_handles_empty_input(no_docs):
    assert shuffle_into_shards(no_docs, 3).collect() == []


def test_job_reports_sizes_without_python_udfs(spark, odd_dir, capsys):
    report_df = jobs.shard_documents(spark, odd_dir)
    expected = (
        (doc_id, len((text or "").encode()) + 8, "rows")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert sort_rows(report_df.select("doc_id", "size", "law").collect()) == sort_rows(
        expected
    )
    report_df.explain()
    assert "Python" not in (plan := capsys.readouterr().out) and "Arrow" not in plan
