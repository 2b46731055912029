"""Test embedding deduplication against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from newsloom.llm import skew
from newsloom.llm.embedding_dedup import (
    HyperplaneLSHSettings,
    group_near_duplicate_vectors,
)
from tests.llm.corpus import min_component_ids, sort_rows


def _make_embeddings_df(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("tile_rows", [512, 16])
def test_counts_each_edge_exactly_once_in_skewed_buckets(
    spark, set_conf, without_broadcasts, tile_rows
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(120, 24))
    near_duplicates = [
        centres[indices] + 0.26 * rng.normal(size=(len(indices), 24))
        for indices in ([0] * 130, range(1, 81))
    ]
    vectors = rng.permutation(
        np.concatenate([centres, *near_duplicates, centres[[0] * 30], 3 * centres[:5]])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    ids = list(range(len(vectors)))
    components = min_component_ids(ids, lambda i, j: adjacency[i, j])

    groups_df = group_near_duplicate_vectors(
        _make_embeddings_df(spark, ids, vectors.tolist()),
        HyperplaneLSHSettings(0.95, 1e-6, tile_rows=tile_rows),
    )
    assert sorted(groups_df.collect()) == [
        (i, adjacency[i].sum() - 1, components[i], i == components[i]) for i in ids
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    duplicate_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
    ]
    unmatched_rows = [(30, [1.0, 1.0, 0.0]), (31, [-1.0, -1.0]), (None, [1.0, 0.0])]
    embeddings_df = _make_embeddings_df(
        spark, *zip(*enumerate(invalid_vectors), *duplicate_rows, *unmatched_rows)
    )
    conflicting_columns_df = embeddings_df.withColumns(
        dict.fromkeys(["vector", "salt", "content", "node", "kept"], lit("extra"))
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 30, 31]
    ] + [(None, 0, None, False)]
    expected += [(vec_id, 4, 20, vec_id == 20) for vec_id, _ in duplicate_rows]
    assert sort_rows(
        group_near_duplicate_vectors(conflicting_columns_df).collect()
    ) == sort_rows(expected)


def test_handles_skew_from_duplicate_and_null_vectors(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(skew, "CROWD_ROWS", 10)
    vectors = [[1.0, 0.0]] * 40 + [[1.0, 0.1]] + [None] * 40 + [[0.0, 1.0]]
    actual = group_near_duplicate_vectors(
        _make_embeddings_df(spark, range(82), vectors)
    ).collect()
    assert sorted(actual) == [
        (i, 40, 0, i == 0) if i <= 40 else (i, 0, i, True) for i in range(82)
    ]


@pytest.mark.parametrize("vectors", [0, 10**4, 10**10])
def test_false_negative_probability_is_bounded_across_dataset_sizes(vectors):
    num_tables, num_bits = HyperplaneLSHSettings().shape(vectors)
    assert (1 - (1 - math.acos(0.95) / math.pi) ** num_bits) ** num_tables <= 1e-4
    assert vectors / 2**num_bits <= 64


def test_handles_empty_input(spark):
    assert (
        group_near_duplicate_vectors(_make_embeddings_df(spark, [], [])).collect() == []
    )
