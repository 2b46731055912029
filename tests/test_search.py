"""Compare catalogue searches with full score matrices, using tiles small enough to split every cell."""

import numpy as np
import pyarrow as pa
import pytest
from newsloom.operators.search import products, tiles
from newsloom.runtime import materialize

COUNT = 300
IDS = sorted(f"N{i}" for i in range(COUNT))


def _with_duplicates_and_zeros(matrix):
    """Overwrite every third row with the first row and zero out some rows, in place."""
    matrix[::3] = matrix[0]
    matrix[1::20] = 0
    return matrix


def _dense_matrix(seed=0):
    return _with_duplicates_and_zeros(
        np.random.default_rng(seed).normal(size=(COUNT, 4))
    )


def _sparse_matrix():
    rng = np.random.default_rng(1)
    nonzero_mask = rng.random((COUNT, 200)) < 0.7 / np.arange(1, 201)
    return _with_duplicates_and_zeros(nonzero_mask * rng.random((COUNT, 200)))


def _dense_df(spark, matrix, **columns):
    return materialize(
        spark.createDataFrame(
            pa.table({"news_id": IDS, "vector": matrix.tolist(), **columns})
        )
    )


def _sparse_df(spark, matrix):
    terms = pa.array(
        [np.flatnonzero(row) for row in matrix], pa.list_(pa.int64())
    ).cast(pa.list_(pa.int32()))
    table = pa.table(
        {"news_id": IDS, "terms": terms, "weights": [row[row > 0] for row in matrix]}
    )
    return materialize(spark.createDataFrame(table))


def _cosine_similarities(left, right):
    normed = [
        matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
        for matrix in (left, right)
    ]
    return normed[0] @ normed[1].T


def _expected_top_k(scores, k=10):
    scores = scores.round(9)
    np.fill_diagonal(scores, -np.inf)
    rows = [
        {"news_id": IDS[i], "rank": rank, "similar_id": IDS[j], "score": scores[i, j]}
        for i in range(COUNT)
        for rank, j in enumerate(np.argsort(-scores[i], kind="stable")[:k], 1)
        if scores[i, j] > -np.inf
    ]
    return pa.Table.from_pylist(rows)


def _expected_pairs(scores, threshold):
    pairs = zip(*np.nonzero(np.triu(scores.round(9) >= threshold, 1)))
    return pa.Table.from_pylist(
        [
            {"news_id_a": IDS[i], "news_id_b": IDS[j], "score": scores[i, j]}
            for i, j in pairs
        ]
    )


def test_each_query_item_pair_in_oversized_cell_is_in_exactly_one_tile(spark):
    df = spark.createDataFrame(
        pa.table({"cell": [0] * COUNT, "query_id": IDS, "item_id": IDS})
    )
    tiled_pdf = tiles._cut_into_tiles(df, tile_rows=50).toPandas()
    pairs = (
        tiled_pdf[["tile", "query_id"]]
        .dropna()
        .merge(tiled_pdf[["tile", "item_id"]].dropna())
    )
    assert len(pairs) == len(pairs.drop_duplicates(["query_id", "item_id"])) == COUNT**2
    assert pairs.tile.nunique() == 36


def _recall(results, scores, query_ids, item_ids):
    """Validate the scores and ranks, then return recall@10."""
    query_col, item_col = results.columns[[0, 2]]
    query_indices = results[query_col].map(
        {query_id: i for i, query_id in enumerate(query_ids)}
    )
    item_indices = results[item_col].map(
        {item_id: i for i, item_id in enumerate(item_ids)}
    )
    assert results.score.to_numpy() == pytest.approx(
        scores[query_indices, item_indices], abs=1e-9
    )
    assert not results.duplicated([query_col, item_col]).any()
    sorted_results = results.sort_values(["score", item_col], ascending=[False, True])
    assert (sorted_results.groupby(query_col).cumcount() + 1).equals(
        sorted_results["rank"].astype("int64")
    )
    top_scores = np.sort(scores)[:, -10:]
    return (results.score >= top_scores[query_indices, 0] - 1e-9).sum() / np.isfinite(
        top_scores
    ).sum()


def _nonzero_vectors(table, key):
    rows = [row for row in table.to_pylist() if any(row["vector"])]
    return [row[key] for row in rows], np.array([row["vector"] for row in rows])
