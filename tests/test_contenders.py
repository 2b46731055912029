"""The blend runs a full catalogue search only for users with a candidate that could be in their top k."""

import numpy as np
import pyarrow as pa
import pytest

from newsloom.operators import factors
from newsloom.operators.search import products

COUNT, OFFERED, RANK = 300, 4, 3


@pytest.mark.parametrize(("head", "most_searched"), [(60, COUNT // 3), (2, COUNT)])
def test_searches_only_users_with_potential_top_k_candidates(
    spark, monkeypatch, head, most_searched
):
    monkeypatch.setattr(products, "HEAD_ITEMS", head)
    query_counts, rng = [], np.random.default_rng(0)

    def spy_highest_products(queries, items):
        query_counts.append(queries.count())
        return products.highest_products(queries, items)

    monkeypatch.setattr(factors, "highest_products", spy_highest_products)
    ids = np.array([f"{i:03d}" for i in range(COUNT)])
    user_factors, article_factors = rng.normal(size=(2, COUNT, RANK))
    user_factors[::50], article_factors[1::2] = 0, article_factors[::2]
    candidate_indices = rng.integers(0, COUNT, (COUNT, OFFERED))
    matrices = {"user_id": user_factors, "news_id": article_factors}
    dfs = (
        spark.createDataFrame(pa.table({key: ids, "factors": list(matrix)}))
        for key, matrix in matrices.items()
    )
    model = factors.FactorModel(*dfs, factors.ALSSettings(rank=RANK), 0, 0)
    columns = {
        "candidates": ids[candidate_indices].tolist(),
        "clicks": ids[candidate_indices[:, :1]].tolist(),
    }

    actual = factors.collaborative_scores(
        model, spark.createDataFrame(pa.table({"user_id": ids, **columns}))
    ).collect()
    expected = {}
    for user_id, scores, candidates in zip(
        ids, (user_factors @ article_factors.T).round(9), candidate_indices
    ):
        top_k = np.lexsort((ids, np.isin(range(COUNT), candidates), -scores))[:OFFERED]
        expected |= {
            (user_id, ids[idx]): pytest.approx(scores[idx])
            for idx in top_k
            if idx in candidates
        }
    assert len(actual) == len(expected) > 0
    assert {(row.user_id, row.news_id): row.als for row in actual} == expected
    assert 0 < sum(query_counts) <= most_searched
