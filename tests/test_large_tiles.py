"""Articles with a hot entity are replicated to few tiles, and a large tile yields one exact top-k list per query."""

import numpy as np
import pyarrow as pa

from newsloom.operators.kernels import matches
from newsloom.operators.search import related, tiles
from newsloom.runtime import materialize

COUNT = 320
IDS = np.array([f"N{i:03d}" for i in range(COUNT)])
VECTORS = np.random.default_rng(0).normal(size=(COUNT, 8))


def test_hot_entity_articles_are_replicated_to_few_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 20)
    tiled_dfs = []
    original_cut_into_tiles = tiles._cut_into_tiles

    def spy_cut_into_tiles(*args):
        tiled_dfs.append(original_cut_into_tiles(*args))
        return tiled_dfs[-1]

    monkeypatch.setattr(tiles, "_cut_into_tiles", spy_cut_into_tiles)
    table = pa.table(
        {"news_id": IDS, "vector": list(VECTORS), "entities": [["E1"]] * COUNT}
    )
    actual = related.find_related_articles(
        materialize(spark.createDataFrame(table)), k=3
    ).orderBy("news_id", "rank")
    normed = VECTORS / np.linalg.norm(VECTORS, axis=1, keepdims=True)
    assert [row.similar_id for row in actual.collect()] == IDS[
        np.argsort(-normed @ normed.T)[:, 1:4]
    ].ravel().tolist()
    assert tiled_dfs[0].count() <= 3 * COUNT


def test_tile_scored_in_chunks_returns_one_top_k_list_per_query(monkeypatch):
    monkeypatch.setattr(matches, "_ITEMS_AT_ONCE", 50)
    ranked_ids = IDS[np.argsort(-VECTORS @ VECTORS.T)]
    query_params = {
        "k": [4] * COUNT,
        "floor": [tiles.NO_MIN_SCORE] * COUNT,
        "excluded": ranked_ids[:, :2].tolist(),
    }
    table = pa.table(
        {"query_id": IDS, "item_id": IDS, "vector": list(VECTORS), **query_params}
    )
    actual = pa.Table.from_batches(
        matches.best_matches(table, table, matches.dense_products, 9)
    )
    assert actual["item_ids"].to_pylist() == ranked_ids[:, 2:6].tolist()
