"""Test that dense search sends each query once per cell bundle and returns the exact top-k from the probed cells."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, sequence

from newsloom.operators.search import bundles, products, tiles
from newsloom.runtime import get_shared_dir
from tests.traffic import measure_shuffle_bytes

COUNT, DIM, CELLS, VISITS, K = 400, 100, 40, 25, 3


def test_queries_are_not_replicated_per_tile_for_equal_norm_items(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.shuffle.partitions", str(CELLS))
    monkeypatch.setattr(products, "HEAD_ITEMS", 12)
    monkeypatch.setattr(tiles, "TILE_ROWS", COUNT // VISITS)
    vectors = np.random.default_rng(1).normal(size=(COUNT, DIM))
    ids = [f"N{i}" for i in range(COUNT)]
    unit_vectors = list(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    queries_df, items_df = (
        spark.createDataFrame(pa.table({id_col: ids, "vector": unit_vectors}))
        for id_col in ("query_id", "item_id")
    )
    queries_df = queries_df.withColumn("k", lit(1))

    hits, shuffle_bytes = measure_shuffle_bytes(
        lambda: products.highest_products(queries_df, items_df).collect()
    )
    assert 0 < shuffle_bytes < COUNT * VISITS * DIM * 8 / 3
    assert {row.query_id: row.item_ids for row in hits} == {
        query_id: [query_id] for query_id in ids
    }


def test_vectors_are_stored_once_and_not_shuffled_per_bundle_and_query_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(bundles, "BYTES_PER_BUNDLE", 100_000)
    monkeypatch.setattr(bundles, "QUERIES_PER_LANE", COUNT // 3)
    vectors = np.random.default_rng(2).normal(size=(COUNT, DIM))
    ids = [f"N{i:03d}" for i in range(COUNT)]
    columns = {
        "query_id": ids,
        "item_id": ids,
        "vector": list(vectors),
        "home": np.int32(np.arange(COUNT) % CELLS),
    }
    vectors_df = tiles.as_queries(spark.createDataFrame(pa.table(columns)), K)
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_tables = set(shared_dir.glob("table-*"))

    def run_search():
        partial_hits_df = bundles.search_bundled_cells(
            vectors_df, sequence(lit(0), lit(CELLS - 1)), col("home")
        )
        return tiles.merge_top_hits(partial_hits_df).collect()

    hits, shuffle_bytes = measure_shuffle_bytes(run_search)
    written_files = [
        file
        for table_dir in set(shared_dir.glob("table-*")) - existing_tables
        for file in table_dir.rglob("*.parquet")
    ]
    assert [row.item_ids for row in sorted(hits)] == np.array(ids)[
        np.argsort(-vectors @ vectors.T)[:, :K]
    ].tolist()
    assert 0 < shuffle_bytes < vectors.nbytes / 2
    assert sum(file.stat().st_size for file in written_files) < 1.5 * vectors.nbytes
