"""Tiled top-k search of queries against items.

A query has a ``query_id``, a result limit ``k`` and a minimum score ``floor``; an item has an ``item_id``.
Both carry the scorer's input columns, and a row may be both a query and an item. Hits are returned as
``HIT_SCHEMA`` rows: a query with its item ids and scores, sorted by descending score.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_repeat,
    array_union,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from newsloom.functions.common import SCORE_DECIMALS, bind_once, hash_bucket
from newsloom.operators.kernels.matches import Scorer, best_matches
from newsloom.runtime import broadcast_if_small, materialize, ensure_parallelism

HIT_SCHEMA = "query_id string, k int, item_ids array<string>, scores array<double>"
NO_MIN_SCORE = -sys.float_info.max
NO_LIMIT = 2**31 - 1

# The smallest difference between two rounded scores.
SCORE_STEP = 10.0**-SCORE_DECIMALS

# Approximate limit on the number of queries, and of items, that a task holds in memory at once.
TILE_ROWS = 4096

# Low-frequency keys share a cell to amortize the fixed cost of scoring it.
ROWS_PER_SHARED_CELL = 256

_MERGE_BUCKETS = 1024

# Computes hits from the queries and items of one tile.
Matcher = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]


def as_queries(df: DataFrame, k: int, floor: float = NO_MIN_SCORE) -> DataFrame:
    """Add the result limit ``k`` and the minimum score ``floor`` to every query."""
    return df.withColumns({"k": lit(k), "floor": lit(float(floor))})


def shared_cells(keys: Column | str, num_postings: int) -> Column:
    """Hash an array of keys to distinct cell ids. ``num_postings`` is the total key count across the table."""
    num_cells = min(max(num_postings // ROWS_PER_SHARED_CELL, 16), NO_LIMIT)
    return array_distinct(transform(keys, lambda key: hash_bucket(num_cells, key)))


def _cut_into_tiles(placed: DataFrame, tile_rows: int) -> DataFrame:
    """Split each oversized cell into a grid of tiles, replicating each query across a row and each item down a column."""
    axes = {"height": "query_id", "width": "item_id"}
    grids = materialize(
        placed.groupBy("cell")
        .agg(
            *(
                ceil(count(id_col) / tile_rows).cast("int").alias(axis)
                for axis, id_col in axes.items()
            )
        )
        .filter(greatest(*axes) > 1)
    )
    if grids.isEmpty():
        return placed.withColumn("tile", lit(0))

    height, width = col("height"), col("width")
    row = hash_bucket(height, "query_id").cast("bigint")
    column = hash_bucket(width, "item_id")
    query_tiles = transform(array_repeat(lit(0), width), lambda _, j: row * width + j)
    item_tiles = transform(
        array_repeat(lit(0), height), lambda _, i: i.cast("bigint") * width + column
    )
    tiles = array_union(
        when(isnotnull("query_id"), query_tiles).otherwise(array()),
        when(isnotnull("item_id"), item_tiles).otherwise(array()),
    )
    with_grid = placed.join(broadcast_if_small(grids), "cell", "left").fillna(
        1, list(axes)
    )
    # A record that is both query and item keeps its query_id only in its grid row, and its item_id only in its column.
    masked_ids = {
        "query_id": when(expr("tile div width") == row, col("query_id")),
        "item_id": when(col("tile") % width == column, col("item_id")),
    }
    return (
        with_grid.withColumn("tile", explode(tiles)).withColumns(masked_ids).drop(*axes)
    )


def make_matrix_matcher(scorer: Scorer) -> Matcher:
    """Return a matcher that scores every query-item pair in a tile."""
    return partial(best_matches, scorer=scorer, decimals=SCORE_DECIMALS)


def search_cells(
    df: DataFrame, visits: Column, homes: Column, match: Matcher, tile_scale: int = 1
) -> DataFrame:
    """Return each query's hits per tile. Queries probe the cells in ``visits``; items are indexed under ``homes``.

    Use :func:`merge_top_hits` to combine a query's lists. The tile size is ``tile_scale`` times ``TILE_ROWS``.
    ``df`` is read more than once, so it should be materialized.
    """

    def cells_if_present(id_col: str, cells: Column) -> Column:
        return when(isnotnull(id_col), cells).otherwise(array())

    routed = ensure_parallelism(df).withColumns(
        {
            "visits": cells_if_present("query_id", visits),
            "homes": cells_if_present("item_id", homes),
        }
    )
    cell_rows = routed.withColumn(
        "cell", explode(array_union("visits", "homes"))
    ).withColumns(
        {
            "query_id": when(array_contains("visits", col("cell")), col("query_id")),
            "item_id": when(array_contains("homes", col("cell")), col("item_id")),
        }
    )

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        queries, items = (
            tile.filter(tile[id_col].is_valid()) for id_col in ("query_id", "item_id")
        )
        yield from match(queries, items)

    tiles = _cut_into_tiles(cell_rows.drop("visits", "homes"), tile_scale * TILE_ROWS)
    return tiles.groupBy("cell", "tile").applyInArrow(score_tile, HIT_SCHEMA)


def scan_queries(queries: DataFrame, items: pa.Table, scorer: Scorer) -> DataFrame:
    """Return each query's hits against a small in-memory table of items, without a shuffle."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from best_matches(pa.table(batch), items, scorer, SCORE_DECIMALS)

    return queries.mapInArrow(score_batches, HIT_SCHEMA)


def scan_items(queries: pa.Table, items: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the top hits across all items for a small in-memory table of queries."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from best_matches(queries, pa.table(batch), scorer, SCORE_DECIMALS)

    # Every item batch produces one list per query, so the lists are merged in two stages.
    hits = items.mapInArrow(score_batches, HIT_SCHEMA).withColumn(
        "share", hash_bucket(_MERGE_BUCKETS, "item_ids")
    )
    return merge_top_hits(merge_top_hits(hits, "share"))


def merge_top_hits(hits: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge hits into the top ``k`` distinct items per query and ``extra_keys``, breaking ties by ascending id."""
    costs = transform("scores", lambda score: -score)
    all_hits = flatten(
        collect_list(arrays_zip(costs.alias("cost"), col("item_ids").alias("item_id")))
    )
    merged = hits.groupBy("query_id", "k", *extra_keys).agg(
        sort_array(all_hits).alias("found")
    )
    top_hits = merged.withColumn(
        "item_ids", F.slice(array_distinct("found.item_id"), 1, col("k"))
    )

    def lookup_scores(all_ids: Column) -> Column:
        return transform(
            "item_ids",
            lambda item_id: -col("found")[array_position(all_ids, item_id) - 1]["cost"],
        )

    return top_hits.withColumn(
        "scores", bind_once(col("found.item_id"), lookup_scores)
    ).drop("found")


def explode_hits(hits: DataFrame) -> DataFrame:
    """Explode hit lists into rows of ``query_id``, ``rank``, ``item_id`` and ``score``."""
    exploded = hits.select("query_id", "scores", posexplode("item_ids"))
    return exploded.selectExpr(
        "query_id", "pos + 1 AS rank", "col AS item_id", "scores[pos] AS score"
    )


def as_recommendations(hits: DataFrame) -> DataFrame:
    """Explode user-article hits and rename the columns to match the recommendation schema."""
    return explode_hits(hits).toDF("user_id", "rank", "news_id", "score")


def tighten_score_thresholds(df: DataFrame, hits: DataFrame) -> DataFrame:
    """Raise each query's ``floor`` to its k-th best score, if any. ``hits`` must have at most one row per query."""
    kth_scores = hits.select("query_id", get("scores", col("k") - 1).alias("reached"))
    return (
        df.join(kth_scores, "query_id", "left")
        .withColumn("floor", greatest("floor", "reached"))
        .drop("reached")
    )
