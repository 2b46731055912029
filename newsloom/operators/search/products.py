"""Maximum inner product search over factor vectors, using bands of vector norms as cells.

A dot product is bounded by the product of the two norms. The items with the largest norms are therefore scored first,
and a query probes smaller norms only while they could still enter its top k (Teflioudi, Gemulla and Mykytiuk, "LEMP:
Fast Retrieval of Large Entries in a Matrix Product", 2015).
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    try_divide,
    when,
)

from newsloom.functions.vectors import length
from newsloom.operators.kernels.matches import dense_products
from newsloom.operators.search.bundles import search_bundled_cells
from newsloom.operators.search.tiles import (
    NO_MIN_SCORE,
    SCORE_STEP,
    merge_top_hits,
    scan_queries,
)
from newsloom.runtime import materialize

# The first pass scores this many items by largest norm, plus this many by smallest id. Affects performance only.
HEAD_ITEMS = 2048
BANDS_PER_HALVING = 8
LAST_BAND = 64


def _norm_band(size: Column, cutoff_norm: float) -> Column:
    """Return the band index of a norm below ``cutoff_norm``. All very small norms fall into the last band."""
    log_ratio = log2(try_divide(lit(cutoff_norm), size))
    return greatest(
        least(floor(log_ratio * BANDS_PER_HALVING), lit(LAST_BAND)), lit(0)
    ).cast("int")


def _collect_largest_norm_items(items: DataFrame) -> pa.Table:
    return items.orderBy(desc("size"), "item_id").limit(HEAD_ITEMS).toArrow()


def score_lower_bounds(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Return a lower bound (``assured``) on each query's ``k``-th best score.

    If the largest-norm items yield fewer than ``k`` hits, the bound is null or the query has no row.
    """
    top_by_norm = _collect_largest_norm_items(
        items.withColumn("size", length("vector"))
    )
    hits = scan_queries(
        queries.withColumn("floor", lit(NO_MIN_SCORE)), top_by_norm, dense_products
    )
    return hits.select("query_id", get("scores", col("k") - 1).alias("assured"))


def highest_products(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Return each query's top ``k`` items by dot product, breaking ties by ascending id."""
    items = items.withColumn("size", length("vector"))
    top_by_norm = _collect_largest_norm_items(items)
    if len(top_by_norm) < HEAD_ITEMS:
        return scan_queries(
            queries.withColumn("floor", lit(NO_MIN_SCORE)), top_by_norm, dense_products
        )

    cutoff_norm = top_by_norm["size"][-1].as_py()
    cutoff_id = top_by_norm["item_id"][-1].as_py()
    tail = items.filter(
        (col("size") < cutoff_norm)
        | ((col("size") == cutoff_norm) & (col("item_id") > cutoff_id))
    )
    first_by_id = tail.orderBy("item_id").limit(HEAD_ITEMS).toArrow()
    head = pa.concat_tables([top_by_norm, first_by_id])
    head_hits = scan_queries(
        queries.withColumn("floor", lit(NO_MIN_SCORE)), head, dense_products
    )
    if len(first_by_id) < HEAD_ITEMS:
        return head_hits

    # A k-th hit with an id below all unscored ids wins every tie, so queries whose scores all tie need no second pass.
    head_hits = materialize(head_hits)
    last_scanned_id = first_by_id["item_id"][-1].as_py()
    kth_hits = head_hits.select(
        "query_id", *(get(name, col("k") - 1) for name in ("scores", "item_ids"))
    )
    bounded = queries.join(
        kth_hits.toDF("query_id", "floor", "last_id"), "query_id", "left"
    ).fillna({"floor": NO_MIN_SCORE})
    min_score = (
        col("floor")
        + when(col("last_id") <= last_scanned_id, 0.4).otherwise(-0.6) * SCORE_STEP
    )
    pending_queries = materialize(
        bounded.filter(length("vector") * cutoff_norm >= min_score)
    )
    if pending_queries.isEmpty():
        return head_hits

    min_norm = try_divide(greatest(min_score, lit(0.0)), length("vector"))
    tail_hits = search_bundled_cells(
        pending_queries.unionByName(
            tail.filter(col("item_id") > last_scanned_id), allowMissingColumns=True
        ),
        visits=sequence(lit(0), _norm_band(min_norm, cutoff_norm)),
        home=_norm_band(col("size"), cutoff_norm),
    )
    return merge_top_hits(head_hits.unionByName(tail_hits))
