"""Empirical calibration of the probe depth an approximate search needs to reach a target recall."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, struct, xxhash64

from newsloom.operators.kernels.matches import Scorer
from newsloom.operators.search.tiles import scan_items, explode_hits

MAX_SAMPLE_BYTES = 64 * 2**20

# Maps a query struct and an item struct to the probe depth at which the query retrieves the item.
DepthFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Calibration:
    """Settings for calibrating an approximate search to a target ``recall``.

    The required probe depth is measured on at most ``sample_queries`` queries, sampled by a hash of their id so that
    the sample is independent of partitioning. All queries are then searched against all items at that depth.
    """

    recall: float = 0.93
    sample_queries: int = 1000


def sample_ground_truth_pairs(
    queries: DataFrame, items: DataFrame, scorer: Scorer, calibration: Calibration
) -> DataFrame:
    """Return the exact hits for a sample of the queries, as ``query`` and ``item`` structs.

    The sample is compared with every item in one scan. Perfect matches are excluded because they are retrieved
    immediately and would inflate the measured recall.
    """
    sample_df = (
        queries.filter(isnotnull("query_id"))
        .orderBy(xxhash64("query_id"))
        .limit(calibration.sample_queries)
    )
    sample = sample_df.toArrow()
    if sample.nbytes > MAX_SAMPLE_BYTES:
        raise ValueError(
            f"The sample takes {sample.nbytes:,} bytes, too many for every task; lower sample_queries."
        )
    sampled_queries = queries.sparkSession.createDataFrame(sample, queries.schema)
    hits = (
        explode_hits(scan_items(sample, items, scorer))
        .filter(col("score") < 1)
        .select("query_id", "item_id")
    )
    matched_items = items.select("item_id", struct("*").alias("item")).join(
        broadcast(hits), "item_id"
    )
    return matched_items.join(
        broadcast(sampled_queries.select("query_id", struct("*").alias("query"))),
        "query_id",
    )


def depth_at_quantile(
    pairs: DataFrame, depth_fn: DepthFunction, quantile: float
) -> int:
    """Return the given quantile of the one-based probe depths of the pairs from :func:`sample_ground_truth_pairs`."""
    depths = sorted(
        depth
        for (depth,) in pairs.select(depth_fn(col("query"), col("item"))).collect()
    )
    return depths[math.ceil(quantile * len(depths)) - 1] if depths else 1


def calibrate_depth(
    queries: DataFrame,
    items: DataFrame,
    scorer: Scorer,
    depth_fn: DepthFunction,
    calibration: Calibration,
) -> int:
    """Return the one-based probe depth that reaches the target recall on a sample of the queries."""
    return depth_at_quantile(
        sample_ground_truth_pairs(queries, items, scorer, calibration),
        depth_fn,
        calibration.recall,
    )
