"""Deduplication, ranking and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    get,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from newsloom.functions.common import typed_literal
from newsloom.runtime import fits_broadcast, materialize, estimate_table_size

TOP_K = 10

# monotonically_increasing_id() stores the row offset in this many low bits, and the partition id in the bits above.
_ROW_OFFSET_BITS = 33


def latest_per_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Partial aggregation reduces hot keys before the shuffle."""
    payload = struct(*df.drop(key).columns)
    latest = df.groupBy(key).agg(max_by(payload, struct(*order_by)).alias("_latest"))
    return latest.select(key, "_latest.*").select(*df.columns)


def prune_outdated_rows(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Pre-filter a materialised table for :func:`latest_per_key`, shuffling only ``key`` and ``order_by``.

    Every row with its key's highest ``order_by`` is kept. Outdated rows may remain, and nothing is filtered out if the
    keys are too large to broadcast.
    """
    latest = materialize(
        df.groupBy(key).agg(xxhash64(key, F.max(order_by)).alias("_latest")).drop(key)
    )
    if not fits_broadcast(estimate_table_size(latest)[1]):
        return df
    return df.join(
        broadcast(latest), xxhash64(key, order_by) == col("_latest"), "left_semi"
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a materialised table by key.

    If the duplicate keys are small enough to broadcast, only the key column and the rows with those keys are shuffled.
    """
    dup_keys = materialize(
        df.groupBy(col(key).alias("_repeated"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if not fits_broadcast(estimate_table_size(dup_keys)[1]):
        return df.dropDuplicates([key])
    join_condition = col(key).eqNullSafe(col("_repeated"))
    unique, duplicates = (
        df.join(broadcast(dup_keys), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(duplicates.dropDuplicates([key]))


def rank_by_score(
    scores: DataFrame,
    keys: Sequence[str] = ("user_id",),
    k: Column | int | None = TOP_K,
    ties: str = "pos",
) -> DataFrame:
    """Add ``rank`` within each group by descending ``score``, nulls last. Keep the top ``k`` rows, or all if None."""
    window = Window.partitionBy(*keys).orderBy(desc_nulls_last("score"), ties)
    ranked = scores.withColumn("rank", F.row_number().over(window))
    return ranked if k is None else ranked.filter(col("rank") <= k)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers following ``order_by``, which must define a total order.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
        )
    )
    row_number = (
        get(typed_literal(offsets, "array<bigint>"), partition_id)
        + col("_slot") % 2**_ROW_OFFSET_BITS
    )
    return sorted_df.withColumn(output_col, row_number).drop("_slot")
