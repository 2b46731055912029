"""Skew-resistant joins, window operations and pairwise comparisons."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from newsloom.functions.common import hash_bucket
from newsloom.runtime import broadcast_if_small, materialize

# Maximum number of salt buckets per key. Adaptive query execution can split a bucket further.
NUM_SALTS = 2048
# Keys with more rows than this are treated as skewed, to avoid processing all their rows in one task.
CROWD_ROWS = 10_000


def collect_salts() -> Column:
    """Collect the distinct ``salt`` values of a group, as required by :func:`salted_join`."""
    return collect_set("salt").alias("salts")


def salted_join(
    salted_df: DataFrame, groups_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join salted rows to their group's row, replicating that row only for the salts that occur in the group."""
    replicated_df = groups_df.withColumn("salt", explode("salts")).drop("salts")
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")


def with_group_minimum(
    df: DataFrame, key: str, value_col: str, name: str, salt_by: str | None = None
) -> DataFrame:
    """Add the per-group minimum of ``value_col``. Unlike a window, this never shuffles a whole group to one task.

    Rows are salted by a hash of the ``salt_by`` column, which defaults to ``value_col``.
    """
    salted_df = df.withColumn("salt", hash_bucket(NUM_SALTS, salt_by or value_col))
    return salted_join(
        salted_df,
        salted_df.groupBy(key).agg(F.min(value_col).alias(name), collect_salts()),
        key,
    )


def transform_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to rows with skewed ``keys`` and pass the other rows through unchanged.

    If given, ``census`` is used to count rows per key. It should have the same keys and be cheaper to read.
    """
    key_hash = xxhash64(*keys)
    key_counts = (
        (df if census is None else census).groupBy(key_hash.alias("crowd")).count()
    )
    hot_keys = materialize(key_counts.filter(col("count") > CROWD_ROWS).select("crowd"))
    if hot_keys.isEmpty():
        return df
    hot_keys = broadcast_if_small(hot_keys)
    is_hot_key = key_hash == col("crowd")
    return df.join(hot_keys, is_hot_key, "left_anti").unionByName(
        transform(df.join(hot_keys, is_hot_key, "left_semi"))
    )


def with_group_row_number(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a 1-based row number per group, in arbitrary order, without shuffling a whole group to one task."""
    indexed_df = materialize(df.withColumn("place", monotonically_increasing_id()))
    salted_df = indexed_df.withColumn("salt", hash_bucket(NUM_SALTS, "place"))
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("salt")) - col(
        "count"
    )
    offsets_df = (
        salted_df.groupBy(*keys, "salt")
        .count()
        .select(*keys, "salt", offset.alias("before"))
    )
    row_in_bucket = row_number().over(
        Window.partitionBy(*keys, "salt").orderBy("place")
    )
    return salted_df.join(offsets_df, [*keys, "salt"]).select(
        *df.columns, (col("before") + row_in_bucket).alias(name)
    )


def range_bits(spark: SparkSession) -> int:
    """Return the number of leading hash bits needed to give each shuffle partition a few hash ranges."""
    return int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1


def hash_range(hash_col: Column | str, bits: int) -> Column:
    """Return the range id of a 64-bit hash. Ids increase with the hash, so sorting each range gives a global order."""
    return shiftright(hash_col, 64 - bits)


def assign_tiles(members: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Assign the members of each ``cell`` to tiles of bounded size, so each pair is compared in exactly one tile.

    A cell with more than ``rows_per_bucket`` members is bucketed by ``node``, with one tile per bucket and per pair
    of buckets. Each partition is sorted by ``cell``, ``tile`` and ``second``, which flags a pair's second bucket.
    """
    num_buckets = ceil(count("*") / rows_per_bucket).alias("parts")
    oversized_cells = materialize(
        members.groupBy("cell").agg(num_buckets).filter("parts > 1")
    )
    replicated_df = (
        members.join(broadcast_if_small(oversized_cells), "cell", "left")
        .fillna({"parts": 1})
        .withColumn("part", hash_bucket(col("parts"), "node"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    )
    tile_id = least("part", "other") * col("parts") + greatest("part", "other")
    is_second = when(col("part") != col("other"), col("part") > col("other"))
    tiles = replicated_df.select(
        *members.columns, tile_id.alias("tile"), is_second.alias("second")
    )
    return tiles.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile", "second"
    )
