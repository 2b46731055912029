"""Uniform random shuffling into exactly sized shards in pure Spark SQL.

Implements the parallel random permutation of Sanders (1998) with a communication matrix (Gustedt, 2003). The number
of rows each partition sends to each shard is sampled up front, which guarantees exact shard sizes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
    xxhash64,
)

from newsloom.llm.columns import search_sorted, pack_row, unpack_row
from newsloom.llm.hypergeometric import sample_group_counts, split_evenly
from newsloom.llm.skew import hash_range, range_bits
from newsloom.runtime import broadcast_if_small, materialize

# monotonically_increasing_id() stores the row's position in this many low bits, and the partition id above them.
_POSITION_BITS = 33


def communication_matrix(rows: DataFrame, shards: int, seed: int) -> DataFrame:
    """Sample the number of rows (``counts``) that each ``partition`` of ``rows`` sends to each shard."""
    row_counts = dict(rows.groupBy(spark_partition_id()).count().collect())
    partition_sizes = [
        row_counts.get(partition_id, 0)
        for partition_id in range(max(row_counts, default=0) + 1)
    ]
    matrix = sample_group_counts(
        rows.sparkSession,
        split_evenly(sum(partition_sizes), shards),
        partition_sizes,
        seed,
    )
    return matrix.select(col("group").alias("partition"), "counts")


def _assign_shards(
    rows: DataFrame, matrix: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Permute each partition, split it into shards by its row of the matrix, and give each row a new random key."""
    initial = array(lit(0).cast("long"))
    boundaries = aggregate(
        "counts",
        initial,
        lambda acc, count: array_append(acc, element_at(acc, -1) + count),
    )
    row_id = monotonically_increasing_id()
    assigned = (
        rows.withColumn("key", xxhash64(lit(seed), row_id))
        .sortWithinPartitions("key")
        .select("row", row_id.alias("place"), spark_partition_id().alias("partition"))
        .join(
            broadcast_if_small(matrix.select("partition", boundaries.alias("cuts"))),
            "partition",
            "left",
        )
        .withColumn(
            "shard",
            search_sorted(col("cuts"), col("place") % 2**_POSITION_BITS, shards + 1)
            - 1,
        )
    )
    partitioning_error = raise_error(
        "The partitions of the input changed while it was sharded; pass stored=False."
    )
    shard = when(col("shard").between(0, shards - 1), col("shard")).otherwise(
        partitioning_error
    )
    return assigned.select(
        "row",
        shard.alias("shard"),
        xxhash64(lit(seed), lit("again"), "place").alias("key"),
    )


def _permute_shards(sent: DataFrame) -> DataFrame:
    """Number each shard's rows in ``key`` order. Sorting is per hash range, so a shard need not fit in one task."""
    sent = sent.withColumn("range", hash_range("key", range_bits(sent.sparkSession)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("count")
    range_starts = materialize(
        sent.groupBy("shard", "range")
        .count()
        .select("shard", "range", preceding_count.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("key")
    )
    return sent.join(broadcast_if_small(range_starts), ["shard", "range"]).withColumn(
        "slot", col("start") + row_number - 1
    )


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, stored: bool = False
) -> DataFrame:
    """Shuffle rows uniformly at random, adding ``shard`` and ``slot``, a contiguous zero-based index per shard.

    Shard sizes differ by at most one row; with fewer rows than shards, the last shards are empty. Row contents are
    never inspected, so nulls, long texts and duplicates need no special handling, and duplicates are scattered.

    The input is read more than once and its partitioning must be stable, so it is checkpointed first. Pass
    ``stored=True`` to skip the checkpoint for a plain file scan; the rows then cross the network only once. The
    result is deterministic for a given seed and input partitioning.
    """
    rows = pack_row(docs) if stored else materialize(pack_row(docs))
    assigned = _assign_shards(
        rows, communication_matrix(rows, shards, seed), shards, seed
    )
    return unpack_row(_permute_shards(assigned), "shard", "slot")
