"""Partition-wise cross product of a build-side table and a streamed table, without replicating either.

A shuffle would write each partition once per partition of the other table, so its size would grow with the product
of the two tables. Instead, both are stored once and each task reads one partition from each side.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from newsloom.operators.kernels.batches import iter_batch_groups

_STREAMED_MARKER = -1


def _balanced_union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, so Spark doesn't re-analyse the first one for each additional input."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )


def split_by_partition(
    df: DataFrame, partition_col: str, count: int
) -> list[DataFrame]:
    """Split a table stored partitioned by ``partition_col`` into one DataFrame per value in ``range(count)``."""
    return [
        df.filter(col(partition_col) == partition_id).drop(partition_col)
        for partition_id in range(count)
    ]


def map_partition_grid(
    build_partitions: Sequence[DataFrame],
    stream_partitions: Sequence[DataFrame],
    make_processor: Callable[
        [int, Iterator[pa.RecordBatch]],
        Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    ],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Run one task per pair of build and stream partitions. Only the build partition has to fit in memory.

    ``make_processor`` receives a build partition's id and its rows sorted by ``order``, and returns a function that
    processes one streamed batch. An empty build partition produces no rows.
    Both sides are read more than once, so they should come from :func:`split_by_partition`.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        process_batch = None
        for group_index, (partition_id, group_batches) in enumerate(
            iter_batch_groups(batches, "part")
        ):
            if partition_id != _STREAMED_MARKER:
                if group_index:
                    raise RuntimeError(
                        f"Part {partition_id} did not come first in a task of its own."
                    )
                process_batch = make_processor(partition_id, group_batches)
            elif process_batch:
                for batch in group_batches:
                    yield from process_batch(batch)

    build_dfs = [
        df.withColumn("part", lit(i)).coalesce(1)
        for i, df in enumerate(build_partitions)
    ]
    if order:
        build_dfs = [df.sortWithinPartitions(*order) for df in build_dfs]
    stream_dfs = [
        df.withColumn("part", lit(_STREAMED_MARKER)).coalesce(1)
        for df in stream_partitions
    ]
    tasks = [
        build.unionByName(stream, allowMissingColumns=True).coalesce(1)
        for build, stream in product(build_dfs, stream_dfs)
    ]
    # Add an empty DataFrame, because Spark would run a union of only single-partition inputs as one task.
    spark = tasks[0].sparkSession
    empty_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), tasks[0].schema)
    return _balanced_union([*tasks, empty_df]).mapInArrow(process_partition, schema)
