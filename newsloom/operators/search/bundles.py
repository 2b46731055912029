"""Dense vector search over many small cells without replicating a query's vector to each cell.

The cells are concatenated and split into *bundles* with equal item counts, so a large cell spans several bundles.
Queries are hash-partitioned into *lanes*. Each task loads one bundle and streams one lane of queries against it, each
with its list of cells to probe. A vector is stored once, regardless of the number of bundles and lanes.
"""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, greatest, isnotnull, lit, size, when

from newsloom.functions.common import SCORE_DECIMALS, typed_literal, hash_bucket
from newsloom.operators.grid import map_partition_grid, split_by_partition
from newsloom.operators.kernels.matches import CellVectorIndex
from newsloom.operators.search.tiles import HIT_SCHEMA
from newsloom.runtime import materialize_as_parquet

BYTES_PER_BUNDLE = 384 * 2**20
QUERIES_PER_LANE = 2_000_000

# Per-item overhead, excluding the vector.
_ITEM_BYTES = 100

# Each write task creates a file for every bundle and lane, so small partitions are coalesced.
_ROWS_PER_WRITER = 20_000


def search_bundled_cells(df: DataFrame, visits: Column, home: Column) -> DataFrame:
    """Return each query's top hits by dot product, as a few partial hit lists.

    ``visits`` gives the cells a query probes, and ``home`` gives the cell an item is assigned to.
    Cell ids are zero-based. ``df`` is read more than once, so it should be materialised.
    """
    aggregates = (
        count("item_id").alias("listed"),
        count("query_id").alias("asking"),
        F.max(size("vector")),
    )
    cell_stats = df.groupBy(home.alias("cell")).agg(*aggregates).collect()
    sizes = {row.cell: row.listed for row in cell_stats}
    offsets = list(
        accumulate(
            (sizes.get(cell, 0) for cell in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    item_count = max(offsets[-1], 1)
    query_count = max(sum(row.asking for row in cell_stats), 1)
    item_bytes = item_count * (
        8 * max((row[-1] for row in cell_stats), default=0) + _ITEM_BYTES
    )

    # Items are read once per lane of queries, and queries once per bundle.
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    balanced_bundles = min(
        math.ceil(math.sqrt(num_cores * item_count / query_count)), num_cores
    )
    num_bundles = max(math.ceil(item_bytes / BYTES_PER_BUNDLE), balanced_bundles)
    num_lanes = max(num_cores // num_bundles, math.ceil(query_count / QUERIES_PER_LANE))
    num_bundles = max(num_bundles, num_cores // num_lanes)
    bundle_size = math.ceil(item_count / num_bundles)
    offsets_col = typed_literal(offsets, "array<bigint>")

    def get_offset(cell: Column) -> Column:
        return get(offsets_col, cell)

    cell_id = col("cell")
    is_item = isnotnull("item_id")
    is_query = isnotnull("query_id")
    # Spark may also evaluate this for non-item rows, whose cell can be empty, so use at least one bucket.
    pos = get_offset(cell_id) + hash_bucket(
        greatest(get_offset(cell_id + 1) - get_offset(cell_id), lit(1)), "item_id"
    )
    bundle = (pos / bundle_size).cast("int")
    lane = hash_bucket(num_lanes, "query_id")
    assigned = (
        df.withColumns({"cell": when(is_item, home), "visits": when(is_query, visits)})
        .withColumns({"bundle": when(is_item, bundle), "lane": when(is_query, lane)})
        .coalesce(math.ceil(max(item_count, query_count) / _ROWS_PER_WRITER))
    )
    partitioned = materialize_as_parquet(assigned, "bundle", "lane")
    items = split_by_partition(
        partitioned.select("item_id", "vector", "cell", "bundle"), "bundle", num_bundles
    )
    queries = split_by_partition(
        partitioned.drop("item_id", "cell", "bundle"), "lane", num_lanes
    )

    def build_matcher(_: int, batches: Iterator[pa.RecordBatch]) -> Callable:
        return CellVectorIndex(batches, SCORE_DECIMALS).matches

    return map_partition_grid(items, queries, build_matcher, HIT_SCHEMA, order=["cell"])
