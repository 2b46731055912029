"""Alternating least squares (ALS) iterations.

The training cells are materialised twice, partitioned by user and by article, in blocks of bounded size. Each
iteration joins a block with the factors it needs and solves it locally, so the normal equations are not shuffled.

MLlib does not expose the state between iterations and processes all rows of an id in one task. Here the normal
equations of an id too large for a block are computed by partial aggregation, so arbitrary key skew is supported.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    expr,
    inline,
    lit,
    xxhash64,
)

from newsloom.functions.vectors import l2_normalize
from newsloom.operators.kernels.ridge import deal_cells, pack_cells, solve_blocks
from newsloom.operators.kernels.rows import solve_ridge
from newsloom.operators.ratings import IdMap, Ratings
from newsloom.runtime import (
    broadcast_if_small,
    fits_broadcast,
    run_in_parallel,
    materialize,
    materialize_as_parquet,
    task_count,
)

CELLS_PER_BLOCK = 2_000_000


def factor_dot_product(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two factor columns, unrolled so that it supports whole-stage code generation."""
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(rank)))


def estimate_factor_bytes(ids: IdMap, rank: int) -> int:
    """Return an upper bound on the size in bytes of one side's factor table, including its indexes."""
    return (4 * rank + 64) * ids.size


def init_random_factors(ids: IdMap, rank: int, seed: int) -> DataFrame:
    """Initialise ``factors`` with deterministic pseudo-random unit vectors."""
    values = array(
        *(xxhash64(lit(seed), lit(i), ids.index_column) / 2.0**63 for i in range(rank))
    )
    return ids.table.select(
        ids.index_column, l2_normalize(values).cast("array<float>").alias("factors")
    )


def build_normal_equations(
    cells: DataFrame, solved: IdMap, given: IdMap, factors: DataFrame, rank: int
) -> DataFrame:
    """Aggregate the cells of each id on the ``solved`` side into the terms of its normal equations."""
    factors_df = factors.selectExpr(
        given.index_column, *(f"double(factors[{i}]) AS f{i}" for i in range(rank))
    )
    products = ", ".join(
        f"sum(n * f{i} * f{j})"
        for i, j in combinations_with_replacement(range(rank), 2)
    )
    targets = ", ".join(f"sum(clicks * f{i})" for i in range(rank))
    return (
        cells.join(
            broadcast_if_small(factors_df, (8 * rank + 64) * given.size),
            given.index_column,
        )
        .groupBy(solved.index_column)
        .agg(
            expr(f"array({products}) AS products"),
            expr(f"array({targets}) AS targets"),
            F.sum("n").alias("n"),
        )
    )


def _materialize_blocks(
    cells: DataFrame, count: int, solved: IdMap, given: IdMap
) -> DataFrame:
    """Materialise the cells as one row per block; ``count`` is an upper bound on the number of cells.

    Ids are indexed by frequency, so round-robin assignment balances the blocks.
    """
    num_tasks = task_count(cells.sparkSession, count, CELLS_PER_BLOCK)
    num_blocks = max(num_tasks, math.ceil(count / CELLS_PER_BLOCK))
    pairs = cells.select(solved.index_column, given.index_column, "n", "clicks").toDF(
        "solved", "given", "n", "clicks"
    )
    chunks = pairs.mapInArrow(
        partial(deal_cells, blocks=num_blocks), "block int, parcel binary"
    )
    partitioned = chunks.repartitionById(num_tasks, "block")
    schema = "block int, given array<bigint>, cells binary"
    return materialize_as_parquet(
        partitioned.groupBy("block").applyInArrow(pack_cells, schema)
    )


def _make_als_step(
    training: DataFrame, count: int, rank: int, reg: float, solved: IdMap, given: IdMap
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that computes and materialises the ``solved`` factors with the ``given`` factors held fixed."""

    @arrow_udf("array<float>")
    def ridge(
        upper_triangles: pa.Array, targets: pa.Array, penalties: pa.Array
    ) -> pa.Array:
        return solve_ridge(upper_triangles, targets, penalties)

    # An id has at most one cell per id on the other side, and the hot keys have the lowest indexes.
    num_hot = (
        solved.table.filter(col("interactions") > CELLS_PER_BLOCK).count()
        if given.size > CELLS_PER_BLOCK
        else 0
    )
    is_hot = col(solved.index_column) < num_hot
    given_bytes = estimate_factor_bytes(given, rank)
    blocks = _materialize_blocks(training.filter(~is_hot), count, solved, given)
    exploded = blocks.select("block", inline(arrays_zip("given", array("cells")))).toDF(
        *blocks.columns
    )

    def solve(factors: DataFrame) -> DataFrame:
        joined = exploded.join(
            broadcast_if_small(factors.toDF("given", "factors"), given_bytes), "given"
        )
        # A broadcast join already keeps the rows of each block contiguous and sorted.
        if not fits_broadcast(given_bytes):
            num_tasks = task_count(training.sparkSession, count, CELLS_PER_BLOCK)
            joined = joined.repartitionById(num_tasks, "block").sortWithinPartitions(
                "block", "given"
            )
        result = joined.drop("given").mapInArrow(
            partial(solve_blocks, reg=reg), "solved bigint, factors array<float>"
        )
        if num_hot:
            equations = build_normal_equations(
                training.filter(is_hot), solved, given, factors, rank
            )
            result = result.union(
                equations.select(
                    solved.index_column, ridge("products", "targets", col("n") * reg)
                )
            )
        return materialize(result.toDF(solved.index_column, "factors"))

    return solve


def iterate_als(
    ratings: Ratings, rank: int, reg: float, seed: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the materialised user and article factors after each ALS iteration over the training cells."""
    training = ratings.cells.filter("train")
    make_step = partial(_make_als_step, training, training.count(), rank, reg)
    solve_articles, solve_users = run_in_parallel(
        training.sparkSession,
        partial(make_step, ratings.articles, ratings.users),
        partial(make_step, ratings.users, ratings.articles),
    )
    user_factors = init_random_factors(ratings.users, rank, seed)
    while True:
        article_factors = solve_articles(user_factors)
        user_factors = solve_users(article_factors)
        yield user_factors, article_factors
