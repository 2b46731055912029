"""Multivariate hypergeometric sampling: split a population into fixed-size groups as if it had been shuffled.

Only per-category counts are sampled, in Spark SQL. Each random value is a hash of the seed and its position in the
computation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from newsloom.functions.common import bind_once, typed_literal
from newsloom.runtime import materialize

# Number of tree levels to split between repartitions of the tree's nodes.
_LEVELS_PER_STAGE = 6


def split_evenly(total: int, num_groups: int) -> list[int]:
    """Return group sizes that sum to ``total`` and differ by at most one."""
    if num_groups < 1:
        raise ValueError("There must be at least one shard.")
    return [
        total // num_groups + (group < total % num_groups)
        for group in range(num_groups)
    ]


def _sum_as_long(values: Column | str) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def sample_hypergeometric(
    successes: Column, population: Column, sample_size: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``sample_size`` draws without replacement.

    Uses weighted reservoir sampling: outcomes are visited in order, and each replaces the current choice with
    probability equal to its share of the cumulative mass. That share is derived from the ratio of consecutive
    probabilities, which avoids factorials and supports any population size. The skipped tails total less than 1e-17.
    """
    mean = successes * (sample_size / greatest(population, lit(1)))
    margin = 9 * sqrt(mean) + 30
    lower_bound = greatest(
        lit(0), sample_size - (population - successes), floor(mean - margin)
    )
    upper_bound = least(successes, sample_size, ceil(mean + margin))

    def update_reservoir(acc: Column, k: Column) -> Column:
        ratio = (
            (successes - k + 1)
            / k
            * ((sample_size - k + 1) / (population - successes - sample_size + k))
        )
        p_accept = when(acc["choice"] < 0, 1.0).otherwise(
            1 - 1 / (1 + acc["share"] * ratio)
        )
        uniform = shiftrightunsigned(xxhash64(seed, k), 11) / 2.0**53
        return struct(
            p_accept.alias("share"),
            when(uniform < p_accept, k).otherwise(acc["choice"]).alias("choice"),
        )

    initial_state = struct(
        lit(0.0).alias("share"), lit(-1).cast("long").alias("choice")
    )
    return aggregate(
        sequence(lower_bound, upper_bound),
        initial_state,
        update_reservoir,
        lambda acc: acc["choice"],
    )


def _sample_counts(counts: Column, sample_size: Column, seed: Column) -> Column:
    """Sample per-category counts without replacement, conditioning each draw on the preceding categories."""

    def sample_category(acc: Column, count: Column) -> Column:
        category_seed = xxhash64(seed, size(acc["drawn"]))
        return bind_once(
            sample_hypergeometric(
                count, acc["population"], acc["sample"], category_seed
            ),
            lambda drawn: struct(
                array_append(acc["drawn"], drawn).alias("drawn"),
                (acc["population"] - count).alias("population"),
                (acc["sample"] - drawn).alias("sample"),
            ),
        )

    empty_counts = array().cast("array<bigint>").alias("drawn")
    initial_state = struct(
        empty_counts,
        _sum_as_long(counts).alias("population"),
        sample_size.alias("sample"),
    )
    return aggregate(counts, initial_state, sample_category, lambda acc: acc["drawn"])


_SPLIT_GROUPS_SQL = """inline(filter(
    array(
        named_struct('group', group, 'sizes', slice(sizes, 1, half), 'counts', drawn, 'before', before),
        named_struct(
            'group', group + half,
            'sizes', slice(sizes, half + 1, half),
            'counts', zip_with(counts, drawn, (a, b) -> a - b),
            'before', zip_with(before, drawn, (a, b) -> a + b))),
    node -> size(node.sizes) > 0))"""


def sample_group_counts(
    spark: SparkSession,
    category_counts: Sequence[int],
    group_sizes: Sequence[int],
    seed: int,
) -> DataFrame:
    """Allocate ``category_counts[i]`` items of each category to groups of ``group_sizes``, uniformly at random.

    The groups are split recursively in a binary tree, and each node samples how its items divide between the halves.
    Returns one row per ``group`` with its per-category ``counts`` and the totals of all earlier groups in ``before``.
    """
    if sum(category_counts) != sum(group_sizes):
        raise ValueError("The groups must hold the population exactly.")
    nodes = spark.range(1, numPartitions=1).select(
        lit(0).alias("group"),
        typed_literal(list(group_sizes), "array<bigint>").alias("sizes"),
        typed_literal(list(category_counts), "array<bigint>").alias("counts"),
        array_repeat(lit(0).cast("long"), len(category_counts)).alias("before"),
    )
    midpoint = shiftright(size("sizes") + 1, 1)
    node_seed = xxhash64(lit(seed), "group", size("sizes"))
    left_counts = _sample_counts(
        col("counts"), _sum_as_long(F.slice("sizes", 1, midpoint)), node_seed
    )
    for level in range((len(group_sizes) - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, spark.sparkContext.defaultParallelism)
            )
        nodes = nodes.withColumns({"half": midpoint, "drawn": left_counts}).selectExpr(
            _SPLIT_GROUPS_SQL
        )
    return materialize(nodes.drop("sizes"))
