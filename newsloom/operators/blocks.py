"""Cogroup requests with the features of the articles they reference.

Requests are hashed into blocks of bounded size. A block receives each article's features once, regardless of
how many references (*mentions*) it has to that article, so a hot article neither skews the join nor is shuffled
once per request.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, when

from newsloom.functions.common import hash_bucket
from newsloom.runtime import (
    broadcast_if_small,
    fits_broadcast,
    estimate_table_size,
    task_count,
)

MENTIONS_PER_BLOCK = 250_000
FEATURE_BYTES_PER_BLOCK = 64 * 2**20


class Features(NamedTuple):
    """A materialised table of article features, with its row count and size in bytes."""

    table: DataFrame
    rows: int
    size: int

    @classmethod
    def measured(cls, table: DataFrame) -> "Features":
        """Wrap a table with its row count and estimated size, computed in one pass."""
        return cls(table, *estimate_table_size(table))


def fits_in_one_block(features: Sequence[Features]) -> bool:
    """Return whether the features of all articles fit in a single block."""
    return sum(feature.size for feature in features) <= FEATURE_BYTES_PER_BLOCK


def max_block_mentions(features: Sequence[Features]) -> int:
    """Return the mention limit per block, sized so its features fit in a task even if every mention is distinct."""
    if fits_in_one_block(features):
        return MENTIONS_PER_BLOCK
    bytes_per_article = sum(feature.size / max(feature.rows, 1) for feature in features)
    return min(
        math.ceil(FEATURE_BYTES_PER_BLOCK / bytes_per_article), MENTIONS_PER_BLOCK
    )


def count_mentions(requests: DataFrame, article_id_cols: Sequence[str]) -> int:
    """Count the article ids in the given array columns, plus one per request."""
    return requests.agg(F.sum(F.size(concat(*article_id_cols)) + 1)).first()[0] or 0


def group_blocks(
    requests: DataFrame,
    keys: Sequence[str],
    article_id_cols: Sequence[str],
    features: Sequence[Features],
    num_mentions: int,
) -> PandasCogroupedOps:
    """Cogroup requests and the articles they reference by ``block``."""
    mentions_per_block = max_block_mentions(features)
    num_partitions = task_count(requests.sparkSession, num_mentions, mentions_per_block)
    block_id = hash_bucket(
        max(num_partitions, math.ceil(num_mentions / mentions_per_block)), *keys
    )

    def partition_requests() -> DataFrame:
        return requests.select(
            block_id.alias("block"), *keys, *article_id_cols
        ).repartitionById(num_partitions, "block")

    # The condition is always true. It makes both sides require the same columns, so Spark reuses the shuffle exchange.
    article_ids = when(block_id == col("block"), concat(*article_id_cols))
    articles = (
        partition_requests()
        .select("block", explode(article_ids).alias("news_id"))
        .distinct()
    )
    for table, _, size in features:
        articles = articles.join(broadcast_if_small(table, size), "news_id")
    if not all(fits_broadcast(feature.size) for feature in features):
        articles = articles.repartitionById(num_partitions, "block")
    return partition_requests().groupBy("block").cogroup(articles.groupBy("block"))


def apply_to_blocks(
    requests: DataFrame,
    keys: Sequence[str],
    article_id_cols: Sequence[str],
    features: Sequence[Features],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    result_fields: str,
) -> DataFrame:
    """Apply ``func`` to each block's requests and articles. It must return the ``keys`` and ``result_fields``.

    ``keys`` identify a request, and ``article_id_cols`` are its arrays of article ids. Only articles present in every
    table in ``features`` are included. All inputs are read more than once, so they should be materialised.
    """
    cogrouped = group_blocks(
        requests,
        keys,
        article_id_cols,
        features,
        count_mentions(requests, article_id_cols),
    )
    return cogrouped.applyInArrow(
        func, f"{requests.select(*keys).schema.toDDL()}, {result_fields}"
    )
