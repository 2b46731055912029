"""Weighted source mixing in pure Spark SQL.

Each source's documents are concatenated in a random order, once per epoch, and the resulting word stream is split into
blocks. The source's target determines its block quota. A splitting tree divides all quotas among the shards, each shard
samples its share from a permutation of the source's blocks, and the shard is then shuffled.
"""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    posexplode,
    regexp_count,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from newsloom.functions.common import typed_literal
from newsloom.llm.columns import WORD_PATTERN, search_sorted, pack_row, unpack_row
from newsloom.llm.hypergeometric import sample_group_counts, split_evenly
from newsloom.llm.skew import (
    hash_range,
    range_bits,
    transform_skewed_keys,
    with_group_row_number,
)
from newsloom.runtime import broadcast_if_small, collect_settings, materialize

MAX_SOURCES = 20_000
_PLAN_SCHEMA = "number int, source struct<name string>, source_size long, target double, goal long, quota long, stride long"


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing. Sizes are measured in words.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a sequence of weights
    assigned round-robin to the sources in code point order, nulls last. The total word budget is ``volume`` times
    the input word count, and each source is capped at ``max_epochs`` times its own word count.

    With ``whole_documents``, a source may miss its target by up to half a document. Otherwise, the document that
    crosses the target is truncated, leaving the source within half a word of its target.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    whole_documents: bool = True
    shards: int = 24
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or min(self.volume, self.max_epochs, self.shards, self.block_words) <= 0
        ):
            raise ValueError(
                "A recipe needs weights that aren't negative, and positive sizes."
            )

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return each source's target word count, redistributing the shortfall of capped sources by weight."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        raw_weights = (
            self.weights
            if isinstance(self.weights, Mapping)
            else dict(zip(sources, cycle(self.weights)))
        )
        weights = {
            source: Fraction(raw_weights[source])
            for source in sources
            if raw_weights.get(source)
        }
        remaining_words = Fraction(self.volume) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sources, Fraction(0))
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            targets[source] = min(
                remaining_words * weights[source] / remaining_weight,
                Fraction(self.max_epochs) * sizes[source],
            )
            remaining_words = remaining_words - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets


def _choose_stride(quota: int, seed: str) -> int:
    """Choose a random stride coprime with ``quota`` that permutes the blocks without overflowing a long."""
    max_stride = max(min(quota, 2**62 // max(quota, 1)), 1)
    rng = random.Random(seed)
    while math.gcd(stride := rng.randint(1, max_stride), quota) != 1:
        continue
    return stride


def _build_source_plans(
    spark: SparkSession, sizes: Mapping[str | None, int], settings: MixSettings
) -> DataFrame:
    """Compute each source's size, target, quota and shard boundaries (``shard_ends``) in its permuted blocks."""
    plans = []
    for index, (source, target) in enumerate(settings.targets(sizes).items()):
        quota = -(-round(target) // settings.block_words)
        plans.append(
            {
                "number": index,
                "source": {"name": source},
                "source_size": sizes[source],
                "target": float(target),
                "goal": round(target),
                "quota": quota,
                "stride": _choose_stride(quota, f"{settings.seed} {source}"),
            }
        )
    quotas = [plan["quota"] for plan in plans]
    allocations = sample_group_counts(
        spark, quotas, split_evenly(sum(quotas), settings.shards), settings.seed
    )
    shard_ends = allocations.select(
        posexplode(zip_with("before", "counts", lambda a, b: a + b)).alias(
            "number", "end"
        )
    )
    ends_by_source = shard_ends.groupBy("number").agg(
        sort_array(collect_list("end")).alias("shard_ends")
    )
    plan = get(typed_literal(plans, f"array<struct<{_PLAN_SCHEMA}>>"), "number")
    return (
        ends_by_source.select(plan.alias("plan"), "shard_ends")
        .select("plan.*", "shard_ends")
        .drop("number")
    )


def _with_source_offsets(rows: DataFrame, settings: MixSettings) -> DataFrame:
    """Add the source plan and ``source_offset``, the number of words before each row in the source's random order.

    The prefix sum is computed per hash range, so no task holds more than one range of a source.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("range", hash_range("key", range_bits(spark)))
    range_sizes = materialize(
        rows.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )
    sizes = dict(
        collect_settings(
            range_sizes.groupBy("source.name").agg(F.sum("size")),
            "sources",
            MAX_SOURCES,
        )
    )

    def count_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    range_starts = range_sizes.withColumn(
        "range_start",
        count_preceding_words(Window.partitionBy("source").orderBy("range")),
    ).drop("size")
    plans = materialize(
        range_starts.join(_build_source_plans(spark, sizes, settings), "source")
    )
    plan_bytes = range_sizes.count() * (
        256
        + 8 * settings.shards
        + 4 * max((len(name or "") for name in sizes), default=0)
    )
    offset_rows = rows.withColumn(
        "within",
        count_preceding_words(
            Window.partitionBy("source", "range").orderBy("key", "size")
        ),
    )
    joined = offset_rows.join(
        broadcast_if_small(plans, plan_bytes), ["source", "range"]
    )
    return joined.withColumn("source_offset", col("range_start") + col("within"))


def _sample_epochs(offset_rows: DataFrame, settings: MixSettings) -> DataFrame:
    """Return a row per document and epoch, with the ``shard`` of its first block and its sampled word count (``taken``)."""
    start = col("epoch") * col("source_size") + col("source_offset")
    remaining_words = col("goal") - start
    size = col("size")
    sampled_words = (
        when(2 * remaining_words >= size, size)
        if settings.whole_documents
        else least(size, remaining_words)
    )
    block = call_function("div", start, lit(settings.block_words))
    shard = search_sorted(
        col("shard_ends"), (block + 1) * col("stride") % col("quota"), settings.shards
    )
    return (
        offset_rows.withColumn(
            "epoch", explode(lit(list(range(math.ceil(settings.max_epochs)))))
        )
        .withColumn("shard", when(sampled_words > 0, shard))
        .withColumn("taken", when(col("shard").isNotNull(), sampled_words).otherwise(0))
    )


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    return array_join(
        F.slice(split(text, r"(?<=\S)(?=\s)"), 1, max_words.cast("int")), ""
    )


def _salt_duplicates(repeats: DataFrame) -> DataFrame:
    """Salt the keys of rows with the same id and text to spread them across the source's random order."""
    numbered = with_group_row_number(repeats, ["source", "key"], "number")
    return numbered.withColumn("key", xxhash64("key", "number")).drop("number")


def _build_mixed_rows(
    docs: DataFrame, settings: MixSettings, keep_unused: bool
) -> DataFrame:
    rows = pack_row(
        docs,
        source=struct(col("source").cast("string").alias("name")),
        size=coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long"),
        key=xxhash64(lit(settings.seed), "doc_id", "text"),
    )
    sampled = _sample_epochs(
        _with_source_offsets(
            transform_skewed_keys(rows, ["source", "key"], _salt_duplicates), settings
        ),
        settings,
    )
    mixed = sampled.filter(
        col("shard").isNotNull() | (lit(keep_unused) & (col("epoch") == 0))
    )
    if not settings.whole_documents:
        is_truncated = col("taken").between(1, col("size") - 1)
        text = when(
            is_truncated, _truncate_to_words(col("row.text"), col("taken"))
        ).otherwise(col("row.text"))
        mixed = mixed.withColumn("row", col("row").withField("text", text))
    return mixed.withColumn("shuffle_key", xxhash64("key", "source_offset", "epoch"))


def _shuffle_shards(rows: DataFrame) -> DataFrame:
    repartitioned = rows.repartition(
        "shard", hash_range("shuffle_key", range_bits(rows.sparkSession))
    )
    return repartitioned.sortWithinPartitions("shard", "shuffle_key")


def mix_sources(
    docs: DataFrame, settings: MixSettings, keep_unused: bool = False
) -> DataFrame:
    """Mix a DataFrame with ``doc_id``, ``text`` and ``source``, returning a row each time a document is sampled.

    Adds the document's ``size``, its sampled word count (``taken``), the zero-based ``epoch``, ``source_offset``,
    ``source_size``, ``target``, ``shard`` and ``shuffle_key``. Read each shard in ``shuffle_key`` order. A document
    is resampled only once its whole source has been sampled. The result is independent of the input partitioning.

    Null is treated as a regular source. Null or blank texts have no words and are never sampled. Duplicate rows
    count as separate documents, however many there are, and ids may be null. With ``keep_unused``, each unsampled
    document gets one row with a null shard. Raises an error if there are more than ``MAX_SOURCES`` sources.
    """
    added_columns = (
        "size",
        "taken",
        "epoch",
        "source_offset",
        "source_size",
        "target",
        "shard",
        "shuffle_key",
    )
    return _shuffle_shards(
        unpack_row(_build_mixed_rows(docs, settings, keep_unused), *added_columns)
    )


def mixed_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the rows of :func:`mix_sources` in the same shuffled order, with only the input columns."""
    return unpack_row(
        _shuffle_shards(_build_mixed_rows(docs, settings, keep_unused=False))
    )
