"""Join requests with article features when the catalogue does not fit in one block.

With a large catalogue, blocks have few articles in common, so a per-block join would shuffle a full vector for nearly
every mention. Sums and dot products decompose by dimension, so the features are instead partitioned into *slices* of
dimensions, terms or entities, and the requests into a few *lanes*. Each task loads one slice and processes the blocks
of one lane. Slices and blocks are materialized once, and only their partial sums are shuffled per slice.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsloom.operators.blocks import (
    Features,
    count_mentions,
    fits_in_one_block,
    group_blocks,
)
from newsloom.operators.grid import map_partition_grid, split_by_partition
from newsloom.operators.kernels.batches import serialize_table, unpacked
from newsloom.operators.kernels.requests import get_weights_column
from newsloom.operators.kernels.slices import (
    Parts,
    Slice,
    cut_features,
    load_slice,
    mark_known,
    encode_mentions,
    iter_request_batches,
)
from newsloom.operators.ordering import with_row_number
from newsloom.runtime import (
    broadcast_if_small,
    materialize_as_parquet,
    estimate_table_size,
    task_count,
)

BYTES_PER_SLICE = 384 * 2**20
MENTIONS_PER_LANE = 100_000_000
_MENTIONS_PER_MERGE = 1_000_000

# Bytes transferred per mention and slice: the article index plus the mention's share of the partial sums.
_MENTION_BYTES = 8


def _columns(kind: str) -> list[str]:
    """Return the columns for a feature kind: "vector", "entities" or the terms of a text model."""
    return [name for name in (kind, get_weights_column(kind)) if name]


@dataclass(frozen=True)
class Slicing:
    """Execution plan for requests and features, with the number of ``lanes`` and of ``slices`` per feature kind."""

    requests: DataFrame
    keys: list[str]
    lists: list[str]
    features: Sequence[Features]
    mentions: int
    slices: dict[str, int]
    lanes: int

    def apply(
        self, func: Callable[[Slice, pa.Table], pa.Table], result_fields: str
    ) -> DataFrame:
        """Apply ``func`` to every slice and request batch; it must return ``keys`` and ``result_fields``.

        The list columns in each batch contain article indices, with -1 for unknown articles.
        """

        def process_batch(
            _: int, feature_slice: Slice, batch: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            for content in batch["content"]:
                for request_batch in iter_request_batches(unpacked(content)):
                    yield from func(feature_slice, request_batch).to_batches()

        article_index = self._article_numbers()
        return self._meet(
            article_index,
            self._blocks(article_index, sent=self.keys, kept=[]),
            process_batch,
            self._schema(result_fields),
        )

    def apply_and_merge(
        self,
        func: Callable[[Slice, pa.Table], pa.Table],
        merge: Callable[[pa.Table, pa.Table, Parts], pa.Table],
        result_fields: str,
    ) -> DataFrame:
        """Like :meth:`apply`, but ``func`` reads only the list columns and returns a partial result.

        ``merge`` receives a block's ``keys`` with its last list column, all its list columns encoded as 0 for known
        articles and -1 for unknown ones, and the partial results for each feature kind.
        """
        kinds = self._kinds()

        def process_batch(
            slice_id: int, feature_slice: Slice, batch: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            for block, content in zip(batch["block"].to_pylist(), batch["content"]):
                result = pa.concat_tables(
                    func(feature_slice, request_batch)
                    for request_batch in iter_request_batches(unpacked(content))
                )
                yield pa.record_batch(
                    {
                        "block": [block],
                        "slice": [slice_id],
                        "content": serialize_table(result),
                    }
                )

        def merge_block(block: pa.Table, partials: pa.Table) -> pa.Table:
            partials_by_kind = {kind: [] for kind in kinds}
            for kind, content in zip(
                kinds, partials.sort_by("slice")["content"], strict=True
            ):
                partials_by_kind[kind].append(unpacked(content))
            return merge(
                unpacked(block["kept"][0]),
                unpacked(block["known"][0]),
                partials_by_kind,
            )

        article_index = self._article_numbers()
        blocks = self._blocks(article_index, sent=[], kept=[*self.keys, self.lists[-1]])
        partials = self._meet(
            article_index,
            blocks,
            process_batch,
            "block bigint, slice bigint, content binary",
        )
        # These rows are small only while serialized, so their partitions must not be coalesced based on size.
        num_tasks = task_count(
            self.requests.sparkSession, self.mentions, _MENTIONS_PER_MERGE
        )
        grouped_blocks, partials = (
            df.withColumn("block", col("block").cast("int"))
            .repartitionById(num_tasks, "block")
            .groupBy("block")
            for df in (blocks.drop("content"), partials)
        )
        return grouped_blocks.cogroup(partials).applyInArrow(
            merge_block, self._schema(result_fields)
        )

    def _schema(self, result_fields: str) -> str:
        return f"{self.requests.select(*self.keys).schema.toDDL()}, {result_fields}"

    def _kinds(self) -> list[str]:
        return [kind for kind, count in self.slices.items() for _ in range(count)]

    def _article_numbers(self) -> Features:
        """Assign a zero-based index to the articles present in every feature table."""
        ids = reduce(
            DataFrame.intersect,
            (feature.table.select("news_id").dropna() for feature in self.features),
        )
        return Features.measured(with_row_number(ids.distinct(), ["news_id"], "number"))

    def _blocks(
        self, article_index: Features, sent: list[str], kept: list[str]
    ) -> DataFrame:
        """Materialize one row per block, partitioned by ``lane``. ``content`` holds the encoded lists and ``sent`` columns."""
        list_cols = self.lists

        def serialize_block(requests: pa.Table, articles: pa.Table) -> pa.Table:
            encoded = {
                name: encode_mentions(requests[name], articles) for name in list_cols
            }
            content = serialize_table(
                pa.table({**encoded, **{name: requests[name] for name in sent}})
            )
            known = serialize_table(
                pa.table(
                    {name: mark_known(indices) for name, indices in encoded.items()}
                )
            )
            merge_inputs = {
                "kept": serialize_table(requests.select(kept)),
                "known": known,
            }
            return pa.table(
                {"block": requests["block"][:1], "content": content, **merge_inputs}
            )

        cogrouped = group_blocks(
            self.requests, self.keys, list_cols, [article_index], self.mentions
        )
        blocks = cogrouped.applyInArrow(
            serialize_block, "block int, content binary, kept binary, known binary"
        )
        return materialize_as_parquet(
            blocks.withColumn("lane", col("block") % self.lanes), "lane"
        )

    def _meet(
        self,
        article_index: Features,
        blocks: DataFrame,
        process_batch: Callable,
        schema: str,
    ) -> DataFrame:
        """Call ``process_batch(slice_id, feature_slice, batch)`` for every slice and every batch of blocks."""
        kinds = self._kinds()
        num_articles = article_index.rows

        def slice_features(kind: str) -> DataFrame:
            table = next(
                feature.table
                for feature in self.features
                if kind in feature.table.columns
            )
            indexed = table.join(
                broadcast_if_small(article_index.table, article_index.size), "news_id"
            )
            slice_batches = partial(
                cut_features,
                kind=kind,
                first=kinds.index(kind),
                count=self.slices[kind],
            )
            return indexed.select("number", *_columns(kind)).mapInArrow(
                slice_batches, "slice bigint, content binary"
            )

        def make_processor(
            slice_id: int, batches: Iterator[pa.RecordBatch]
        ) -> Callable:
            tables = (
                unpacked(content)
                for batch in batches
                for content in batch["content"]
                if content.is_valid
            )
            return partial(
                process_batch,
                slice_id,
                load_slice(kinds[slice_id], tables, num_articles),
            )

        # A placeholder row per slice ensures that every slice is processed even if no article is known.
        placeholders = blocks.sparkSession.range(
            len(kinds), numPartitions=1
        ).selectExpr("id", "binary(null)")
        slices = materialize_as_parquet(
            reduce(DataFrame.union, [*map(slice_features, self.slices), placeholders]),
            "slice",
        )
        lanes = split_by_partition(blocks.drop("kept", "known"), "lane", self.lanes)
        return map_partition_grid(
            split_by_partition(slices, "slice", len(kinds)),
            lanes,
            make_processor,
            schema,
        )


def plan_slicing(
    requests: DataFrame,
    keys: Sequence[str],
    list_cols: Sequence[str],
    features: Sequence[Features],
    kinds: Sequence[str],
) -> Slicing | None:
    """Return a slicing plan for the feature ``kinds``, or None if joining full feature rows to the requests is cheaper.

    See :func:`newsloom.operators.blocks.apply_to_blocks` for the other arguments.
    """
    if fits_in_one_block(features):
        return None
    sizes = {}
    for table, _, size in features:
        table_kinds = [kind for kind in kinds if kind in table.columns]
        sizes |= {
            kind: (
                estimate_table_size(table.select(*_columns(kind)))[1]
                if table_kinds[1:]
                else size
            )
            for kind in table_kinds
        }
    num_mentions = count_mentions(requests, list_cols)
    num_cores = requests.sparkSession.sparkContext.defaultParallelism

    # Each slice adds partial sums to the shuffle while a lane only adds reads, so use lanes to give every core a task.
    slice_counts = {
        kind: max(math.ceil(size / BYTES_PER_SLICE), 1) for kind, size in sizes.items()
    }
    num_lanes = max(
        math.ceil(num_cores / sum(slice_counts.values())),
        math.ceil(num_mentions / MENTIONS_PER_LANE),
    )
    unsliced_bytes = num_mentions * sum(
        feature.size / max(feature.rows, 1) for feature in features
    )
    if (
        sum(sizes.values()) + sum(slice_counts.values()) * num_mentions * _MENTION_BYTES
        >= unsliced_bytes
    ):
        return None
    return Slicing(
        requests,
        list(keys),
        list(list_cols),
        features,
        num_mentions,
        slice_counts,
        num_lanes,
    )
