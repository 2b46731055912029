"""SimHash near-duplicate detection using exact search over a Gray-order hierarchical index (Tang et al., 2015).

Fingerprints within Hamming distance d agree on at least two of d + 2 bit blocks. The index has one table per choice
of these blocks, in which they form the prefix, or *key*, of the permuted fingerprint, or *code*. All tables are sorted
by the Gray rank of their codes and split into pages, the top level of the index. Two pages are compared only if they
share a key and their common bits are within the distance threshold. Tasks then traverse the nodes within the pages.
A task processes at most two pages at a time, regardless of key skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    element_at,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from newsloom.functions.common import typed_literal
from newsloom.llm.columns import pack_row, unpack_row, sanitize_text
from newsloom.llm.components import with_component_minimum
from newsloom.llm.hypergeometric import split_evenly
from newsloom.llm.kernels.batches import iter_text_slices
from newsloom.llm.kernels.gray_index import (
    PAGE_SCHEMA,
    build_pages,
    simhash,
    find_spanning_edges,
)
from newsloom.llm.skew import (
    NUM_SALTS,
    salted_join,
    collect_salts,
    transform_skewed_keys,
)
from newsloom.runtime import materialize, materialize_as_parquet


@dataclass(frozen=True)
class SimHashSettings:
    """Similarity and index settings. The index layout affects performance but never the result.

    Increasing ``key_blocks`` gives longer keys and more tables; three suits corpora of many billions of documents.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    key_blocks: int = 2
    page_size: int = 4096

    def __post_init__(self):
        if (
            min(self.shingle_words, self.key_blocks, self.page_size) < 1
            or not 0 <= self.max_distance <= 16
        ):
            raise ValueError(
                "The sizes must be positive, and the distance from 0 to 16."
            )

    @property
    def block_widths(self) -> list[int]:
        """The width in bits of each fingerprint block."""
        return split_evenly(64, self.max_distance + self.key_blocks)

    @property
    def key_bits(self) -> int:
        """The number of leading code bits that fall within the key blocks in every table."""
        return sum(self.block_widths[-self.key_blocks :])


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute the SimHash of a text's word shingles, including duplicates, as a long.

    Words are split on ASCII whitespace and A-Z are lowercased. A text shorter than a shingle is treated as one
    shingle; a null or blank text has fingerprint 0. Tied bits are set to 0.
    """
    shingle_words = settings.shingle_words
    seed = settings.seed

    @arrow_udf("long")
    def simhashes(texts: pa.Array) -> pa.Array:
        batches = (
            batch.cast(pa.binary()).to_pylist() for batch in iter_text_slices(texts)
        )
        return pa.array(
            [
                simhash(text_bytes, shingle_words, seed)
                for batch in batches
                for text_bytes in batch
            ],
            pa.int64(),
        )

    return simhashes(sanitize_text(text))


def _build_index_entries(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Compute each fingerprint's ``code`` and its Gray-order ``rank`` for every index ``table``."""
    widths = settings.block_widths
    blocks = range(len(widths))
    table_shifts = []
    for key_blocks in combinations(blocks, settings.key_blocks):
        block_order = [
            *key_blocks,
            *(block for block in blocks if block not in key_blocks),
        ]
        block_ends = dict(
            zip(block_order, accumulate(widths[block] for block in block_order))
        )
        table_shifts.append([64 - block_ends[block] for block in blocks])
    code_expr = " | ".join(
        f"shiftleft(shiftrightunsigned(shiftleft(node, {end - width}), {64 - width}), shifts[{block}])"
        for block, width, end in zip(blocks, widths, accumulate(widths))
    )
    entries = fingerprints.select(
        "node",
        posexplode(typed_literal(table_shifts, "array<array<int>>")).alias(
            "table", "shifts"
        ),
    )
    entries = entries.select("table", "node", expr(code_expr).alias("code")).withColumn(
        "rank", col("code")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    return entries


def _build_index_pages(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    page_size = settings.page_size

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (build_pages(batch, page_size) for batch in batches if len(batch))

    pages = (
        _build_index_entries(fingerprints, settings)
        .orderBy("table", "rank")
        .drop("rank")
        .mapInArrow(paginate, PAGE_SCHEMA)
    )
    return materialize(pages.withColumn("page", monotonically_increasing_id()))


def _find_candidate_page_pairs(
    pages: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Find page pairs that share a key, pruning those whose common bits differ by more than ``max_distance``."""
    first_key, last_key = (
        shiftrightunsigned(element_at("codes", index), 64 - settings.key_bits)
        for index in (1, -1)
    )
    boundary_keys = explode(array_distinct(array(first_key, last_key))).alias("key")
    summaries = pages.select("table", boundary_keys, "page", "mask", "pattern")
    other_summaries = summaries.toDF(
        "table", "key", "other_page", "other_mask", "other_pattern"
    )
    within_distance = f"bit_count((pattern ^ other_pattern) & mask & other_mask) <= {settings.max_distance}"
    return (
        summaries.join(other_summaries, ["table", "key"])
        .filter(f"page < other_page AND {within_distance}")
        .select("page", "other_page")
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``node``, ``other``) between the distinct fingerprints in column ``node``.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    key_bits = settings.key_bits
    max_distance = settings.max_distance

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (find_spanning_edges(batch, key_bits, max_distance) for batch in batches)

    pages = _build_index_pages(fingerprints, settings)
    contents = pages.select("page", "codes", "nodes")
    other_contents = contents.toDF("other_page", "other_codes", "other_nodes")
    page_pairs = (
        _find_candidate_page_pairs(pages, settings)
        .join(contents, "page")
        .join(other_contents, "other_page")
    )
    return page_pairs.unionByName(contents, allowMissingColumns=True).mapInArrow(
        find_edges, "node long, other long"
    )


def _document_key() -> Column:
    """Build a key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def _group_fingerprints(
    docs: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints, and distinct ones with their group's minimum document key (``leader``)."""
    salt = (monotonically_increasing_id() % NUM_SALTS).cast("int")
    fingerprints = docs.select(
        _document_key().alias("identity"), fingerprint("text", settings).alias("node")
    )
    fingerprints = materialize_as_parquet(fingerprints.withColumn("salt", salt))
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("identity").alias("first"), collect_salts()
        )
    )
    return fingerprints, with_component_minimum(
        nodes, find_fingerprint_edges(nodes, settings), "first", "leader"
    )


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, reading only ``doc_id`` and ``text``.

    ``component_id`` is the minimum id in the document's connected component of near duplicates, or null if all its
    ids are null. Texts without words are grouped like any others. Duplicate rows are preserved, and sharing an id
    doesn't connect documents. Identical fingerprints are deduplicated before the search.
    """
    fingerprints, groups = _group_fingerprints(docs, settings)
    labelled = salted_join(fingerprints, groups, "node")
    return labelled.selectExpr(
        "identity.doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def _deduplicate_by_identity(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["identity"])


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group, choosing the smallest id, nulls last."""
    fingerprints, groups = _group_fingerprints(docs, settings)
    representatives = groups.filter(col("first").eqNullSafe(col("leader"))).selectExpr(
        "leader AS identity"
    )
    # Match the join key types so that deduplication can reuse the join's shuffle.
    rows = pack_row(
        docs, identity=_document_key().cast(representatives.schema["identity"].dataType)
    )
    prededuplicated = transform_skewed_keys(
        rows, ["identity"], _deduplicate_by_identity, census=fingerprints
    )
    return unpack_row(
        _deduplicate_by_identity(prededuplicated.join(representatives, "identity"))
    )
