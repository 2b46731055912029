"""Document fingerprinting with SpotSigs (Theobald et al., 2008).

Stop words are frequent in prose but rare in menus, tables and advertisements. A *signature* is one of these anchor
words plus a chain of the content words that follow it, and a document's fingerprint is its set of signatures. Similar
sets must have similar lengths, so sets are partitioned by length and compared by Jaccard similarity with pruning.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from newsloom.functions.common import bind_once, hash_bucket
from newsloom.llm.columns import content_hash, sanitize_text
from newsloom.llm.components import with_component_minimum, with_component_root
from newsloom.llm.kernels.spots import SIGNATURE_TYPE, SpotSignatureExtractor
from newsloom.llm.skew import NUM_SALTS, salted_join, collect_salts, with_group_minimum
from newsloom.runtime import materialize_as_parquet

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
ANCHORS = tuple("""
    the a an is are was were be has have of to in and that it for with as on by at this from
    der die das den dem ein eine ist sind und zu von mit auf für im nicht sich als
    le la les un une des du est sont et de dans pour que qui sur par au avec pas
    el los las una es son y en del al por con para se su lo
    """.split())
# Tolerance for length comparisons, so that rounding never prunes a pair exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotSigsSettings:
    """Signature settings. A chain takes every ``spot_distance``-th content word after an anchor, ``chain_length`` in all."""

    anchors: tuple[str, ...] = ANCHORS
    chain_length: int = 3
    spot_distance: int = 1

    def __post_init__(self):
        if min(self.chain_length, self.spot_distance) < 1:
            raise ValueError("The chain length and the spot distance must be positive.")


def spot_signatures(
    text: Column | str, settings: SpotSigsSettings = SpotSigsSettings()
) -> Column:
    """Return a struct of ``signatures`` (a sorted set of 64-bit hashes) and ``fingerprint`` (their Base64 encoding).

    Case and punctuation are ignored. The set is never empty: if a text has no anchors or only anchors, every word
    starts a chain, and if it has no words, its hash is the only signature. Null is treated as an empty string.
    """
    extractor = SpotSignatureExtractor(
        settings.anchors, settings.chain_length, settings.spot_distance
    )

    @arrow_udf(SIGNATURE_TYPE)
    def signatures(texts: pa.Array) -> pa.Array:
        return extractor.signatures(texts)

    return signatures(sanitize_text(text))


def _compute_signature_sets(docs: DataFrame, settings: SpotSigsSettings) -> DataFrame:
    """Return ``doc_id`` and ``signatures`` for each row, skipping the fingerprints to save memory."""
    extractor = SpotSignatureExtractor(
        settings.anchors, settings.chain_length, settings.spot_distance
    )
    texts = docs.select("doc_id", sanitize_text("text")).toDF("doc_id", "text")
    return texts.mapInArrow(
        extractor.signed_slices,
        f"{texts.drop('text').schema.toDDL()}, signatures array<long>",
    )


def length_partition(length: Column, threshold: float) -> Column:
    """Return the partition for a set length. Sets with similarity >= ``threshold`` are at most one partition apart."""
    return (
        floor(log(length) / (_TOLERANCE - math.log(threshold)))
        if threshold > 0
        else lit(0)
    )


def _passes_length_filter(first: Column, second: Column, threshold: float) -> Column:
    is_adjacent = (
        F.abs(length_partition(first, threshold) - length_partition(second, threshold))
        <= 1
    )
    return is_adjacent & (
        least(first, second) >= (threshold - _TOLERANCE) * greatest(first, second)
    )


def thresholded_jaccard(
    first: Column, second: Column, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    The intersection is skipped for pairs that fail the length filter.
    """
    lengths = size(first), size(second)

    def jaccard(overlap: Column) -> Column:
        similarity = overlap / (lengths[0] + lengths[1] - overlap)
        return when(similarity >= threshold, similarity)

    score = when(
        _passes_length_filter(*lengths, threshold),
        bind_once(size(array_intersect(first, second)), jaccard),
    )
    return coalesce(score, lit(0.0))


def _cells(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index per length partition, indexing each set by its rarest signatures (prefix filtering).

    Sets that meet the threshold share at least one of these. Each set is also indexed in the next length partition.
    """
    postings = signature_sets.select(
        "node",
        size("signatures").alias("length"),
        explode("signatures").alias("signature"),
    )
    postings = postings.withColumn("salt", hash_bucket(NUM_SALTS, "node"))
    shared_signatures = (
        postings.groupBy("signature")
        .agg(count("*").alias("frequency"), collect_salts())
        .filter("frequency > 1")
    )
    rarest_first = sort_array(collect_list(struct("frequency", "signature")))[
        "signature"
    ].alias("shared")
    sorted_sets = (
        salted_join(postings, shared_signatures, "signature")
        .groupBy("node", "length")
        .agg(rarest_first)
    )
    prefix_length = (
        size("shared") - ceil((threshold - _TOLERANCE) * col("length")).cast("int") + 1
    )
    partition = length_partition(col("length"), threshold)
    return (
        sorted_sets.withColumn(
            "signature", explode(F.slice("shared", 1, greatest(prefix_length, lit(0))))
        )
        .withColumn("partition", explode(array(partition, partition + 1)))
        .select(xxhash64("partition", "signature").alias("cell"), "node", "length")
    )


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    signatures = signature_sets.select("node", "signatures")
    joined_df = (
        pairs.distinct()
        .join(signatures, "node")
        .join(signatures.toDF("other", "other_signatures"), "other")
    )
    is_similar = (
        thresholded_jaccard(col("signatures"), col("other_signatures"), threshold) > 0
    )
    return materialize_as_parquet(joined_df.filter(is_similar).select("node", "other"))


def _find_similarity_edges(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Return edges that produce the same connected components as the full graph of similar pairs.

    Each set is first compared with the minimum node of each of its posting lists, which connects large near-duplicate
    clusters in linear time. Only sets outside a list's largest component then need to be compared with the others.
    """
    cells = materialize_as_parquet(_cells(signature_sets, threshold))
    initial_pairs = (
        with_group_minimum(cells, "cell", "node", "other")
        .filter("node != other")
        .select("node", "other")
    )
    initial_edges = _verify_pairs(initial_pairs, signature_sets, threshold)

    members = with_component_root(cells, initial_edges).withColumn(
        "party", struct("cell", "root")
    )
    members = members.withColumn("salt", hash_bucket(NUM_SALTS, "node"))
    cell_components = members.groupBy("party").agg(
        (-count("*")).alias("smallness"), collect_salts()
    )
    members = salted_join(members, cell_components, "party").withColumn(
        "standing", struct("smallness", "root")
    )
    members = materialize_as_parquet(
        members.select("cell", "node", "length", "standing")
    )
    outside_largest = with_group_minimum(
        members, "cell", "standing", "largest", "node"
    ).filter("standing > largest")
    remaining_pairs = (
        outside_largest.join(
            members.toDF("cell", "other", "other_length", "other_standing"), "cell"
        )
        .filter("standing > other_standing")
        .filter(_passes_length_filter(col("length"), col("other_length"), threshold))
    )
    return initial_edges.unionByName(
        _verify_pairs(
            remaining_pairs.select("node", "other"), signature_sets, threshold
        )
    )


def group_similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    settings: SpotSigsSettings = SpotSigsSettings(),
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_signatures`` and ``component_id`` for each row.

    Documents are linked if their fingerprints have a Jaccard similarity of at least ``threshold``, with no false
    negatives. ``component_id`` is the minimum id in the connected component, or null if all its ids are null.
    Duplicate rows are preserved, and only ``doc_id`` and ``text`` are read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    salt = (monotonically_increasing_id() % NUM_SALTS).cast("int")
    doc_signatures = _compute_signature_sets(docs, settings)
    doc_signatures = materialize_as_parquet(
        doc_signatures.withColumns(
            {"content": content_hash("signatures"), "salt": salt}
        )
    )
    signature_sets = doc_signatures.groupBy("content").agg(
        F.first("signatures").alias("signatures"),
        F.min("doc_id").alias("first"),
        collect_salts(),
    )
    signature_sets = materialize_as_parquet(
        signature_sets.withColumn("node", monotonically_increasing_id())
    )
    set_sizes = signature_sets.withColumn("n_signatures", size("signatures")).drop(
        "signatures"
    )
    components = with_component_minimum(
        set_sizes,
        _find_similarity_edges(signature_sets, threshold),
        "first",
        "component_id",
    )
    return salted_join(doc_signatures.drop("signatures"), components, "content").select(
        "doc_id", "n_signatures", "component_id"
    )
