"""Near-duplicate detection for embeddings, using random hyperplane LSH (Charikar, 2002) and exact cosine similarity.

Identical vectors are deduplicated before the search. Each hash table buckets vectors by the signs of their random
projections, and similarity is computed only within buckets. Initially, only a short sketch of additional sign bits
is shuffled to each of a vector's buckets; the full vector is fetched only if its sketch is close to another.
Oversized buckets are split into tiles, and each tile emits counts and a spanning forest instead of all its pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    when,
)

from newsloom.functions.common import is_finite
from newsloom.llm.columns import content_hash
from newsloom.llm.components import with_component_minimum
from newsloom.llm.kernels.hyperplanes import (
    EDGE_SCHEMA,
    filter_by_sketch,
    compute_lsh_keys,
    find_tile_edges,
    rebatch_by_tile,
)
from newsloom.llm.skew import (
    NUM_SALTS,
    assign_tiles,
    salted_join,
    collect_salts,
    transform_skewed_keys,
)
from newsloom.runtime import broadcast_if_small, materialize_as_parquet

# Bit widths of the hash key and table index in a bucket id. The higher bits hold the vector dimension.
_KEY_BITS, _TABLE_BITS = 30, 14
_SKETCH_KEYS = 5
# Fraction of the false-negative budget allocated to the sketch filter; the rest goes to the hash tables.
_SKETCH_MISS_RATE = 0.01


@dataclass(frozen=True)
class HyperplaneLSHSettings:
    """LSH settings for matching vectors with cosine similarity of at least ``threshold``.

    ``miss_probability`` bounds the false-negative rate for a pair exactly at the threshold, regardless of input size;
    more similar pairs are missed far less often. ``bucket_rows`` is the target mean bucket size: larger buckets need
    more computation but fewer tables to shuffle. Buckets larger than ``tile_rows`` are split.
    """

    threshold: float = 0.95
    miss_probability: float = 1e-4
    bucket_rows: int = 64
    tile_rows: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )

    def shape(self, vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and hyperplanes per table for the given number of distinct vectors."""
        num_bits = min(max((vectors // self.bucket_rows).bit_length(), 6), _KEY_BITS)
        p_collision = (1 - math.acos(self.threshold) / math.pi) ** num_bits
        num_tables = math.ceil(
            math.log(self.miss_probability * (1 - _SKETCH_MISS_RATE))
            / math.log1p(-p_collision)
        )
        if num_tables > 2**_TABLE_BITS:
            raise ValueError(
                f"These settings need {num_tables:,} tables; raise bucket_rows or the threshold."
            )
        return num_tables, num_bits

    def max_sketch_differences(self) -> int:
        """Return the Hamming distance cutoff for sketches that keeps false negatives within budget."""
        num_bits = _SKETCH_KEYS * _KEY_BITS
        p_mismatch = math.acos(self.threshold) / math.pi
        p_tail = 0.0
        for distance in range(num_bits, 0, -1):
            p_tail += (
                math.comb(num_bits, distance)
                * p_mismatch**distance
                * (1 - p_mismatch) ** (num_bits - distance)
            )
            if p_tail > self.miss_probability * _SKETCH_MISS_RATE:
                return distance
        return 0


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, is_finite) & exists(vector, lambda component: component != 0)


def _lsh_columns(
    vector: Column, count: int, settings: HyperplaneLSHSettings
) -> list[Column]:
    """Build the per-table ``keys``, ``sketch`` and ``length`` columns for a dataset of ``count`` vectors.

    ``length`` is null for a null vector.
    """

    def hash_vector(num_tables: int, num_bits: int, seed: tuple[int, int]) -> Column:
        @arrow_udf("array<int>")
        def lsh_keys_udf(vectors: pa.Array) -> pa.Array:
            return compute_lsh_keys(vectors.fill_null([1]), num_tables, num_bits, seed)

        return lsh_keys_udf(vector)

    keys = hash_vector(*settings.shape(count), seed=(settings.seed, 0)).alias("keys")
    sketch = hash_vector(_SKETCH_KEYS, _KEY_BITS, seed=(settings.seed, 1)).alias(
        "sketch"
    )
    return [keys, sketch, array_size(vector).cast("long").alias("length")]


def _join_vectors(
    wanted: DataFrame, vectors: DataFrame, census: DataFrame
) -> DataFrame:
    """Join one ``vector`` per ``content`` hash onto ``wanted``, taken from an arbitrary matching row."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.dropDuplicates(["content"])

    partially_deduped = transform_skewed_keys(
        vectors.select("content", "vector"), ["content"], deduplicate, census
    )
    return materialize_as_parquet(
        deduplicate(partially_deduped.join(broadcast_if_small(wanted), "content"))
    )


def _find_similarity_edges(
    nodes: DataFrame,
    join_vectors: Callable[[DataFrame], DataFrame],
    settings: HyperplaneLSHSettings,
) -> DataFrame:
    threshold = settings.threshold
    max_distance = settings.max_sketch_differences()

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            filter_by_sketch(batch, max_distance) for batch in rebatch_by_tile(batches)
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (find_tile_edges(batch, threshold) for batch in rebatch_by_tile(batches))

    def partition_into_tiles(df: DataFrame, *columns: str) -> DataFrame:
        bucket_id = (
            col("length") * 2**_TABLE_BITS + col("table")
        ) * 2**_KEY_BITS + col("keys")[col("table")]
        return assign_tiles(
            df.select(bucket_id.alias("cell"), "table", "node", *columns),
            settings.tile_rows,
        )

    exploded = nodes.withColumn("table", explode(sequence(lit(0), size("keys") - 1)))
    sketch_matches = partition_into_tiles(exploded, "sketch").mapInArrow(
        filter_candidates, "node long, table int"
    )
    tables = materialize_as_parquet(
        sketch_matches.groupBy("node").agg(collect_set("table").alias("tables"))
    )
    candidates = nodes.select("node", "content", "keys", "copies", "length").join(
        broadcast_if_small(tables), "node"
    )
    candidates = join_vectors(materialize_as_parquet(candidates))
    tiles = partition_into_tiles(
        candidates.withColumn("table", explode("tables")), "keys", "copies", "vector"
    )
    return materialize_as_parquet(tiles.mapInArrow(verify_candidates, EDGE_SCHEMA))


def group_near_duplicate_vectors(
    embeddings: DataFrame, settings: HyperplaneLSHSettings = HyperplaneLSHSettings()
) -> DataFrame:
    """Group near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    ``n_links`` counts the other rows that match directly, ``component_id`` is the lowest id in the connected
    component, and ``kept`` is true for the row with that id. Pairs below the threshold never match.

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing. Vectors of different
    dimensions never match. Duplicate rows are preserved and match each other. ``kept`` is always false for a null id.
    Only the ``vec_id`` and ``embedding`` columns are read.
    """
    vector = when(_is_finite_nonzero(col("embedding")), col("embedding"))
    salt = (monotonically_increasing_id() % NUM_SALTS).cast("int")
    vectors = embeddings.select("vec_id", vector.alias("vector")).withColumn(
        "content", content_hash("vector")
    )
    lsh_cols = _lsh_columns(col("vector"), embeddings.count(), settings)
    hashed = materialize_as_parquet(
        vectors.select("vec_id", "content", salt.alias("salt"), *lsh_cols)
    )
    groups = hashed.filter("length IS NOT NULL").groupBy("content")
    lsh_aggs = (first(name).alias(name) for name in ("keys", "sketch", "length"))
    nodes = groups.agg(
        *lsh_aggs,
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first"),
        collect_salts(),
    )
    nodes = materialize_as_parquet(
        nodes.withColumn("node", monotonically_increasing_id())
    )

    edges = _find_similarity_edges(
        nodes, partial(_join_vectors, vectors=vectors, census=hashed), settings
    )
    components = with_component_minimum(
        nodes.drop("keys", "sketch", "length"), edges, "first", "least"
    )
    components = components.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    component_id = coalesce("least", "vec_id")
    is_kept = coalesce(col("vec_id") == component_id, lit(False))
    labelled = salted_join(
        hashed.select("vec_id", "content", "salt"), components, "content", "left"
    )
    return labelled.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )
