"""The article-entity graph and the vectors derived from it."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from newsloom.functions.common import ratio_or_zero, round_score
from newsloom.functions.entities import (
    entity_overlap,
    extract_article_entities,
    knowledge_score,
)
from newsloom.functions.vectors import dot, length
from newsloom.operators.blocks import Features, fits_in_one_block
from newsloom.operators.kernels.rows import mean_vectors
from newsloom.operators.kernels.slices import merge_entity_vectors, partial_sums
from newsloom.operators.scoring import prepare_features, score_candidates
from newsloom.operators.slices import plan_slicing
from newsloom.runtime import broadcast_if_small, materialize


def extract_entity_sets(articles: DataFrame, *carried: str) -> DataFrame:
    """The sorted ``entities`` of every article, next to the ``carried`` columns."""
    return articles.select(
        "news_id", *carried, extract_article_entities().alias("entities")
    )


def _explode_entities(sets: DataFrame) -> DataFrame:
    return sets.withColumn("entity_id", explode_outer("entities")).drop("entities")


def build_graph_edges(sets: DataFrame, embeddings: DataFrame) -> DataFrame:
    """One row per article and entity, with ``has_vector``; an article without entities has a null one."""
    embedded = embeddings.select("entity_id", lit(True).alias("has_vector"))
    edges = _explode_entities(sets).join(embedded, "entity_id", "left")
    return edges.select(
        "news_id", "entity_id", isnotnull("has_vector").alias("has_vector")
    )


def mean_vector(vectors: Column, dim: int) -> Column:
    """The mean of an array of vectors. SQL would interpret it element by element, at many times the cost."""

    @arrow_udf("array<double>")
    def mean(groups: pa.Array) -> pa.Array:
        return mean_vectors(groups, dim)

    return mean(vectors)


def build_entity_vectors(sets: DataFrame, embeddings: DataFrame, dim: int) -> DataFrame:
    """Add ``vector``, the mean embedding of the ``known_count`` entities that have one, else zero.

    Embeddings are added in the order of their ids, so equal sets give vectors equal to the last bit.
    """
    embedded = Features.measured(
        embeddings.select(col("entity_id").alias("news_id"), "vector")
    )
    keys = sets.drop("entities").columns
    if not fits_in_one_block([embedded]):
        in_order = sort_array(array_compact(coalesce("entities", array())))
        sets = materialize(sets.withColumn("entities", in_order))
        # An article names entities as a request names articles.
        if slicing := plan_slicing(sets, keys, ["entities"], [embedded], ["vector"]):
            fields = "entities array<string>, known_count int, vector array<double>"
            return slicing.apply_and_merge(partial_sums, merge_entity_vectors, fields)

    mention = when(isnotnull("entity_id"), struct("entity_id", "vector"))
    gathered = (
        _explode_entities(sets)
        .join(broadcast_if_small(embeddings, embedded.size), "entity_id", "left")
        .groupBy(*keys)
        .agg(sort_array(collect_list(mention)).alias("mentions"))
    )
    known = array_compact("mentions.vector")
    return gathered.withColumns(
        {
            "entities": col("mentions.entity_id"),
            "known_count": size(known),
            "vector": mean_vector(known, dim),
        }
    ).drop("mentions")


def compute_entity_norms(sets: DataFrame, embeddings: DataFrame) -> DataFrame:
    """The ``importance`` of every embedded entity of every article: the length of its embedding."""
    magnitudes = embeddings.select("entity_id", length("vector").alias("importance"))
    return (
        _explode_entities(sets)
        .join(magnitudes, "entity_id")
        .select("news_id", "entity_id", "importance")
    )


def count_consecutive_reads(histories: DataFrame) -> DataFrame:
    """The ordered pairs of articles read one after the other, and how often they were."""
    steps = greatest(size("history") - 1, lit(0))
    neighbours = arrays_zip(
        F.slice("history", 1, steps).alias("news_id_a"),
        F.slice("history", 2, steps).alias("news_id_b"),
    )
    pairs = histories.select(inline(neighbours))
    return pairs.groupBy("news_id_a", "news_id_b").agg(count("*").alias("times_read"))


def _join_pair_features(
    pairs: DataFrame, features: DataFrame, left: str, right: str
) -> DataFrame:
    """Add the features of both articles of a pair as the structs ``a`` and ``b``."""
    packed = broadcast_if_small(features).select(
        "news_id", struct(*features.drop("news_id").columns)
    )
    return pairs.join(packed.toDF(left, "a"), left, "left").join(
        packed.toDF(right, "b"), right, "left"
    )


def score_pairs(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Add the knowledge-aware ``score`` of ``news_id_a`` and ``news_id_b``; 0 if either is unknown."""
    needed = prepare_features(["knowledge"], features)
    if not fits_in_one_block(needed):
        # Joins would shuffle a vector with every pair. A pair is also a request with one read and one candidate.
        requests = pairs.withColumns(
            {"history": array("news_id_a"), "candidates": array("news_id_b")}
        )
        scores = score_candidates(requests, needed, ["knowledge"], keys=pairs.columns)
        return scores.select(
            *pairs.columns, coalesce("knowledge", lit(0.0)).alias("score")
        )

    both = _join_pair_features(
        pairs, features.withColumn("length", length("vector")), "news_id_a", "news_id_b"
    )
    cosine = ratio_or_zero(
        dot("a.vector", "b.vector"), col("a.length") * col("b.length")
    )
    score = knowledge_score(cosine, entity_overlap("a.entities", "b.entities"))
    return both.select(*pairs.columns, round_score(score).alias("score"))


def with_shared_entity_count(neighbours: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``shared``, the number of entities that ``news_id`` and ``similar_id`` both name."""
    both = _join_pair_features(
        neighbours, sets.select("news_id", "entities"), "news_id", "similar_id"
    )
    return both.select(
        *neighbours.columns,
        size(array_intersect("a.entities", "b.entities")).alias("shared"),
    )
