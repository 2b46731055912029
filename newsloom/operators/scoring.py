"""Scoring every request's candidates against its history with the content models."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, transform

from newsloom.functions.common import round_score
from newsloom.functions.entities import knowledge_score
from newsloom.operators.blocks import Features, apply_to_blocks
from newsloom.operators.kernels.requests import (
    entity_cosine,
    entity_overlap,
    measure_candidates,
    text_cosine,
)
from newsloom.operators.kernels.slices import merge_measures, partial_measures
from newsloom.operators.slices import plan_slicing
from newsloom.runtime import run_in_parallel

# What each score is made of: the feature columns it reads and the measures taken on them.
_COMPONENT_SPECS = {
    "tfidf": (["terms", "weights"], [text_cosine]),
    "entity": (["vector"], [entity_cosine]),
    "knowledge": (["vector", "entities"], [entity_cosine, entity_overlap]),
}
# The kind of feature that each measure is taken on.
_FEATURE_KINDS = {
    text_cosine: "terms",
    entity_cosine: "vector",
    entity_overlap: "entities",
}


def prepare_features(components: Sequence[str], *tables: DataFrame) -> list[Features]:
    """What these scores need of materialised tables of articles, measured once for any number of requests."""
    columns = {
        "news_id",
        *(column for name in components for column in _COMPONENT_SPECS[name][0]),
    }
    needed = [
        table.select(*(name for name in table.columns if name in columns))
        for table in tables
    ]
    return run_in_parallel(
        tables[0].sparkSession, *(partial(Features.measured, table) for table in needed)
    )


def score_component(
    component: str,
    requests: DataFrame,
    features: DataFrame,
    keys: Sequence[str] = ("user_id",),
    gathered: bool = False,
) -> DataFrame:
    """:func:`score_candidates` for a single score and its one table of features."""
    return score_candidates(
        requests, prepare_features([component], features), [component], keys, gathered
    )


def _compute_similarities(
    requests: DataFrame,
    features: Sequence[Features],
    by_kind: Mapping[str, Callable],
    keys: list[str],
    gathered: bool,
) -> DataFrame:
    """Every candidate with one measure for each kind of feature."""
    measures = list(by_kind.values())
    names = {kind: measure.__name__ for kind, measure in by_kind.items()}

    def measure_block(block_requests: pa.Table, block_articles: pa.Table) -> pa.Table:
        return measure_candidates(
            block_requests, block_articles, keys, measures, gathered
        )

    lists = ["history", "candidates"]
    fields = ", ".join(
        ["pos int", "news_id string", *(f"{name} double" for name in names.values())]
    )
    fields = f"scored array<struct<{fields}>>" if gathered else fields
    if slicing := plan_slicing(requests, keys, lists, features, list(names)):
        merge = partial(merge_measures, keys=keys, names=names, gathered=gathered)
        return slicing.apply_and_merge(partial_measures, merge, fields)
    return apply_to_blocks(requests, keys, lists, features, measure_block, fields)


def score_candidates(
    requests: DataFrame,
    features: Sequence[Features],
    components: Sequence[str],
    keys: Sequence[str] = ("user_id",),
    gathered: bool = False,
) -> DataFrame:
    """One row per request (``keys``) and candidate, with its place ``pos``, its ``news_id`` and its scores.

    ``components`` chooses among "tfidf", "entity" and "knowledge", and ``features`` come from
    :func:`features_for`. Scores are null for an unknown candidate and for a request without
    a known article in its history. Profiles exist only inside the task that scores with them.

    If ``gathered``, every request has one row instead, with these columns as the structs of the list ``scored``.
    Such lists are rescaled and ranked where they lie, without a shuffle.
    """
    measures = {
        _FEATURE_KINDS[measure]: measure
        for name in components
        for measure in _COMPONENT_SPECS[name][1]
    }
    measured = _compute_similarities(requests, features, measures, list(keys), gathered)

    def candidate(field: Callable[[str], Column]) -> list[Column]:
        scores = {
            "tfidf": field("text_cosine"),
            "entity": field("entity_cosine"),
            "knowledge": knowledge_score(
                field("entity_cosine"), field("entity_overlap")
            ),
        }
        identity = (field(name).alias(name) for name in ("pos", "news_id"))
        return [
            *identity,
            *(round_score(scores[name]).alias(name) for name in components),
        ]

    if gathered:
        return measured.withColumn(
            "scored", transform("scored", lambda one: struct(*candidate(one.getField)))
        )
    return measured.select(*keys, *candidate(col))


def score_text_variants(
    requests: DataFrame, vectors: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """The gathered "tfidf" scores under several text models of one catalogue, with a row per request and ``variant``.

    ``vectors`` has each variant's text vectors by its name. The requests are dealt out once for all of them.
    """
    tables, measures = [], {}
    for i, table in enumerate(vectors.values()):
        tables.append(
            table.selectExpr(
                "news_id", f"terms AS terms_{i}", f"weights AS weights_{i}"
            )
        )
        measures[f"terms_{i}"] = measure = partial(text_cosine, terms=f"terms_{i}")
        measure.__name__ = f"text_cosine_{i}"

    def variant(i: int, name: str) -> Column:
        def candidate(one: Column) -> Column:
            identity = (one[field].alias(field) for field in ("pos", "news_id"))
            return struct(
                *identity, round_score(one[f"text_cosine_{i}"]).alias("tfidf")
            )

        return struct(
            lit(name).alias("variant"), transform("measured", candidate).alias("scored")
        )

    features = run_in_parallel(
        requests.sparkSession, *(partial(Features.measured, table) for table in tables)
    )
    measured = _compute_similarities(
        requests, features, measures, list(keys), gathered=True
    ).withColumnRenamed("scored", "measured")
    return measured.select(
        *keys, inline(array(*(variant(i, name) for i, name in enumerate(vectors))))
    )
