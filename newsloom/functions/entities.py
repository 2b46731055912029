"""Entity annotation parsing and entity set similarity."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from newsloom.functions.common import bind_once

# Weights of embedding similarity and entity overlap in the knowledge-aware score.
COSINE_WEIGHT = 0.7
OVERLAP_WEIGHT = 0.3

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_entity_ids(annotations: Column | str) -> Column:
    """Extract string ``WikidataId`` values from a JSON array of objects. Any other input yields an empty array."""
    # from_json accepts a bare object as an array and ignores trailing text. Wrapping the field as
    # the first element of a two-element outer array prevents both.
    wrapped = concat(lit("["), annotations, lit(",[]]"))
    parsed = from_json(
        wrapped, "array<array<struct<WikidataId: variant>>>", _STRICT_JSON_OPTIONS
    )

    def extract_string_ids(outer: Column) -> Column:
        mentions = get(outer, 0)
        ids = F.filter(
            mentions["WikidataId"], lambda value: schema_of_variant(value) == "STRING"
        )
        is_valid = (size(outer) == 2) & forall(
            mentions, lambda mention: mention.isNotNull()
        )
        return when(
            is_valid, transform(ids, lambda value: value.cast("string"))
        ).otherwise(array())

    return bind_once(parsed, extract_string_ids)


def extract_article_entities() -> Column:
    """Return the sorted, distinct entity ids from an article's title and abstract."""
    return sort_array(
        array_union(
            extract_entity_ids("title_entities"),
            extract_entity_ids("abstract_entities"),
        )
    )


def entity_overlap(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two entity sets, or null if either is empty."""
    jaccard = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return when((size(left) > 0) & (size(right) > 0), jaccard)


def knowledge_score(cosine: Column, overlap: Column) -> Column:
    """Blend embedding similarity with entity overlap, falling back to similarity alone if the overlap is null."""
    return when(overlap.isNull(), cosine).otherwise(
        COSINE_WEIGHT * cosine + OVERLAP_WEIGHT * overlap
    )
