"""Rank candidates by a single model's scores or by a weighted blend of several models.

Scores are either flat, with one row per candidate, or *nested*, with one row per request and a ``scored`` array.
Nested scores may include the request's ``clicks``. In that case the column is passed through, and requests without
a ranked list are kept with a null list.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from newsloom.functions.common import bind_once, typed_literal, is_finite, round_score
from newsloom.operators.ordering import TOP_K, rank_by_score
from newsloom.runtime import broadcast_if_small, materialize


class Weights(NamedTuple):
    """The weight of each component in a blend."""

    tfidf: float = 0.25
    entity: float = 0.25
    als: float = 0.3
    knowledge: float = 0.2

    def can_normalize(self) -> bool:
        """Whether the weights have a positive finite sum."""
        return 0 < sum(self) < math.inf

    def normalized(self) -> "Weights":
        """Return the weights scaled to sum to 1."""
        if not self.can_normalize():
            raise ValueError(f"{self} has no positive finite sum.")
        return Weights(*(weight / sum(self) for weight in self))


DEFAULT_WEIGHTS = Weights()
COMPONENTS = Weights._fields


def has_nested_candidates(scores: DataFrame) -> bool:
    """Return whether each row holds all of a request's candidates in a ``scored`` array."""
    return "scored" in scores.columns


def get_component_names(df: DataFrame) -> list[str]:
    """Return the names of the score components present in the schema."""
    columns = (
        df.schema["scored"].dataType.elementType.names
        if has_nested_candidates(df)
        else df.columns
    )
    return [name for name in COMPONENTS if name in columns]


def _fields(candidate: Column, *names: str) -> list[Column]:
    return [candidate[name].alias(name) for name in names]


def min_max_scale(score: Column, low: Column, high: Column) -> Column:
    """Scale a score from [``low``, ``high``] to [0, 1]. Equal bounds yield 1, and null scores stay null."""
    # Halve the values to avoid overflow when the scores span nearly the full double range.
    scale = when(is_finite(high - low), 1.0).otherwise(0.5)
    normalized = try_divide(score * scale - low * scale, high * scale - low * scale)
    return when(score.isNotNull(), coalesce(normalized, lit(1.0)))


def _with_collaborative(
    content: DataFrame, collaborative: DataFrame, keys: Sequence[str], few: bool
) -> DataFrame:
    """Add ``als`` to nested scores. If ``few`` is set, try to broadcast the ALS scores to avoid shuffling ``content``."""
    names = get_component_names(content)
    predictions = collaborative.groupBy(*keys).agg(
        collect_list(struct("news_id", "als")).alias("found")
    )
    predictions = predictions.selectExpr(
        *keys, "found.news_id AS als_ids", "found.als AS als_scores"
    )
    if few:
        predictions = broadcast_if_small(materialize(predictions))

    def add_als_score(candidate: Column) -> Column:
        als_score = get(
            "als_scores",
            array_position("als_ids", candidate["news_id"]).cast("int") - 1,
        )
        return struct(
            *_fields(candidate, "pos", "news_id", *names), als_score.alias("als")
        )

    joined_df = content.join(predictions, list(keys), "left")
    return joined_df.withColumn("scored", transform("scored", add_als_score)).select(
        *content.columns
    )


def _rescale_nested(scores: DataFrame) -> DataFrame:
    names = get_component_names(scores)

    def deduplicate(sorted_by_id: Column) -> Column:
        return F.filter(
            sorted_by_id,
            lambda x, i: ~x["news_id"].eqNullSafe(get(sorted_by_id, i - 1)["news_id"]),
        )

    def rescale(candidate: Column) -> Column:
        scaled_cols = (
            min_max_scale(
                candidate[name], col(f"{name}_low"), col(f"{name}_high")
            ).alias(name)
            for name in names
        )
        return struct(*_fields(candidate, "pos", "news_id"), *scaled_cols)

    sorted_by_id = sort_array(
        transform("scored", lambda x: struct(*_fields(x, "news_id", "pos", *names)))
    )
    bound_funcs = {"low": array_min, "high": array_max}
    bounds = {
        f"{name}_{suffix}": func(col("scored")[name])
        for name in names
        for suffix, func in bound_funcs.items()
    }
    deduplicated_df = scores.withColumn("scored", bind_once(sorted_by_id, deduplicate))
    return (
        deduplicated_df.withColumns(bounds)
        .withColumn("scored", transform("scored", rescale))
        .drop(*bounds)
    )


def rescale_components(
    content: DataFrame,
    collaborative: DataFrame | None = None,
    keys: Sequence[str] = ("user_id",),
    few: bool = True,
) -> DataFrame:
    """Deduplicate candidates and min-max scale each component within each request.

    ``collaborative`` supplies ``als`` scores; scores for non-candidate articles are dropped. Other columns are passed
    through. ``few`` hints that the ALS scores may be small enough to broadcast; it only affects performance.
    """
    if has_nested_candidates(content):
        if collaborative is not None:
            content = _with_collaborative(content, collaborative, keys, few)
        return _rescale_nested(content)
    scores = (
        content
        if collaborative is None
        else content.unionByName(collaborative, allowMissingColumns=True)
    )
    names = get_component_names(scores)
    passthrough_cols = scores.drop(*keys, "news_id", "pos", *names).columns
    # Repartition by request once, so the aggregation and the following windows share a single shuffle.
    candidates = (
        scores.repartition(*keys)
        .groupBy(*keys, "news_id")
        .agg(
            F.min("pos").alias("pos"),
            *(F.max(name).alias(name) for name in names + passthrough_cols),
        )
        .filter(isnotnull("pos"))
    )
    request_window = Window.partitionBy(*keys)
    bounds_df = candidates.select(
        "*",
        *(F.min(name).over(request_window).alias(f"{name}_low") for name in names),
        *(F.max(name).over(request_window).alias(f"{name}_high") for name in names),
    )
    scaled_cols = (
        min_max_scale(col(name), col(f"{name}_low"), col(f"{name}_high")).alias(name)
        for name in names
    )
    return bounds_df.select(*keys, "news_id", "pos", *scaled_cols, *passthrough_cols)


def filter_scored_candidates(components: DataFrame) -> DataFrame:
    """Keep candidates that have a score for at least one component."""
    names = get_component_names(components)
    if has_nested_candidates(components):
        scored = F.filter(
            "scored", lambda x: coalesce(*(x[name] for name in names)).isNotNull()
        )
        return components.withColumn("scored", scored)
    return components.dropna(how="all", subset=names)


def _blend_score(
    names: Sequence[str],
    candidate: DataFrame | Column,
    weights: Mapping[str, float] | Column,
) -> Column:
    return round_score(
        sum(coalesce(candidate[name], lit(0.0)) * weights[name] for name in names)
    )


def _top_k_candidates(
    score_func: Callable[[Column], Column], k: int, *extra_fields: str
) -> Column:
    """Return the top ``k`` candidates in ``scored``, sorted by ``cost`` (the negated score)."""

    def to_sort_struct(candidate: Column) -> Column:
        return struct(
            (-score_func(candidate)).alias("cost"),
            *_fields(candidate, "pos", "news_id", *extra_fields),
        )

    return F.slice(sort_array(transform("scored", to_sort_struct)), 1, k)


def _explode_ranked(
    scores: DataFrame, keys: Sequence[str], top_candidates: Column
) -> DataFrame:
    exploded_df = scores.select(*keys, posexplode(top_candidates).alias("place", "one"))
    rank = (col("place") + 1).alias("rank")
    score = (-col("one.cost")).alias("score")
    return exploded_df.select(*keys, rank, score, "one.*")


def rank_blend(
    components: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    keys: Sequence[str] = ("user_id",),
    k: int = TOP_K,
) -> DataFrame:
    """Return each request's top ``k`` candidates by weighted sum of components. Missing components count as 0."""
    names = get_component_names(components)
    scored_df = filter_scored_candidates(components)
    score_func = partial(_blend_score, names, weights=weights._asdict())
    if has_nested_candidates(scored_df):
        ranked_df = _explode_ranked(
            scored_df, keys, _top_k_candidates(score_func, k, *names)
        )
    else:
        ranked_df = rank_by_score(
            scored_df.withColumn("score", score_func(components)), keys, k
        )
    return ranked_df.select(*keys, "rank", "news_id", "score", *names)


def _collect_candidates(scores: DataFrame) -> DataFrame:
    """Collect each user's scored candidates into an array. Sorting it is far cheaper than a window per model."""
    if has_nested_candidates(scores):
        # Avoid a row filter: predicate pushdown would compute the arrays a second time.
        non_empty = F.filter(array("scored"), lambda candidates: size(candidates) > 0)
        explode = explode_outer if "clicks" in scores.columns else F.explode
        return filter_scored_candidates(scores).withColumn("scored", explode(non_empty))
    candidate = struct("pos", "news_id", *get_component_names(scores))
    return (
        filter_scored_candidates(scores)
        .groupBy("user_id")
        .agg(collect_list(candidate).alias("scored"))
    )


def _top_k_entries(score_func: Callable[[Column], Column], k: int) -> Column:
    return transform(
        _top_k_candidates(score_func, k),
        lambda x: struct(*_fields(x, "news_id"), (-x["cost"]).alias("score")),
    )


def build_blend_lists(
    components: DataFrame, weights_by_model: Mapping[str, Weights], k: int = TOP_K
) -> DataFrame:
    """Build each user's ranked ``entries`` for several blends in one pass. ``model`` identifies the blend."""
    weight_fields = ", ".join(f"{name}: double" for name in COMPONENTS)
    weight_rows = [
        {"model": name, **weights._asdict()}
        for name, weights in weights_by_model.items()
    ]
    exploded_df = _collect_candidates(components).withColumn(
        "setting",
        F.explode(
            typed_literal(weight_rows, f"array<struct<model: string, {weight_fields}>>")
        ),
    )
    score_func = partial(
        _blend_score, get_component_names(components), weights=col("setting")
    )
    keys = exploded_df.drop("scored", "setting").columns
    return exploded_df.select(
        *keys, "setting.model", _top_k_entries(score_func, k).alias("entries")
    )


def build_model_lists(
    scores: DataFrame, model_columns: Mapping[str, str], k: int = TOP_K
) -> DataFrame:
    """Build each user's ranked ``entries`` for several models. ``model_columns`` maps model names to score columns.

    All models must have scored the same candidates.
    """
    ranked_lists = (
        struct(
            lit(name).alias("model"),
            _top_k_entries(itemgetter(column), k).alias("entries"),
        )
        for name, column in model_columns.items()
    )
    return (
        _collect_candidates(scores)
        .select("*", inline(array(*ranked_lists)))
        .drop("scored")
    )


def unpivot_model_scores(
    scores: DataFrame, model_columns: Mapping[str, str]
) -> DataFrame:
    """Unpivot the score columns to one row per ``model`` and candidate, dropping null scores."""
    structs = [
        struct(lit(name).alias("model"), col(column).alias("score"))
        for name, column in model_columns.items()
    ]
    return scores.select(
        *scores.drop(*COMPONENTS).columns, inline(array(*structs))
    ).filter(isnotnull("score"))


def rank_component(scores: DataFrame, component: str, k: int = TOP_K) -> DataFrame:
    """Return each user's top ``k`` candidates by a single component. Duplicate candidates are ranked separately."""
    if has_nested_candidates(scores):
        scored_df = scores.withColumn(
            "scored", F.filter("scored", lambda x: x[component].isNotNull())
        )
        ranked_df = _explode_ranked(
            scored_df, ["user_id"], _top_k_candidates(itemgetter(component), k)
        )
    else:
        ranked_df = rank_by_score(
            scores.withColumnRenamed(component, "score").filter(isnotnull("score")), k=k
        )
    return ranked_df.select("user_id", "rank", "news_id", "score")


def normalize_lists(lists_df: DataFrame) -> DataFrame:
    """Min-max scale the valid ``entries`` of external lists to [0, 1], keeping the last entry for each article."""
    keys = lists_df.drop("entries").columns
    valid_entries = F.filter(
        "entries",
        lambda entry: entry["news_id"].isNotNull() & is_finite(entry["score"]),
    )
    reversed_df = lists_df.select(*keys, reverse(valid_entries).alias("entries"))
    bounds_df = reversed_df.select(
        *keys,
        col("entries.news_id").alias("ids"),
        col("entries.score").alias("scores"),
        array_min("entries.score").alias("low"),
        array_max("entries.score").alias("high"),
    )
    score = get("scores", array_position("ids", col("news_id")).cast("int") - 1)
    return bounds_df.withColumn("news_id", F.explode(array_distinct("ids"))).select(
        *keys,
        "news_id",
        min_max_scale(score, col("low"), col("high")).alias("normalized"),
    )


def summarize_components(blended_df: DataFrame, users: DataFrame) -> DataFrame:
    """Return the count and mean of the ranked articles' non-null scores, per user and component."""
    summaries = blended_df.groupBy("user_id").agg(
        *(
            struct(count(name).alias("count"), avg(name).alias("mean")).alias(name)
            for name in COMPONENTS
        )
    )
    unpivoted_df = users.join(summaries, "user_id", "left").unpivot(
        "user_id", list(COMPONENTS), "component", "summary"
    )
    return unpivoted_df.select(
        "user_id",
        "component",
        coalesce("summary.count", lit(0)).cast("int").alias("item_count"),
        coalesce("summary.mean", lit(0.0)).alias("mean_score"),
    )
