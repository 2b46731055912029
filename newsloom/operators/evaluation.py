"""Evaluation of ranked recommendation lists against clicks."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from newsloom.functions.common import typed_literal, ratio_or_zero, round_score
from newsloom.functions.impressions import click_labels
from newsloom.functions.metrics import (
    CUTOFFS,
    ndcg_at,
    precision_at,
    ranking_metrics,
    recall_at,
    reciprocal_rank,
)
from newsloom.functions.vectors import array_sum
from newsloom.operators.blending import has_nested_candidates
from newsloom.operators.ordering import TOP_K

METRICS = (
    "ndcg_5",
    "ndcg_10",
    "mrr",
    "precision_5",
    "precision_10",
    "recall_5",
    "recall_10",
)

# History length bands as (maximum number of known articles, label).
HISTORY_BANDS = ((0, "0"), (2, "1-2"), (9, "3-9"), (49, "10-49"))
LAST_HISTORY_BAND = "50+"


def _relevances() -> Column:
    return click_labels(coalesce("news_ids", array()), col("clicks"))


def _with_metrics(ranked_lists: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    labelled = ranked_lists.withColumns(
        {"relevances": _relevances(), "click_count": size("clicks")}
    )
    metrics = ranking_metrics(col("relevances"), col("click_count"), cutoffs)
    return labelled.drop("news_ids", "clicks").withColumns(metrics)


def evaluate_lists(
    ranked_lists: DataFrame, requests: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute ranking metrics for each list (``entries``, in stored order) whose user has a request."""
    id_lists = ranked_lists.withColumn("news_ids", col("entries.news_id")).drop(
        "entries"
    )
    return _with_metrics(
        id_lists.join(requests.select("user_id", "clicks"), "user_id"), cutoffs
    )


def evaluate_model_lists(
    ranked_lists: DataFrame,
    requests: DataFrame,
    models: Iterable[str],
    cutoffs: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Compute ranking metrics for each request and ``model``. Users who aren't ``served`` a list score 0.

    Input with a ``clicks`` column is assumed to have one row per request and model already, so the join is skipped.
    """
    news_ids = when(isnotnull("user_id"), col("entries.news_id")).alias("news_ids")
    if "clicks" in ranked_lists.columns:
        matched = ranked_lists.select("user_id", "model", "clicks", news_ids)
    else:
        expected = requests.drop("history", "candidates").withColumn(
            "model", explode(typed_literal(list(models), "array<string>"))
        )
        matched = expected.join(
            ranked_lists.select("user_id", "model", news_ids),
            ["user_id", "model"],
            "left",
        )
    return _with_metrics(matched.withColumn("served", isnotnull("news_ids")), cutoffs)


def _get_metric_columns(metrics_df: DataFrame) -> list[str]:
    return [
        name
        for name in metrics_df.columns
        if name.startswith(("ndcg_", "mrr", "precision_", "recall_"))
    ]


def summarize_metrics(
    metrics_df: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str] = (),
    spread: bool = False,
) -> DataFrame:
    """Aggregate ``users``, ``served`` and metric means per group. ``spread`` adds population standard deviations."""
    metrics = metrics or _get_metric_columns(metrics_df)
    served = (
        [count_if("served").alias("served")] if "served" in metrics_df.columns else []
    )
    means = [avg(name).alias(name) for name in metrics]
    stddevs = [stddev_pop(name).alias(f"{name}_std") for name in metrics if spread]
    return metrics_df.groupBy(*by).agg(
        F.count("*").alias("users"), *served, *means, *stddevs
    )


def summarize_served(metrics_df: DataFrame) -> DataFrame:
    """Count ``eligible`` and served ``users`` per model, and average each metric over the served users."""
    means = (
        avg(when(col("served"), col(name))).alias(name)
        for name in _get_metric_columns(metrics_df)
    )
    return metrics_df.groupBy("model").agg(
        F.count("*").alias("eligible"), count_if("served").alias("users"), *means
    )


def unpivot_cutoffs(summary: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Unpivot a summary's per-cutoff metric columns into ``k`` and ``<metric>_at_k`` columns."""
    metrics = ("ndcg", "precision", "recall")

    def build_cutoff_struct(k: int) -> Column:
        return struct(
            lit(k).alias("k"),
            *(col(f"{name}_{k}").alias(f"{name}_at_k") for name in metrics),
        )

    unpivoted = summary.select(
        "*", inline(array(*map(build_cutoff_struct, sorted(set(cutoffs)))))
    )
    return unpivoted.drop(*(f"{name}_{k}" for name in metrics for k in cutoffs))


def summarize_cutoffs(metrics_df: DataFrame, by: str, max_k: int) -> DataFrame:
    """Compute mean NDCG, precision and recall per group at each cutoff ``k`` from 1 to ``max_k``."""
    # Pre-aggregate: lists with the same relevance pattern have the same metrics, and there are few patterns.
    patterns = metrics_df.groupBy(by, "relevances", "click_count").agg(
        F.count("*").alias("lists")
    )
    relevances, k = col("relevances"), col("k")
    metrics = {
        "ndcg_at_k": ndcg_at(relevances, k),
        "precision_at_k": precision_at(relevances, k),
        "recall_at_k": recall_at(relevances, col("click_count"), k),
    }
    means = [
        (F.sum(metric * col("lists")) / F.sum("lists")).alias(name)
        for name, metric in metrics.items()
    ]
    per_cutoff = patterns.withColumn("k", explode(sequence(lit(1), lit(max_k))))
    return per_cutoff.groupBy(by, "k").agg(F.sum("lists").alias("users"), *means)


def compare_rankers(metrics_df: DataFrame, metric: str = "ndcg_10") -> DataFrame:
    """Summarise the paired differences in ``metric`` for each pair of rankers, over the users served by both."""
    results = sort_array(collect_list(struct("ranker", metric))).alias("results")
    exploded = (
        metrics_df.groupBy("user_id")
        .agg(results)
        .select("results", posexplode("results").alias("place", "a"))
    )
    pairs = exploded.select(
        "a", explode(F.slice("results", col("place") + 2, size("results"))).alias("b")
    )
    difference = round_score(col("a")[metric] - col("b")[metric])
    return pairs.groupBy(
        col("a.ranker").alias("ranker_a"), col("b.ranker").alias("ranker_b")
    ).agg(
        F.count("*").alias("users"),
        count_if(difference > 0).alias("wins"),
        count_if(difference < 0).alias("losses"),
        count_if(difference == 0).alias("ties"),
        F.round(avg(difference), 12).alias("mean_diff"),
        F.round(stddev_samp(difference) / sqrt(F.count("*")), 12).alias("std_error"),
    )


def compute_coverage_and_uniqueness(
    ranked_lists: DataFrame, articles: DataFrame, by: str
) -> DataFrame:
    """Compute each group's catalogue coverage and mean fraction of distinct articles per list."""
    id_lists = ranked_lists.select(by, array_compact("entries.news_id").alias("ids"))
    distinct_ratio = try_divide(size(array_distinct("ids")), array_size("ids"))
    totals = id_lists.groupBy(by).agg(
        F.count(distinct_ratio).alias("lists"), F.sum(distinct_ratio).alias("variety")
    )
    grouped_ids = id_lists.select(by, explode_outer("ids").alias("news_id")).groupBy(by)
    catalogue_size = articles.agg(count_distinct("news_id")).scalar()
    return totals.join(
        grouped_ids.agg(count_distinct("news_id").alias("recommended")), by
    ).select(
        by,
        "lists",
        "recommended",
        try_divide("recommended", catalogue_size).alias("coverage"),
        ratio_or_zero("variety", "lists").alias("diversity"),
    )


def with_history_band(requests: DataFrame, articles: DataFrame) -> DataFrame:
    """Add a ``band`` column that buckets requests by the number of known articles in their history."""
    history = requests.select("user_id", explode("history").alias("news_id"))
    known_counts = (
        history.join(articles, "news_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count("*").alias("known"))
    )
    count = coalesce("known", lit(0))
    band = coalesce(
        *(when(count <= limit, label) for limit, label in HISTORY_BANDS),
        lit(LAST_HISTORY_BAND),
    )
    return (
        requests.join(known_counts, "user_id", "left")
        .withColumn("band", band)
        .drop("known")
    )


def _list_auc(costs: Column, labels: Column) -> Column:
    """Compute the rank-sum AUC of a list sorted from best to worst, using the average rank for ties."""

    def rank_if_clicked(cost: Column, i: Column) -> Column:
        max_rank = size(costs) - array_position(costs, cost)
        min_rank = array_position(reverse(costs), cost) - 1
        return when(get(labels, i) == 1, (max_rank + min_rank) / 2).otherwise(0.0)

    num_clicks = size(array_remove(labels, 0)).cast("double")
    u_statistic = (
        array_sum(transform(costs, rank_if_clicked)) - num_clicks * (num_clicks - 1) / 2
    )
    return try_divide(u_statistic, num_clicks * (size(labels) - num_clicks))


def evaluate_impression_scores(
    scores: DataFrame, requests: DataFrame, component: str, k: int = TOP_K
) -> DataFrame:
    """Compute each impression's ``scored`` candidate count, top-``k`` metrics and AUC over all scored candidates.

    Nested scores are not joined to ``requests``, so they must already include ``user_id`` and ``clicks``.
    """

    def build_entry(source: DataFrame | Column) -> Column:
        return struct(
            (-source[component]).alias("cost"),
            *(source[name].alias(name) for name in ("pos", "news_id")),
        )

    if has_nested_candidates(scores):
        valid_candidates = F.filter(
            "scored", lambda x: x[component].isNotNull() & isnotnull("impression_id")
        )
        ranked_lists = scores.withColumn(
            "entries", sort_array(transform(valid_candidates, build_entry))
        )
    else:
        entries = sort_array(collect_list(build_entry(scores))).alias("entries")
        ranked_lists = (
            scores.filter(isnotnull(component)).groupBy("impression_id").agg(entries)
        )
        ranked_lists = requests.join(ranked_lists, "impression_id", "left")
    labelled = ranked_lists.withColumn("news_ids", col("entries.news_id")).select(
        "impression_id",
        "user_id",
        col("entries.cost").alias("costs"),
        _relevances().alias("labels"),
    )
    top_k_labels = F.slice("labels", 1, k)
    return labelled.select(
        "impression_id",
        "user_id",
        size("labels").alias("scored"),
        ndcg_at(top_k_labels, k).alias(f"ndcg_{k}"),
        reciprocal_rank(top_k_labels).alias("mrr"),
        _list_auc(col("costs"), col("labels")).alias("auc"),
    )
