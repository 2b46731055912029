"""Extraction and aggregation of interactions, which have one row per article shown to a user."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    named_struct,
    posexplode,
    row_number,
    sort_array,
    try_divide,
    when,
)

from newsloom.functions.impressions import (
    split_on_spaces,
    extract_article_ids,
    token_id,
    token_label,
    extract_valid_tokens,
)
from newsloom.operators.catalogue import UNKNOWN_LABEL
from newsloom.runtime import materialize_as_parquet

SEGMENT_CLICKS = 4096

# Clicks are numbered within ranges of this many impression ids, so the per-user window only processes range totals.
_ID_RANGE = 2**20

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14


def explode_interactions(log: DataFrame) -> DataFrame:
    """Explode a batch or streaming log into one row per valid token. ``pos`` numbers a row's valid tokens from 1."""
    tokens = log.select(
        "impression_id", "user_id", posexplode(extract_valid_tokens("impressions"))
    )
    return tokens.select(
        "impression_id",
        (col("pos") + 1).alias("pos"),
        "user_id",
        token_id(col("col")).alias("news_id"),
        token_label(col("col")).alias("label"),
    )


def dropped_token_count() -> Column:
    """Return an aggregate expression counting the log tokens that are not a valid id-label pair."""
    return coalesce(
        F.sum(
            F.size(split_on_spaces("impressions"))
            - F.size(extract_valid_tokens("impressions"))
        ),
        lit(0),
    )


def log_statistics(log: DataFrame, news: DataFrame) -> DataFrame:
    """Return one row with log and catalogue counts and the click-through rate."""
    per_article = (
        explode_interactions(log)
        .groupBy("news_id")
        .agg(count("*").alias("shown"), F.sum("label").alias("clicked"))
    )
    totals = per_article.agg(
        coalesce(F.sum("shown"), lit(0)).alias("interactions"),
        count("*").alias("articles"),
        coalesce(F.sum("clicked"), lit(0)).alias("positives"),
    )
    active_users = (
        log.filter(F.size(extract_valid_tokens("impressions")) > 0)
        .select("user_id")
        .distinct()
    )
    return totals.select(
        log.groupBy().count().scalar().alias("log_rows"),
        news.groupBy().count().scalar().alias("news_rows"),
        "interactions",
        active_users.groupBy().count().scalar().alias("users"),
        "articles",
        "positives",
        (col("interactions") - col("positives")).alias("negatives"),
        try_divide("positives", "interactions").alias("positive_ratio"),
    )


def audience_by_category(interactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute exact interaction counts and approximate distinct user and article counts per category.

    The aggregation shuffles fixed-size HyperLogLog sketches instead of ids.
    """

    def estimate_distinct(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))

    is_click = col("label") == 1
    return (
        interactions.join(categories, "news_id", "left")
        .groupBy(coalesce("category", lit(UNKNOWN_LABEL)).alias("category"))
        .agg(
            count("*").alias("interactions"),
            count_if(is_click).alias("positives"),
            estimate_distinct(col("user_id")).alias("users"),
            estimate_distinct(when(is_click, col("user_id"))).alias("clicking_users"),
            estimate_distinct(col("news_id")).alias("articles"),
        )
    )


def _concat_in_order(order_col: str, array_col: Column | str) -> Column:
    sorted_entries = sort_array(
        collect_list(named_struct(lit("order"), order_col, lit("ids"), array_col))
    )
    return flatten(sorted_entries["ids"])


def build_click_segments(log: DataFrame, size: int = SEGMENT_CLICKS) -> DataFrame:
    """Split each user's clicks, in log order, into rows of up to ``size`` clicks with a 0-based ``segment`` index.

    Segmenting avoids skew by spreading a very active user's clicks over many tasks. Clicks from
    duplicate log rows are adjacent.
    """
    id_range = floor(col("impression_id") / _ID_RANGE).alias("id_range")
    clicked_ids = posexplode(extract_article_ids("impressions", "1")).alias(
        "pos", "news_id"
    )
    clicks = materialize_as_parquet(
        log.select("user_id", id_range, "impression_id", clicked_ids)
    )
    prior_clicks = F.sum("count").over(
        Window.partitionBy("user_id").orderBy("id_range")
    ) - col("count")
    offsets = (
        clicks.groupBy("user_id", "id_range").count().withColumn("start", prior_clicks)
    )
    row_num = row_number().over(
        Window.partitionBy("user_id", "id_range").orderBy(
            "impression_id", "pos", "news_id"
        )
    )
    numbered = clicks.join(offsets, ["user_id", "id_range"]).withColumn(
        "number", col("start") + row_num - 1
    )
    return numbered.groupBy(
        "user_id", expr(f"number div {size:d}").alias("segment")
    ).agg(_concat_in_order("number", array("news_id")).alias("clicked_news"))


def build_click_profiles(segments: DataFrame, known_articles: DataFrame) -> DataFrame:
    """Concatenate click segments into one list for each user who clicked at least one known article."""
    clicks = segments.select(
        "user_id", explode(array_distinct("clicked_news")).alias("news_id")
    )
    eligible_users = (
        clicks.join(known_articles, "news_id", "left_semi").select("user_id").distinct()
    )
    profiles = segments.groupBy("user_id").agg(
        _concat_in_order("segment", "clicked_news").alias("clicked_news")
    )
    return profiles.join(eligible_users, "user_id", "left_semi").withColumn(
        "num_clicks", F.size("clicked_news").cast("bigint")
    )
