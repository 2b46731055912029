"""Data quality checks that count the tokens, ids and entities the models would silently ignore."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from newsloom.functions.impressions import split_on_spaces, extract_article_ids
from newsloom.operators.interactions import dropped_token_count


def _check_result_columns(name: str, checked: Column, failed: Column) -> list[Column]:
    return [
        lit(name).alias("check_name"),
        coalesce(checked, lit(0)).alias("checked"),
        coalesce(failed, lit(0)).alias("failed"),
    ]


def _check_ids_in_catalogue(
    name: str, log: DataFrame, ids: Column, articles: DataFrame
) -> DataFrame:
    """Count mentions of ids missing from the catalogue, pre-aggregating by id so hot articles do not skew the join."""
    mention_counts = (
        log.select(explode(ids).alias("news_id")).groupBy("news_id").count()
    )
    joined = mention_counts.join(
        articles.select("news_id", lit(True).alias("listed")), "news_id", "left"
    )
    return joined.agg(
        *_check_result_columns(
            name, F.sum("count"), F.sum(when(isnull("listed"), col("count")))
        )
    )


def _check_embedding_coverage(name: str, edges: DataFrame, key: str) -> DataFrame:
    coverage = (
        edges.filter(isnotnull(key))
        .groupBy(key)
        .agg(bool_or("has_vector").alias("covered"))
    )
    return coverage.agg(
        *_check_result_columns(name, count("*"), count_if(~col("covered")))
    )


def check_referential_integrity(log: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per check. ``edges`` must include every article, with a null entity for those that have none."""
    articles = edges.select("news_id").distinct()
    checks = [
        log.agg(
            *_check_result_columns(
                "impression_token",
                F.sum(size(split_on_spaces("impressions"))),
                dropped_token_count(),
            )
        ),
        _check_ids_in_catalogue(
            "candidate_in_news", log, extract_article_ids("impressions"), articles
        ),
        _check_ids_in_catalogue(
            "history_in_news", log, split_on_spaces("history"), articles
        ),
        _check_embedding_coverage("entity_has_vector", edges, "entity_id"),
        _check_embedding_coverage("article_has_vector", edges, "news_id"),
    ]
    return reduce(DataFrame.unionByName, checks)
