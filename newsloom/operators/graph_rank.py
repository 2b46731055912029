"""Entity ranking by personalised PageRank on the article-entity graph, with restarts at clicked articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    size,
)

from newsloom.functions.common import hash_bucket
from newsloom.runtime import materialize

STEPS = 10
RESTART_PROBABILITY = 0.15

# To limit skew, an entity's edges are salted into shards of about this size and its score is replicated to each.
EDGES_PER_SHARD = 250_000
STEPS_PER_CHECKPOINT = 3


def _init_article_scores(entity_sets: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return the graph's articles with their share of clicks as ``base`` (uniform if there are no clicks)."""
    clicks = (
        interactions.filter(col("label") == 1)
        .groupBy("news_id")
        .agg(count("*").alias("clicks"))
    )
    articles = materialize(
        entity_sets.join(clicks, "news_id", "left").fillna(0)
    ).filter(size("entities") > 0)
    num_articles, total_clicks = articles.agg(count("*"), F.sum("clicks")).first()
    base_score = (
        col("clicks") / total_clicks if total_clicks else lit(1 / max(num_articles, 1))
    )
    return articles.select("news_id", "entities", base_score.alias("base"))


def _propagate_to_entities(articles: DataFrame) -> DataFrame:
    contributions = articles.selectExpr(
        "explode(entities) AS entity_id", "score / size(entities) AS share"
    )
    return contributions.groupBy("entity_id").agg(
        count("*").alias("articles"), F.sum("share").alias("score")
    )


def rank_entities(
    entity_sets: DataFrame,
    interactions: DataFrame,
    steps: int = STEPS,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each entity's number of ``articles`` and PageRank ``score``. The scores sum to 1."""
    articles = _init_article_scores(entity_sets, interactions)
    entities = materialize(
        _propagate_to_entities(articles.withColumnRenamed("base", "score"))
    )
    num_shards = ceil(col("articles") / edges_per_shard).cast("int")
    edges = materialize(
        articles.select("news_id", "base", explode("entities").alias("entity_id"))
        .join(entities, "entity_id")
        .select(
            "news_id",
            "base",
            "entity_id",
            hash_bucket(num_shards, "news_id").alias("shard"),
        )
    )
    for step in range(1, steps):
        contributions = entities.select(
            "entity_id",
            explode(sequence(lit(0), num_shards - 1)).alias("shard"),
            (col("score") / col("articles")).alias("share"),
        )
        article_scores = (
            edges.join(contributions, ["entity_id", "shard"])
            .groupBy("news_id", "base")
            .agg(
                collect_list("entity_id").alias("entities"),
                (
                    RESTART_PROBABILITY * col("base")
                    + (1 - RESTART_PROBABILITY) * F.sum("share")
                ).alias("score"),
            )
        )
        entities = _propagate_to_entities(article_scores)
        if step % STEPS_PER_CHECKPOINT == 0:
            entities = materialize(entities)
    return entities
