"""User profile tables, built by averaging the vectors of the known articles in each history.

Both inputs of each operator are read more than once, so they should be materialised.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    flatten,
    posexplode,
    size,
    sort_array,
)

from newsloom.operators.blocks import Features, apply_to_blocks
from newsloom.operators.kernels.requests import summarize_histories
from newsloom.operators.kernels.slices import mean_terms, merge_histories, partial_sums
from newsloom.operators.slices import plan_slicing
from newsloom.runtime import broadcast_if_small, task_count

READS_PER_TASK = 1_000_000


def build_text_profiles(histories: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return one row per user and ``bucket`` with a positive mean ``weight``.

    A large catalogue is sliced by bucket, and each slice produces its rows independently. Otherwise each history entry
    is joined with its vector, which is much larger than its id, so tasks are sized by the number of entries. Vectors
    are exploded only after the last shuffle, which Spark skips after a broadcast join.
    """
    articles = Features.measured(vectors.select("news_id", "terms", "weights"))
    if slicing := plan_slicing(
        histories, ["user_id"], ["history"], [articles], ["terms"]
    ):
        return slicing.apply(mean_terms, "bucket int, weight double").filter(
            col("weight") > 0
        )
    tasks = task_count(
        histories.sparkSession,
        histories.agg(F.sum(size("history"))).first()[0] or 0,
        READS_PER_TASK,
    )
    reads = (
        histories.repartition(tasks, "user_id")
        .select("user_id", explode("history").alias("news_id"))
        .join(broadcast_if_small(articles.table, articles.size), "news_id")
        .repartition(tasks, "user_id")
        .withColumn("reads", count("*").over(Window.partitionBy("user_id")))
    )
    exploded = reads.select(
        "user_id", "reads", "weights", posexplode("terms").alias("place", "bucket")
    )
    means = exploded.groupBy("user_id", "bucket").agg(
        expr("sum(weights[place] / reads) AS weight")
    )
    return means.filter(col("weight") > 0)


def build_entity_profiles(histories: DataFrame, features: DataFrame) -> DataFrame:
    """Return each user's ``history`` of known articles, with their distinct ``entities`` and mean ``vector``.

    Users with no known articles are omitted.
    """
    articles = Features.measured(features.select("news_id", "entities", "vector"))
    schema = (
        "history array<string>, entities array<array<string>>, vector array<double>"
    )
    if slicing := plan_slicing(
        histories, ["user_id"], ["history"], [articles], ["vector", "entities"]
    ):
        profiles = slicing.apply_and_merge(partial_sums, merge_histories, schema)
    else:
        profiles = apply_to_blocks(
            histories, ["user_id"], ["history"], [articles], summarize_histories, schema
        )
    return profiles.withColumn(
        "entities", sort_array(array_distinct(flatten("entities")))
    )
