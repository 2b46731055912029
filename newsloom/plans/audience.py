"""Audience jobs: impression log statistics, user lists and user profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from newsloom.functions.vectors import round_vector
from newsloom.operators import interactions, profiles, requests, views
from newsloom.plans import steps
from newsloom.runtime import materialize
from newsloom.sources.dataset import Dataset
from newsloom.sources.outputs import Table


def dataset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log and catalogue sizes and the click-through rate."""
    data = Dataset(spark, data_dir)
    return interactions.log_statistics(data.spread("behaviors"), data.table("news"))


def approx_audience_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions per category, with approximate distinct counts of users and articles."""
    data = Dataset(spark, data_dir)
    categories = steps.article_lookup(data, "category")
    return interactions.audience_by_category(steps.load_interactions(data), categories)


def user_click_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's clicks across the full log into a single list."""
    data = Dataset(spark, data_dir)
    segments = materialize(interactions.build_click_segments(data.spread("behaviors")))
    return interactions.build_click_profiles(segments, steps.article_lookup(data))


def user_click_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's clicks as ordered segments, which supports click lists too large for a single row."""
    data = Dataset(spark, data_dir, output_dir)
    segments = interactions.build_click_segments(data.spread("behaviors"))
    return Table(spark, f"{data.output}/click_segments").replace(segments)


def eligible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users eligible for evaluation, numbered by first appearance so callers can select the first n."""
    log = Dataset(spark, data_dir).table("behaviors")
    request_sizes = requests.eligible_requests(requests.latest_requests(log)).select(
        "user_id",
        size("history").alias("history_count"),
        size("candidates").alias("candidate_count"),
    )
    return (
        requests.numbered_users(log)
        .select("user_id", "user_no", "first_impression_id")
        .join(request_sizes, "user_id")
    )


def sample_demo_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random users with enough reading history for spot checks."""
    return requests.sample_users(Dataset(spark, data_dir).table("behaviors"))


def user_text_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean TF-IDF vector over their reading history."""
    return profiles.build_text_profiles(
        *steps.build_histories_and_features(
            Dataset(spark, data_dir), steps.text_vectors
        )
    )


def user_entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean entity vector and the entities in their reading history."""
    entity_profiles = profiles.build_entity_profiles(
        *steps.build_histories_and_features(
            Dataset(spark, data_dir), steps.entity_features
        )
    )
    return entity_profiles.select(
        "user_id",
        size("history").alias("history_count"),
        "entities",
        round_vector("vector").alias("vector"),
    )


def reading_history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five articles in each user's history, with their text and the total history length."""
    data = Dataset(spark, data_dir)
    reads = views.first_reads(requests.latest_histories(data.table("behaviors")))
    return views.with_cards(reads, data.articles())
