"""Streaming jobs that incrementally update tables from the log, the catalogue and external ranked lists.

No job uses a watermark, so late rows are always processed and deduplication state never expires.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    try_divide,
)

from newsloom.functions.impressions import (
    parse_impression_hour,
    split_on_spaces,
    extract_article_ids,
)
from newsloom.functions.vectors import round_vector
from newsloom.operators.evaluation import evaluate_lists
from newsloom.operators.interactions import explode_interactions
from newsloom.operators.knowledge import extract_entity_sets, build_entity_vectors
from newsloom.operators.ordering import latest_per_key
from newsloom.operators.requests import parse_requests, latest_candidates
from newsloom.plans import steps
from newsloom.runtime import materialize
from newsloom.sources.dataset import Dataset
from newsloom.sources.model_store import SavedModel, content_artifacts, save_model
from newsloom.sources.outputs import KeyedTable, VersionedOutput, Table
from newsloom.sources.text_files import parse_news_lines
from newsloom.streaming.runner import (
    append_files,
    run_available_now,
    foreach_batch_writer,
    deduplicate_stream,
    upsert_changes,
)


def _activity_columns() -> list[Column]:
    return [
        size(extract_article_ids("impressions")).alias("shown"),
        size(extract_article_ids("impressions", "1")).alias("clicked"),
    ]


def _activity_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("shown", "clicked")]


def stream_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append to the interaction table, processing each impression exactly once."""
    dataset = Dataset(spark, data_dir, output_dir)
    job_dir = f"{dataset.output}/live_interactions"
    log = dataset.stream("behaviors").select("impression_id", "user_id", "impressions")
    interactions = explode_interactions(log.dropDuplicates(["impression_id"]))
    run_available_now(
        spark, append_files(interactions, f"{job_dir}/table", f"{job_dir}/progress")
    )
    return spark.read.schema(interactions.schema).parquet(f"{job_dir}/table")


def stream_user_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest history, candidates and activity totals."""
    dataset = Dataset(spark, data_dir, output_dir)
    job_dir = f"{dataset.output}/live_users"
    log = dataset.stream("behaviors").drop("log_time").dropDuplicates(["impression_id"])
    totals = (
        log.select("*", *_activity_columns())
        .groupBy("user_id")
        .agg(
            max_by(
                struct("impression_id", "history", "impressions"), "impression_id"
            ).alias("last"),
            count("*").alias("impression_count"),
            *_activity_totals(),
        )
    )
    user_state = totals.select(
        "user_id",
        col("last.impression_id").alias("last_impression_id"),
        split_on_spaces("last.history").alias("history"),
        extract_article_ids("last.impressions").alias("candidates"),
        "impression_count",
        "shown",
        "clicked",
    )
    table = KeyedTable(spark, f"{job_dir}/table", "user_id")
    run_available_now(spark, upsert_changes(user_state, table, f"{job_dir}/progress"))
    return table.read_or_empty(user_state.schema)


def stream_hourly_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate traffic and click-through rate by event-time hour. Late rows update the hour they belong to."""
    dataset = Dataset(spark, data_dir, output_dir)
    job_dir = f"{dataset.output}/live_hours"
    log = dataset.stream("behaviors").withColumn(
        "hour_start", parse_impression_hour("log_time")
    )
    rejected = (
        log.filter(isnull("hour_start"))
        .drop("hour_start")
        .withColumn("reason", lit("unreadable log_time"))
    )
    accepted = log.filter(isnotnull("hour_start"))

    # Streaming aggregations do not support distinct counts, so deduplicate first and then count.
    impressions = accepted.select(
        "hour_start", "impression_id", *_activity_columns()
    ).dropDuplicates(["impression_id"])
    hourly_users = deduplicate_stream(
        accepted.select("hour_start", "user_id"), "hour_start", "user_id"
    )
    hourly_stats = (
        impressions.unionByName(hourly_users, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            count("impression_id").alias("impression_count"),
            count("user_id").alias("users"),
            *_activity_totals(),
        )
        .withColumn("positive_ratio", try_divide("clicked", "shown"))
    )
    table = KeyedTable(spark, f"{job_dir}/table", "hour_start")
    run_available_now(
        spark,
        upsert_changes(hourly_stats, table, f"{job_dir}/progress"),
        append_files(
            rejected, f"{job_dir}/quarantine", f"{job_dir}/quarantine_progress"
        ),
    )
    return table.read_or_empty(hourly_stats.schema)


def stream_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each incoming dev impression's candidates using content models saved before the first micro-batch."""
    dataset = Dataset(spark, data_dir, output_dir)
    job_dir = f"{dataset.output}/live_recommendations"
    if not VersionedOutput(spark, f"{job_dir}/models").versions():
        save_model(
            spark,
            f"{job_dir}/models",
            content_artifacts(
                steps.build_content_models(dataset, steps.extended_catalogue(dataset))
            ),
        )
    models = SavedModel(spark, f"{job_dir}/models").content()
    table = Table(spark, f"{job_dir}/table")

    def append_recommendations(batch_df: DataFrame, batch_id: int) -> None:
        recommendations = models.recommend(
            materialize(parse_requests(batch_df).drop("clicks")),
            keys=["impression_id", "user_id"],
        )
        table.append(
            recommendations.select(
                "impression_id", "rank", "user_id", "news_id", "score"
            ),
            batch_id,
        )

    impressions = (
        dataset.stream("dev_behaviors")
        .drop("log_time")
        .dropDuplicates(["impression_id"])
    )
    run_available_now(
        spark,
        foreach_batch_writer(
            impressions, append_recommendations, f"{job_dir}/progress"
        ),
    )
    return table.read_or_empty(
        "impression_id bigint, rank int, user_id string, news_id string, score double"
    )


def stream_catalogue_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each article's entity set and vector from its highest ``line_no``, regardless of arrival order."""
    dataset = Dataset(spark, data_dir, output_dir)
    job_dir = f"{dataset.output}/live_features"
    embeddings = steps.entity_embeddings(dataset)
    table = KeyedTable(spark, f"{job_dir}/table", "news_id", newest="line_no")

    def upsert_features(batch_df: DataFrame, _: int) -> None:
        entity_sets = latest_per_key(
            extract_entity_sets(batch_df, "line_no"), "news_id", "line_no"
        )
        table.upsert(
            build_entity_vectors(entity_sets, embeddings.vectors, embeddings.dim).drop(
                "known_count"
            )
        )

    accepted, rejected = parse_news_lines(dataset.stream("news_lines"))
    run_available_now(
        spark,
        foreach_batch_writer(accepted, upsert_features, f"{job_dir}/progress"),
        append_files(
            rejected, f"{job_dir}/quarantine", f"{job_dir}/quarantine_progress"
        ),
    )
    features = table.read_or_empty(
        "news_id string, line_no bigint, entities array<string>, vector array<double>"
    )
    return features.withColumn("vector", round_vector("vector"))


def stream_ranker_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update running metrics for each external ranker as its ranked lists arrive."""
    dataset = Dataset(spark, data_dir, output_dir)
    job_dir = f"{dataset.output}/live_rankers"
    clicks = materialize(
        latest_candidates(dataset.table("behaviors")).select("user_id", "clicks")
    )
    ranked_lists = dataset.stream("ranked_lists")
    ranker_users = ranked_lists.select("ranker", "user_id")
    list_metrics = evaluate_lists(ranked_lists, clicks).select(
        "ranker", "ndcg_10", "mrr"
    )
    entries = ranked_lists.select("ranker", explode("entries.news_id").alias("news_id"))
    distinct_articles = deduplicate_stream(entries, "ranker", "news_id")
    ranker_metrics = (
        ranker_users.unionByName(list_metrics, allowMissingColumns=True)
        .unionByName(distinct_articles, allowMissingColumns=True)
        .groupBy("ranker")
        .agg(
            count("user_id").alias("lists"),
            count("mrr").alias("judged"),
            avg("ndcg_10").alias("ndcg_10"),
            avg("mrr").alias("mrr"),
            count("news_id").alias("recommended"),
        )
    )
    table = KeyedTable(spark, f"{job_dir}/table", "ranker")
    run_available_now(
        spark, upsert_changes(ranker_metrics, table, f"{job_dir}/progress")
    )
    return table.read_or_empty(ranker_metrics.schema)
