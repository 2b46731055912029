"""Ingestion jobs for log, catalogue and embedding files, and incremental updates of existing tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, lit, nullif

from newsloom.functions.impressions import split_on_spaces
from newsloom.operators.catalogue import with_upsert_status
from newsloom.operators.interactions import dropped_token_count, explode_interactions
from newsloom.operators.knowledge import extract_entity_sets, build_graph_edges
from newsloom.operators.ordering import latest_per_key
from newsloom.operators.requests import (
    latest_requests,
    detect_request_changes,
    with_labels,
)
from newsloom.operators.validation import check_referential_integrity
from newsloom.plans import steps
from newsloom.runtime import run_in_parallel, materialize, summary_table
from newsloom.sources.dataset import Dataset
from newsloom.sources.outputs import KeyedTable, Table, save_report
from newsloom.sources.text_files import parse_log_lines, parse_news_lines

logger = logging.getLogger(__name__)


def _store_with_quarantine(
    data: Dataset, accepted: DataFrame, rejected: DataFrame, name: str
) -> DataFrame:
    table = Table(data.spark, f"{data.output}/{name}")
    return run_in_parallel(
        data.spark,
        lambda: table.replace(accepted),
        lambda: data.quarantine(name, rejected),
    )[0]


def _store_embeddings(data: Dataset, kind: str) -> DataFrame:
    vectors, dim, rejected = data.embeddings(kind)
    accepted = vectors.select(f"{kind}_id", lit(dim).alias("dim"), "vector")
    return _store_with_quarantine(data, accepted, rejected, f"{kind}_embeddings")


def _read_with_change_status(
    table: KeyedTable, key: str, changes: DataFrame
) -> DataFrame:
    return (
        table.read()
        .join(changes.select(key, "status"), key, "left")
        .fillna("kept", ["status"])
    )


def ingest_impression_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a raw log file, splitting its list fields into arrays and quarantining invalid lines."""
    data = Dataset(spark, data_dir, output_dir)
    accepted, rejected = parse_log_lines(data.table("behavior_lines"))
    list_cols = (
        nullif(split_on_spaces(name), array()).alias(f"{name}_list")
        for name in ("history", "impressions")
    )
    log = accepted.select("line_no", "impression_id", "user_id", "log_time", *list_cols)
    return _store_with_quarantine(data, log, rejected, "impression_log")


def ingest_news_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each article in a raw catalogue file, and quarantine invalid lines."""
    data = Dataset(spark, data_dir, output_dir)
    accepted, rejected = parse_news_lines(data.table("news_lines"))
    latest_articles = latest_per_key(accepted, "news_id", "line_no")
    return _store_with_quarantine(data, latest_articles, rejected, "delivered_news")


def load_entity_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one validated vector per entity from the embedding file, and quarantine invalid lines."""
    return _store_embeddings(Dataset(spark, data_dir, output_dir), "entity")


def load_relation_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one validated vector per relation from the embedding file, and quarantine invalid lines."""
    return _store_embeddings(Dataset(spark, data_dir, output_dir), "relation")


def build_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per article shown, and report the dropped token count from the same pass over the log."""
    data = Dataset(spark, data_dir, output_dir)
    observation = Observation()
    log = data.spread("behaviors").observe(
        observation, dropped_token_count().alias("dropped")
    )
    interactions = Table(spark, f"{data.output}/interactions").replace(
        explode_interactions(log)
    )
    num_dropped = observation.get["dropped"]
    logger.info(
        "Dropped %d impression tokens that are not an id with a label.", num_dropped
    )
    save_report(
        summary_table(spark, [(num_dropped,)], "dropped_tokens bigint"),
        f"{data.output}/reports/dropped_tokens",
    )
    return interactions


def user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest history, candidates and click labels, the input to every recommender."""
    return with_labels(latest_requests(Dataset(spark, data_dir).table("behaviors")))


def merge_news_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the dev split's articles into the catalogue table, which is initialized from the training catalogue."""
    data = Dataset(spark, data_dir, output_dir)
    table = KeyedTable(spark, f"{data.output}/catalogue", "news_id")
    existing = (
        table.read() if table.versions() else table.replace(data.articles("news"))
    )
    incoming = materialize(with_upsert_status(existing, data.articles("dev_news")))
    table.upsert(incoming.filter(col("status") != "unchanged").drop("status"))
    return _read_with_change_status(table, "news_id", incoming)


def upsert_user_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert requests from an incoming log file; a replayed stale row never overwrites a newer one.

    The historical log is read only if the requests table does not exist yet.
    """
    data = Dataset(spark, data_dir, output_dir)
    table = KeyedTable(spark, f"{data.output}/requests", "user_id")
    accepted, rejected = parse_log_lines(data.table("behavior_lines"))
    data.quarantine("requests", rejected)
    existing = (
        table.read()
        if table.versions()
        else table.replace(with_labels(latest_requests(data.table("behaviors"))))
    )
    changes = materialize(
        detect_request_changes(
            existing, with_labels(latest_requests(accepted, "line_no"))
        )
    )
    table.upsert(changes.drop("status"))
    return _read_with_change_status(table, "user_id", changes)


def validate_references(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how many tokens, article ids and entities the models would ignore."""
    data = Dataset(spark, data_dir, output_dir)
    edges = materialize(
        build_graph_edges(
            extract_entity_sets(data.articles()), steps.entity_embeddings(data).vectors
        )
    )
    report = check_referential_integrity(data.spread("behaviors"), edges)
    return save_report(report, f"{data.output}/reports/validation")
