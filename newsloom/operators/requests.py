"""Recommendation requests: a user's reading history, candidate articles and clicks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    lit,
    min_by,
    posexplode,
    size,
    when,
    xxhash64,
)

from newsloom.functions.impressions import (
    click_labels,
    extract_clicked_ids,
    split_on_spaces,
    extract_article_ids,
)
from newsloom.operators.ordering import latest_per_key, with_row_number


def parse_requests(log: DataFrame) -> DataFrame:
    """Parse each log row into a request with ``history``, ``candidates`` and ``clicks``."""
    return log.select(
        "user_id",
        "impression_id",
        split_on_spaces("history").alias("history"),
        extract_article_ids("impressions").alias("candidates"),
        extract_clicked_ids("impressions").alias("clicks"),
    )


def latest_requests(log: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return each user's latest request. Only the row with their highest impression id is parsed."""
    raw_requests = log.select(
        "user_id", "impression_id", "history", "impressions", *tie_breakers
    )
    return parse_requests(
        latest_per_key(raw_requests, "user_id", "impression_id", *tie_breakers)
    )


def latest_histories(log: DataFrame) -> DataFrame:
    """Return the ``history`` of each user's latest request, without reading ``impressions``."""
    return latest_requests(log.withColumn("impressions", lit(""))).select(
        "user_id", "history"
    )


def latest_candidates(log: DataFrame) -> DataFrame:
    """Return the ``candidates`` and ``clicks`` of each user's latest request, without reading ``history``."""
    return latest_requests(log.withColumn("history", lit(""))).select(
        "user_id", "candidates", "clicks"
    )


def with_labels(requests: DataFrame) -> DataFrame:
    """Replace ``clicks`` with a ``labels`` array holding one label per candidate."""
    return requests.withColumn(
        "labels", click_labels("candidates", col("clicks"))
    ).drop("clicks")


def distinct_candidates(
    requests: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return one row per request and distinct candidate, with its ``label``; ``pos`` follows first-occurrence order."""
    candidates = array_distinct("candidates")
    labelled = arrays_zip(
        candidates.alias("news_id"),
        click_labels(candidates, col("clicks")).alias("label"),
    )
    return requests.select(*keys, posexplode(labelled)).select(*keys, "pos", "col.*")


def eligible_requests(requests: DataFrame) -> DataFrame:
    """Keep the requests that can be evaluated: those with a non-empty history and at least one candidate."""
    return requests.filter((size("history") > 0) & (size("candidates") > 0))


def numbered_users(log: DataFrame) -> DataFrame:
    """Assign each user a one-based ``user_no`` in order of first appearance."""
    first_impressions = log.groupBy("user_id").agg(
        F.min("impression_id").alias("first_impression_id")
    )
    return with_row_number(
        first_impressions, ["first_impression_id", "user_id"], "user_no", start=1
    )


def sample_users(
    log: DataFrame, count: int = 5, min_history: int = 3, seed: int = 42
) -> DataFrame:
    """Return a deterministic uniform sample of the users whose first history has at least ``min_history`` articles."""
    first_history_size = min_by(size(split_on_spaces("history")), "impression_id")
    users = log.groupBy("user_id").agg(first_history_size.alias("history_count"))
    user_hash = xxhash64(lit(seed), "user_id")
    return (
        users.filter(col("history_count") >= min_history)
        .orderBy(user_hash, "user_id")
        .limit(count)
    )


def detect_request_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming requests that are new ("inserted") or newer than the user's existing one ("updated")."""
    existing_ids = existing.select("user_id", col("impression_id").alias("stored_id"))
    status = when(col("stored_id").isNull(), "inserted").when(
        col("impression_id") > col("stored_id"), "updated"
    )
    joined = incoming.join(existing_ids, "user_id", "left").withColumn("status", status)
    return joined.filter(col("status").isNotNull()).drop("stored_id")
