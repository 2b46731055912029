"""Expressions for parsing impression log fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    reverse,
    split,
    transform,
    try_make_timestamp_ntz,
    when,
)

from newsloom.functions.common import bind_once

# Matches a complete space-delimited "<news_id>-<label>" token. The id may contain hyphens.
_TOKEN_PATTERN = r"(?<![^ ])([^ ]+)-[{labels}](?![^ ])"

# Matches an impression timestamp such as "9/29/2024 9:05:08 PM". Captures month, day, year, hour and AM/PM.
_LOG_TIME_PATTERN = (
    r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d ([AP])M\z"
)


def split_on_spaces(field: Column | str) -> Column:
    """Split a field on spaces, preserving order and dropping empty strings. Null yields an empty array."""
    return array_remove(split(coalesce(field, lit("")), " "), "")


def _extract_token_group(impressions: Column | str, labels: str, group: int) -> Column:
    return regexp_extract_all(
        coalesce(impressions, lit("")), lit(_TOKEN_PATTERN.format(labels=labels)), group
    )


def extract_valid_tokens(impressions: Column | str) -> Column:
    """Extract tokens consisting of an id and a 0 or 1 label, preserving order."""
    return _extract_token_group(impressions, "01", 0)


def extract_article_ids(impressions: Column | str, labels: str = "01") -> Column:
    """Extract ids from valid tokens whose label is in ``labels``, preserving order and duplicates."""
    return _extract_token_group(impressions, labels, 1)


def token_id(token: Column) -> Column:
    """Return the article id of a valid token."""
    return left(token, length(token) - 2)


def token_label(token: Column) -> Column:
    """Return the label of a valid token."""
    return token.endswith("1").cast("int")


def extract_clicked_ids(impressions: Column | str) -> Column:
    """Extract distinct clicked ids. If an article appears with both labels, its last token takes precedence."""
    clicked_ids = extract_article_ids(impressions, "1")
    reversed_tokens = reverse(extract_valid_tokens(impressions))

    def position_from_end(news_id: Column, label: str) -> Column:
        return array_position(reversed_tokens, concat(news_id, lit(f"-{label}")))

    conflicts = array_intersect(clicked_ids, extract_article_ids(impressions, "0"))
    overridden = F.filter(
        conflicts,
        lambda news_id: position_from_end(news_id, "0")
        < position_from_end(news_id, "1"),
    )
    return array_except(clicked_ids, overridden)


def click_labels(news_ids: Column | str, clicked_ids: Column) -> Column:
    """Label each of ``news_ids`` with 1 if it is in ``clicked_ids`` and 0 otherwise."""
    return bind_once(
        clicked_ids,
        lambda ids: transform(
            news_ids, lambda news_id: when(array_contains(ids, news_id), 1).otherwise(0)
        ),
    )


def parse_impression_hour(log_time: Column | str) -> Column:
    """Parse an impression time as a ``timestamp_ntz`` truncated to the hour, or null if it is malformed."""
    month, day, year, hour = (
        regexp_extract(log_time, _LOG_TIME_PATTERN, n).try_cast("int")
        for n in range(1, 5)
    )
    pm_offset = when(
        regexp_extract(log_time, _LOG_TIME_PATTERN, 5) == "P", 12
    ).otherwise(0)
    return try_make_timestamp_ntz(
        year, month, day, hour % 12 + pm_offset, lit(0), lit(0)
    )
