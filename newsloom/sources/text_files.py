"""Parsers for headerless text files: the tab-separated log and catalogue, and embedding files.

Lines are split directly on tabs because a CSV reader would treat the fields after an unclosed quote
in a title as part of that title.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    explode,
    forall,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    size,
    split,
    trim,
    when,
)

from newsloom.functions.common import bind_once, is_finite
from newsloom.functions.impressions import split_on_spaces
from newsloom.operators.ordering import latest_per_key
from newsloom.runtime import broadcast_if_small, materialize
from newsloom.sources.schemas import LOG_COLUMNS, NEWS_COLUMNS

# Number of leading lines used to infer the embedding dimension before falling back to a full scan.
_HEAD_LINES = 100


class ParseResult(NamedTuple):
    """Parsed rows and rejected lines. Each rejected line has a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


class Embeddings(NamedTuple):
    """Parsed embeddings (one ``vector`` of length ``dim`` per ID) and rejected lines."""

    vectors: DataFrame
    dim: int
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory in file name order, into ``line_no`` and ``line`` columns.

    Lines are numbered locally within each input split; only per-split counts are shuffled to a single partition.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path).select(
            *(f"_metadata.{name}" for name in split_keys),
            "value",
            monotonically_increasing_id().alias("slot"),
        )
    )
    split_sizes = lines.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("slot").alias("last_slot")
    )
    offsets = materialize(
        split_sizes.select(
            *split_keys,
            (F.sum("lines").over(Window.orderBy(*split_keys)) - col("last_slot")).alias(
                "shift"
            ),
        )
    )
    return lines.join(broadcast_if_small(offsets), split_keys).select(
        (col("slot") + col("shift")).alias("line_no"), col("value").alias("line")
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column via ``explode`` so that predicate pushdown cannot evaluate its expression a second time."""
    return df.withColumn(name, explode(array(expr)))


def _parse_fields(
    lines: DataFrame,
    names: Sequence[str],
    get_rejection_reason: Callable[[Column], Column],
) -> ParseResult:
    fields = col("fields")
    reason = (
        when(trim("line") == "", "blank line")
        .when(
            size(fields) != len(names),
            format_string(f"%d fields, not {len(names)}", size(fields)),
        )
        .otherwise(get_rejection_reason(fields))
    )
    validated = _with_column_evaluated_once(
        lines, "fields", split("line", "\t")
    ).withColumn("reason", reason)
    columns = [
        nullif(get(fields, i), lit("")).alias(name) for i, name in enumerate(names)
    ]
    return ParseResult(
        accepted=validated.filter(col("reason").isNull()).select(
            *columns, *lines.drop("line").columns
        ),
        rejected=validated.filter(col("reason").isNotNull()).drop("fields"),
    )


def parse_log_lines(lines: DataFrame) -> ParseResult:
    """Parse lines into impression log rows. Columns other than ``line`` are passed through."""

    def get_rejection_reason(fields: Column) -> Column:
        is_invalid_id = ~get(fields, 0).rlike(r"\A[0-9]{1,18}\z")
        return when(is_invalid_id, "impression_id is not a number").when(
            get(fields, 1) == "", "empty user_id"
        )

    accepted, rejected = _parse_fields(lines, LOG_COLUMNS, get_rejection_reason)
    return ParseResult(
        accepted.withColumn("impression_id", col("impression_id").try_cast("bigint")),
        rejected,
    )


def parse_news_lines(lines: DataFrame) -> ParseResult:
    """Parse lines into article versions. Columns other than ``line`` are passed through."""
    return _parse_fields(
        lines, NEWS_COLUMNS, lambda fields: when(get(fields, 0) == "", "empty news_id")
    )


def _parse_vector_lines(lines: DataFrame) -> DataFrame:
    """Parse ``id`` and ``vector`` from lines with values. The vector is null unless all values are finite numbers."""
    tokens = col("tokens")
    values = F.slice(tokens, 2, size(tokens))
    # A plain cast would also accept "1f", "0x1p3" and "Infinity", and overflows "1e999" to infinity.
    doubles = when(
        ~array_join(values, "").rlike("[^0-9eE+.-]"), values.try_cast("array<double>")
    )
    vector = bind_once(
        doubles, lambda numbers: when(forall(numbers, is_finite), numbers)
    )
    tokenized = _with_column_evaluated_once(
        lines, "tokens", split_on_spaces(replace("line", lit("\t"), lit(" ")))
    )
    parsed = _with_column_evaluated_once(
        tokenized.filter(size(tokens) > 1), "vector", vector
    )
    return parsed.select("line_no", "line", get(tokens, 0).alias("id"), "vector")


def _infer_dimension(parsed: DataFrame) -> int:
    first_row = (
        parsed.filter(isnotnull("vector"))
        .orderBy("line_no")
        .select(size("vector"))
        .first()
    )
    return first_row[0] if first_row else 0


def parse_embedding_lines(lines: DataFrame, id_column: str) -> Embeddings:
    """Parse embeddings from lines containing an ID followed by vector values.

    The dimension is inferred from the first numeric line, and the last valid line is kept for each ID.
    Lines without values are skipped.
    """
    parsed = _parse_vector_lines(lines)
    dim = _infer_dimension(
        parsed.filter(col("line_no") <= _HEAD_LINES)
    ) or _infer_dimension(parsed)
    reason = when(isnull("vector"), "value is not a finite number").when(
        size("vector") != dim, format_string(f"%d values, not {dim}", size("vector"))
    )
    valid = parsed.filter(reason.isNull()).select(
        col("id").alias(id_column), "vector", "line_no"
    )
    return Embeddings(
        vectors=latest_per_key(valid, id_column, "line_no").drop("line_no"),
        dim=dim,
        rejected=parsed.filter(reason.isNotNull()).select(
            "line_no", "line", reason.alias("reason")
        ),
    )
