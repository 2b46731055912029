"""Clean, encode and merge article catalogues, which hold one row per ``news_id``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from newsloom.functions.text import clean_text
from newsloom.operators.ordering import with_row_number
from newsloom.runtime import broadcast_if_small

UNKNOWN_LABEL = "unknown"


def clean_columns(articles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_clean`` for each of ``columns`` present in the DataFrame."""
    return articles.withColumns(
        {
            f"{name}_clean": clean_text(name)
            for name in columns
            if name in articles.columns
        }
    )


def build_label_dictionary(articles: DataFrame, column: str) -> DataFrame:
    """Map each distinct label in ``column`` to an integer ``<column>_code``, assigned in sorted order."""
    labels = articles.select(column).fillna(UNKNOWN_LABEL).distinct()
    code_col = f"{column}_code"
    return with_row_number(labels, [column], code_col).withColumn(
        code_col, col(code_col).cast("int")
    )


def encode_labels(articles: DataFrame, column: str, dictionary: DataFrame) -> DataFrame:
    """Add each article's label code, or null if the label is missing from the dictionary."""
    return articles.fillna(UNKNOWN_LABEL, [column]).join(
        broadcast_if_small(dictionary), column, "left"
    )


def upsert_articles(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the catalogue by ``news_id``, replacing matching rows."""
    return catalogue.join(updates, "news_id", "left_anti").unionByName(updates)


def with_upsert_status(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Add a ``status`` column to ``updates``: "inserted", "updated" or "unchanged"."""
    row_struct = struct(*catalogue.columns)
    status = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored").eqNullSafe(row_struct), "unchanged")
        .otherwise("updated")
    )
    existing_df = catalogue.select("news_id", row_struct.alias("stored"))
    return (
        updates.join(existing_df, "news_id", "left")
        .withColumn("status", status)
        .drop("stored")
    )
