"""Column expressions and helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to pass to Python by replacing invalid UTF-8 and converting null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def content_hash(value: Column | str) -> Column:
    """Return a 128-bit hash of a value, wide enough to make collisions negligible at any practical row count."""
    return struct(
        xxhash64(lit(1), value).alias("high"), xxhash64(lit(2), value).alias("low")
    )


def search_sorted(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    steps = lit([2**power for power in reversed(range(max_length.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda n, step: when(
            get(sorted_array, n + step - 1) <= value, n + step
        ).otherwise(n),
    )


def pack_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the columns nested by :func:`pack_row` and append ``added_cols``, replacing columns of the same name."""
    retained_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(df["row"][name].alias(name) for name in retained_cols),
        *(df[name] for name in added_cols)
    )
