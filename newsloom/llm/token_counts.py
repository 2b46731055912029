"""Exact token counts for every prefix of a text, for length lookups and truncation without re-tokenising.

Truncating a text is not the same as truncating its tokens: the last word is encoded differently, and adding a
character can even lower the count. :func:`with_prefix_counts` adds an ordinary array column, so the counts can be
stored once and queried for any length or token budget in plain SQL.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    get,
    least,
    left,
    lit,
    pmod,
    reverse,
    size,
    transform,
    when,
)

from newsloom.llm.columns import sanitize_text
from newsloom.llm.kernels.prefix_counts import count_prefix_tokens
from newsloom.llm.kernels.vocabulary import Vocabulary


def with_prefix_counts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, where element i is the token count of the first i + 1 characters encoded on their own.

    Null or empty text yields an empty array. Runs in time linear in the text length and needs no shuffle.
    """

    @arrow_udf("array<int>")
    def prefix_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return count_prefix_tokens(vocabulary, batches)

    return docs.withColumn("prefix_tokens", prefix_tokens(sanitize_text(text_col)))


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, or of the whole text if it is shorter."""
    last_index = least(lit(num_chars), size("prefix_tokens")).cast("int") - 1
    return coalesce(get("prefix_tokens", last_index), lit(0)).cast("long")


def total_tokens() -> Column:
    """Return the token count of the whole text."""
    return tokens_in_prefix(size("prefix_tokens"))


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``max_tokens`` tokens."""
    length = size("prefix_tokens").cast("long")
    pos_from_end = array_position(
        reverse(transform("prefix_tokens", lambda count: count <= max_tokens)), True
    )
    return when(total_tokens() <= max_tokens, length).otherwise(
        pmod(-pos_from_end, length + 1)
    )


def truncate_to_tokens(text: Column | str, max_tokens: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``max_tokens`` tokens."""
    return left(sanitize_text(text), max_prefix_length(max_tokens).cast("int"))
