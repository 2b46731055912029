"""Expressions for building and cleaning article text and processing its tokens.

SQL's ``lower`` is avoided throughout because its first call in each JVM takes seconds to build Unicode tables.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    translate,
    trim,
)

from newsloom.functions.common import bind_once


def article_text() -> Column:
    """Concatenate the title and abstract with a space, skipping nulls."""
    return concat_ws(" ", "title", "abstract")


def clean_text(text: Column | str) -> Column:
    """Normalize text to lowercase ASCII, removing URLs and special characters but keeping basic punctuation."""
    without_urls = regexp_replace(coalesce(text, lit("")), r"(?U)http\S+", "")
    cleaned = regexp_replace(without_urls, r"(?U)[^a-zA-Z0-9\s.,!?]", "")
    normalized = trim(regexp_replace(cleaned, r"(?U)\s+", " "))
    return translate(normalized, string.ascii_uppercase, string.ascii_lowercase)


def remove_stop_words(words: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words, preserving the order and duplicates of the remaining words."""
    return (
        F.filter(words, lambda word: ~word.isin(*stop_words)) if stop_words else words
    )


def append_bigrams(words: Column) -> Column:
    """Return the words followed by their space-joined bigrams."""

    def add_bigrams(unigrams: Column) -> Column:
        next_words = F.slice(unigrams, 2, size(unigrams))
        return concat(
            unigrams,
            transform(
                next_words, lambda word, i: concat_ws(" ", get(unigrams, i), word)
            ),
        )

    return bind_once(words, add_bigrams)
