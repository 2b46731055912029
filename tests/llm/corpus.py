"""Small edge-case corpora and brute-force reference helpers shared across tests. All text is synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

_FUNCTION_WORDS = "the of and to in is".split()
_SYLLABLES = "ba lo mi ter son val ug ri pen dor".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate text that mixes random pseudowords with English function words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, edits: int = 1) -> str:
    """Return ``text`` after ``edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", "en", "a"),
    (4, "One", "en", None),
    (5, "?! 123", None, "b"),
    (6, "ÉCOLE Straße İΣ 日本語 😀 <|endoftext|> it's", "en", "é"),
    (7, generate_text(7, 30_000), "en", "a"),
    (8, generate_text(8), "en", "b"),
    (8, generate_text(8), "en", "b"),
    (9, generate_text(9), "en", "b"),
    (9, generate_text(10), "en", "B"),
    (None, generate_text(11), "en", "a"),
    (None, generate_text(8), None, "a"),
    (-(2**62) - 1, "x" * 3000, "en", ""),
    (2**62 + 1, generate_text(12), "en", "b"),
]


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text and optional language and source."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically for comparison, preserving duplicates."""
    return sorted(map(tuple, rows), key=repr)


def min_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. ``has_edge`` tests a pair of row indices."""
    components = [{row_idx} for row_idx in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if components[i] is not components[j] and has_edge(i, j):
            merged = components[i] | components[j]
            for row_idx in merged:
                components[row_idx] = merged
    return [
        min(
            (ids[row_idx] for row_idx in component if ids[row_idx] is not None),
            default=None,
        )
        for component in components
    ]
