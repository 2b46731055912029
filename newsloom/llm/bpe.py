"""Shuffle-free BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Each task concatenates the distinct words in its texts, indexes the positions of every token pair, and applies the
matching merges in rank order, each to all of its positions at once.
"""

import functools
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat_ws, sha2, size

from newsloom.llm.columns import pack_row, unpack_row, sanitize_text
from newsloom.llm.kernels.pair_index import decode, encode
from newsloom.llm.kernels.vocabulary import Vocabulary

_parsed = functools.lru_cache(maxsize=2)(Vocabulary)


def load_vocabulary(filename: str, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load a tokenizer file from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``). Executors don't need the file."""
    return _parsed(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
    )


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, without extra tokens, truncation or padding.

    Null text is treated as empty and produces no ids. Special token strings in the text are encoded as those tokens.
    When overlapping pairs have the same rank, the leftmost is merged.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from encode(vocabulary, texts)

    return docs.withColumn("ids", encode_udf(sanitize_text(text_col)))


def with_decoded_text(
    encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the token ids, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. A null array decodes to an empty string, null and
    unknown ids are skipped, and invalid byte sequences become U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from decode(vocabulary, id_lists)

    return encoded.withColumn("decoded", decode_udf(ids_col))


def with_round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`with_token_ids` and :func:`with_decoded_text` to use one Python worker instead of two."""

    @arrow_udf("struct<ids array<int>, decoded string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for ids in encode(vocabulary, texts):
                decoded = pa.concat_arrays(list(decode(vocabulary, ids)))
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return unpack_row(
        pack_row(docs, result=round_trip_udf(sanitize_text(text_col))).select(
            "row", "result.*"
        ),
        "ids",
        "decoded",
    )


def digest_columns() -> list[Column]:
    """Return ``n_tokens`` and SHA-256 digests of the space-joined decimal ids and decoded text, for comparing runs."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
