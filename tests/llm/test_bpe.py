"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from newsloom.llm import bpe, jobs
from newsloom.llm.kernels import chunks, pair_index
from newsloom.llm.kernels.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows


def _encode_texts(vocabulary, texts, **options):
    batches = pair_index.encode(vocabulary, pa.array(texts, pa.string()), **options)
    return [ids for batch in batches for ids in batch.to_pylist()]


def test_edge_case_encoding_matches_reference_across_batch_sizes(
    tokenizer, tricky_texts, monkeypatch
):
    expected = [tokenizer.ids(text) for text in tricky_texts]
    assert _encode_texts(tokenizer.vocabulary, tricky_texts) == expected
    monkeypatch.setattr(chunks, "_CHUNKS_PER_OUTPUT", 20)
    assert (
        _encode_texts(tokenizer.vocabulary, tricky_texts, group_bytes=500) == expected
    )


@settings(max_examples=100, deadline=None, database=None)
@given(texts=strategies.lists(strategies.text(), max_size=5))
def test_encoding_matches_reference_for_arbitrary_unicode(
    word_tokenizer, byte_tokenizer, texts
):
    for tokenizer in (word_tokenizer, byte_tokenizer):
        assert _encode_texts(tokenizer.vocabulary, texts) == [
            tokenizer.ids(text) for text in texts
        ]


def test_encoding_matches_reference_for_characters_that_bypass_regex(tokenizer):
    fast_path_codepoints = np.flatnonzero(tokenizer.vocabulary.kinds <= chunks.DIGIT)
    text = "".join(
        f"a{character}{character}.{character} {character}1\n"
        for character in map(chr, fast_path_codepoints)
    )
    assert _encode_texts(tokenizer.vocabulary, [text]) == [tokenizer.ids(text)]


def test_encodes_very_long_words(tokenizer):
    texts = ["a" * 200_001, "thequick" * 20_000]
    assert _encode_texts(tokenizer.vocabulary, texts) == [
        tokenizer.ids(text) for text in texts
    ]


def test_byte_level_round_trip_preserves_text_and_other_columns(
    odd_docs, byte_tokenizer
):
    vocabulary = byte_tokenizer.vocabulary
    decoded_df = bpe.with_decoded_text(
        bpe.with_token_ids(odd_docs, vocabulary), vocabulary
    )
    assert decoded_df.columns == [*odd_docs.columns, "decoded"]
    assert [(row.doc_id, row.decoded) for row in decoded_df.collect()] == [
        (row[0], row[1] or "") for row in EDGE_CASE_ROWS
    ]
    round_trip_rows = bpe.with_round_trip(odd_docs, vocabulary).collect()
    assert [row.asDict() for row in round_trip_rows] == [
        row.asDict() for row in decoded_df.collect()
    ]


def test_decoding_matches_reference_for_arbitrary_ids(spark, tokenizer):
    id_lists = [
        *np.random.default_rng(0).integers(0, 400, (30, 12)).tolist(),
        [],
        [49406, 49407, 50256, 10**6],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -5]]], "ids array<int>"
    )
    actual = [
        row.decoded
        for row in bpe.with_decoded_text(ids_df, tokenizer.vocabulary).collect()
    ]
    assert actual == [
        *(tokenizer.library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "",
    ]


def test_replaces_invalid_utf8_bytes(spark, byte_tokenizer):
    # The input is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT string(X'6162FF63') AS text")
    assert bpe.with_token_ids(invalid_df, byte_tokenizer.vocabulary).select(
        "ids"
    ).first().ids == byte_tokenizer.ids("ab�c")


def test_handles_empty_input(no_docs, word_tokenizer):
    assert bpe.with_token_ids(no_docs, word_tokenizer.vocabulary).collect() == []


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (lambda spec: spec.update(normalizer={"type": "NFKC"}), "must split"),
        (lambda spec: spec["model"].update(dropout=0.1), "Only BPE"),
        (lambda spec: spec["model"]["merges"].reverse(), "one merge"),
    ],
)
def test_rejects_unsupported_tokenizer_config(byte_tokenizer, change, message):
    spec = json.loads(byte_tokenizer.library.to_str())
    change(spec)
    with pytest.raises(ValueError, match=message):
        Vocabulary(json.dumps(spec))


def test_job_hashes_token_ids_and_decoded_text(spark, odd_dir, word_tokenizer):
    def build_expected_row(doc_id, text, *_):
        ids = word_tokenizer.ids(text)
        hash_inputs = " ".join(map(str, ids)), word_tokenizer.library.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    assert sort_rows(jobs.encode_and_decode(spark, odd_dir).collect()) == sort_rows(
        build_expected_row(*row) for row in EDGE_CASE_ROWS
    )
