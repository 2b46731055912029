"""Test prefix token counts against encoding each prefix independently."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, explode, lit

from newsloom.llm import jobs, token_counts
from newsloom.llm.kernels.prefix_counts import count_prefix_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table, sort_rows


def _prefix_token_counts(tokenizer, texts):
    batches = count_prefix_tokens(
        tokenizer.vocabulary, iter([pa.array(texts, pa.string())])
    )
    return [counts for batch in batches for counts in batch.to_pylist()]


def _expected_prefix_counts(tokenizer, text):
    return [len(tokenizer.ids(text[: end + 1])) for end in range(len(text))]


def test_prefix_counts_match_independently_encoded_prefixes(tokenizer, tricky_texts):
    texts = [
        *tricky_texts,
        generate_text(1),
        "Unbelievably, they're internationalizing.\nÜber  naïve cafés",
    ]
    expected = [_expected_prefix_counts(tokenizer, text) for text in texts]
    assert any(current < previous for previous, current in pairwise(expected[-1]))
    assert _prefix_token_counts(tokenizer, texts) == expected


@settings(max_examples=100, deadline=None, database=None)
@given(texts=strategies.lists(strategies.text(max_size=60), max_size=4))
def test_prefix_counts_match_reference_for_arbitrary_unicode(
    word_tokenizer, byte_tokenizer, texts
):
    for tokenizer in (word_tokenizer, byte_tokenizer):
        assert _prefix_token_counts(tokenizer, texts) == [
            _expected_prefix_counts(tokenizer, text) for text in texts
        ]


def test_persisted_prefix_counts_support_any_token_budget(
    spark, word_tokenizer, tmp_path
):
    docs_df = table(
        spark,
        enumerate(
            ["Unbelievably, they're <|endoftext|> internationalizing.", "龘", " ", None]
        ),
    )
    token_counts.with_prefix_counts(docs_df, word_tokenizer.vocabulary).write.parquet(
        f"{tmp_path}/counted"
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counted").withColumn(
        "n", explode(lit([*range(14), 100]))
    )
    limit_col = col("n")
    rows = counts_df.select(
        "text",
        limit_col,
        token_counts.truncate_to_tokens("text", limit_col),
        token_counts.tokens_in_prefix(limit_col),
    ).collect()
    for text, limit, truncated, num_tokens in rows:
        prefixes = [(text or "")[:end] for end in range(len(text or "") + 1)]
        assert truncated == max(
            (prefix for prefix in prefixes if len(word_tokenizer.ids(prefix)) <= limit),
            key=len,
        )
        assert num_tokens == len(word_tokenizer.ids((text or "")[:limit]))


def test_job_counts_tokens_in_edge_case_rows(spark, odd_dir, word_tokenizer):
    expected_counts = [
        (doc_id, len((text or "").encode()), len(word_tokenizer.ids(text)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    actual = jobs.count_tokens(spark, odd_dir).drop("chars_within_limit").collect()
    assert sort_rows(actual) == sort_rows(
        (*row, row[2] > 2048) for row in expected_counts
    )


def test_handles_empty_input(no_docs, word_tokenizer):
    assert (
        token_counts.with_prefix_counts(no_docs, word_tokenizer.vocabulary).collect()
        == []
    )
