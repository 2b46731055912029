"""Tests that computing an article's term weights shuffles the term IDs only once."""

import pytest
from pyspark.sql.functions import col, expr

from newsloom.operators.vocabulary import fit_vocabulary, compute_term_weights
from newsloom.runtime import materialize
from tests.traffic import measure_shuffle_bytes

ARTICLES, TERMS = 500, 40


def test_shuffle_bytes_per_term_are_bounded(spark):
    terms_col = expr(
        f"transform(sequence(1, {TERMS}), i -> concat('word', pmod(xxhash64(id, i), 300))) AS terms"
    )
    df = materialize(
        spark.range(ARTICLES).select(
            col("id").cast("string").alias("news_id"), terms_col
        )
    )
    weights, shuffle_bytes = measure_shuffle_bytes(
        compute_term_weights(df, materialize(fit_vocabulary(df))).toArrow
    )
    assert weights["tf"].to_numpy().sum() == ARTICLES * TERMS
    assert (weights["weight"].to_numpy() ** 2).sum() == pytest.approx(ARTICLES)
    assert 0 < shuffle_bytes < ARTICLES * TERMS * 8
