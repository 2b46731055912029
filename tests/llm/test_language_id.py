"""Test language identification accuracy on held-out documents and its handling of ambiguous text."""

import zlib
from itertools import permutations

import pytest

from newsloom.llm import jobs
from newsloom.llm.language_id import (
    LanguageModel,
    drop_unidentified,
    fit_language_model,
    with_language,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table, sort_rows


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return jobs.documents(spark, sample_dir)


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(
    spark, sample, sample_dir
):
    predictions = (
        jobs.identify_languages(spark, sample_dir).join(sample, "doc_id").toPandas()
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97
    assert held_out.rejected.mean() <= 0.02
    assert len(predictions) == sample.count() and predictions.score.between(0, 1).all()


def test_predicts_dominant_language_despite_foreign_language_prefix(
    spark, sample, long_texts
):
    # Synthetic mixed-language documents, sized as (prefix length, body length) in characters.
    lengths = [(30_000, 270_000), (30_000, 90_000), (8_000, 22_000)]
    rows = [
        (
            prefix_len + body_len,
            f"{long_texts[prefix_lang][:prefix_len]} {long_texts[body_lang][:body_len]}",
            body_lang,
        )
        for prefix_len, body_len in lengths
        for prefix_lang, body_lang in permutations(long_texts, 2)
    ]
    predictions = (
        with_language(table(spark, rows), fit_language_model(sample))
        .drop("text")
        .collect()
    )
    assert len(predictions) == 36
    assert [
        row for row in predictions if row.lang_pred != row.lang or row.rejected
    ] == []


def test_model_is_size_bounded_and_independent_of_partitioning(sample):
    model, repartitioned_model = (
        fit_language_model(
            sample.repartition(n), sample_documents=20, dictionary_bytes=3000
        )
        for n in (1, 5)
    )
    assert model == repartitioned_model
    assert list(model.dictionaries) == ["de", "en", "es", "fr"]
    assert all(
        2900 < len(dictionary) <= 3000 for dictionary in model.dictionaries.values()
    )


def test_dictionary_excludes_foreign_language_boilerplate(spark):
    rows = [(n, "the house", "en") for n in range(4)] + [
        (n, "das haus", "de") for n in range(4, 8)
    ]
    model = fit_language_model(
        table(
            spark, [*rows, (8, "das, the", "de"), (9, "unlabelled"), (10, "42", "xx")]
        )
    )
    assert model.dictionaries["de"] == b"haus das"
    assert list(model.dictionaries) == ["de", "en"]


def test_tie_predicts_first_language_alphabetically_and_is_rejected(spark):
    model = LanguageModel(
        {"b": generate_text(1).encode(), "a": generate_text(1).encode()}
    )
    assert with_language(table(spark, [(1, generate_text(2))]), model).first()[4:] == (
        "a",
        0.0,
        True,
    )


def test_handles_edge_case_rows(odd_docs):
    model = fit_language_model(odd_docs)
    actual = (
        with_language(odd_docs, model)
        .select("doc_id", "lang_pred", "score", "rejected")
        .collect()
    )
    ids_without_letters = (1, 2, 3, 5)
    expected = (
        (
            row[0],
            *(
                ("und", 0.0, True)
                if row[0] in ids_without_letters
                else ("en", 1.0, False)
            ),
        )
        for row in EDGE_CASE_ROWS
    )
    assert sort_rows(actual) == sort_rows(expected)
    expected_identified = (
        row for row in odd_docs.collect() if row.doc_id not in ids_without_letters
    )
    assert sort_rows(drop_unidentified(odd_docs, model).collect()) == sort_rows(
        expected_identified
    )


def test_empty_training_set_rejects_all_documents(no_docs, odd_docs):
    model = fit_language_model(no_docs)
    assert with_language(no_docs, model).collect() == []
    assert set(
        with_language(odd_docs, model).select("lang_pred", "rejected").collect()
    ) == {("und", True)}
