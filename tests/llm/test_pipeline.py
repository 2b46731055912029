"""Test that each pipeline stage is applied and the final stage encodes exactly the remaining documents."""

from collections import Counter

import pytest

import corpus_pipeline
from newsloom.llm import jobs
from newsloom.llm.simhash import group_near_duplicates
from newsloom.runtime import materialize_as_parquet
from tests.llm.corpus import table, sort_rows


def _stage_results(spark, docs_df):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_as_parquet(stage(spark, results[-1], "")))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results


def _words(rows):
    return sum(len(row.text.encode().split()) for row in rows)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, word_tokenizer):
    results = _stage_results(spark, jobs.documents(spark, sample_dir))
    raw, identified, deduplicated, mixed, encoded = (
        result.collect() for result in results
    )
    assert set(mixed) <= set(deduplicated) < set(identified) <= set(raw)
    assert len(identified) >= 0.98 * len(raw)
    component_ids = {
        row.component_id for row in group_near_duplicates(results[1]).collect()
    }
    assert sorted(row.doc_id for row in deduplicated) == sorted(component_ids)
    assert max(Counter(mixed).values()) == 2
    assert _words(mixed) == pytest.approx(1.5 * _words(deduplicated), rel=0.02)
    expected = sort_rows((row.doc_id, word_tokenizer.ids(row.text)) for row in mixed)
    assert sort_rows((row.doc_id, row.ids) for row in encoded) == expected
    assert sort_rows(corpus_pipeline.run(spark, sample_dir).collect()) == sort_rows(
        encoded
    )


def test_language_filter_keeps_long_monolingual_documents(
    spark, sample_dir, long_texts
):
    # These three languages have similarly sized dictionaries, so dictionary size does not bias the prediction.
    long_docs_df = table(
        spark, [(-3, long_texts["de"]), (-2, long_texts["es"]), (-1, long_texts["fr"])]
    )
    docs_df = (
        jobs.documents(spark, sample_dir)
        .filter("lang != 'en'")
        .select(long_docs_df.columns)
        .union(long_docs_df)
    )
    identified_df = corpus_pipeline.keep_identified_languages(
        spark, docs_df, ""
    ).filter("doc_id < 0")
    assert sorted((row.doc_id, len(row.text)) for row in identified_df.collect()) == [
        (doc_id, 10**6) for doc_id in (-3, -2, -1)
    ]


@pytest.mark.parametrize(("place", "rows"), [(0, 11), (1, 11), (3, 15)])
def test_stage_handles_edge_case_rows_in_isolation(spark, odd_docs, place, rows):
    assert len(corpus_pipeline.STAGES[place][1](spark, odd_docs, "").collect()) == rows


def test_pipeline_handles_edge_case_rows_and_conflicting_column_names(spark, odd_docs):
    *_, mixed_df, encoded_df = _stage_results(spark, odd_docs)
    assert set(mixed_df.collect()) <= set(odd_docs.collect())
    assert encoded_df.count() == mixed_df.count() > 0


def test_handles_empty_input(spark, no_docs):
    assert _stage_results(spark, no_docs)[-1].collect() == []
