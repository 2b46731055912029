"""Test spot signatures against reference sets of word tuples, and grouping against an all-pairs comparison."""

import base64
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, sequence

from newsloom.llm.kernels.batches import SLICE_BYTES
from newsloom.llm.kernels.spots import SpotSignatureExtractor
from newsloom.llm.spotsigs import (
    SpotSigsSettings,
    thresholded_jaccard,
    group_similar_documents,
    spot_signatures,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    min_component_ids,
    generate_text,
    table,
    sort_rows,
)


def _spots(text, settings=SpotSigsSettings()):
    words = re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower())
    anchor_mask = [word in settings.anchors for word in words]
    use_all_words = all(anchor_mask) or not any(anchor_mask)
    signatures, next_words = set(), []
    for word, is_anchor in zip(words[::-1], anchor_mask[::-1]):
        if is_anchor or use_all_words:
            signatures.add(
                (
                    word,
                    *next_words[settings.spot_distance - 1 :: settings.spot_distance],
                )
            )
        if not is_anchor or use_all_words:
            next_words = [word, *next_words][
                : settings.chain_length * settings.spot_distance
            ]
    return signatures or {text or ""}


def _expected_groups(rows, threshold):
    signatures = [_spots(row[1]) for row in rows]
    ids = [row[0] for row in rows]
    component_ids = min_component_ids(
        ids,
        lambda i, j: len(signatures[i] & signatures[j])
        / len(signatures[i] | signatures[j])
        >= threshold,
    )
    return sort_rows(zip(ids, map(len, signatures), component_ids))


@pytest.mark.parametrize(
    "settings",
    [
        SpotSigsSettings(),
        SpotSigsSettings(("the", "is"), chain_length=2, spot_distance=2),
    ],
)
def test_signatures_match_word_chains_after_anchors(spark, settings):
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        replace_random_words(generate_text(8), 1, 5),
        "the of the",
        "no anchors here",
        "no anchors",
        "?",
    ]
    rows = (
        table(spark, enumerate(texts))
        .select(spot_signatures("text", settings).alias("spots"))
        .collect()
    )
    actual = [set(row.spots.signatures) for row in rows]
    expected = [_spots(text, settings) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    for i, j in combinations(range(len(texts)), 2):
        assert len(actual[i] & actual[j]) == len(expected[i] & expected[j])
    for (spots,) in rows:
        assert np.frombuffer(
            base64.b64decode(spots.fingerprint), "<i8"
        ).tolist() == sorted(set(spots.signatures))


def test_fingerprint_ignores_navigation_menus_case_and_punctuation(spark):
    article = "The " + generate_text(1) + " last three words"
    page_text = (
        f"Home | News | Login\n{article.upper().replace(' ', ', ')}!\nContact | Imprint"
    )
    fingerprints = (
        table(spark, enumerate([article, page_text]))
        .select(spot_signatures("text")["fingerprint"])
        .collect()
    )
    assert fingerprints[0] == fingerprints[1]


@pytest.mark.parametrize("threshold", [0, 0.3, 0.8, 1])
def test_jaccard_prunes_only_pairs_below_threshold(spark, threshold):
    sizes = [(first, second) for first in range(1, 41) for second in range(first, 41)]
    pairs_df = spark.createDataFrame(sizes, "first int, second int")
    actual = pairs_df.select(
        thresholded_jaccard(
            sequence(lit(1), "first"), sequence(lit(1), "second"), threshold
        )
    ).collect()
    assert [similarity for (similarity,) in actual] == [
        a / b if a / b >= threshold else 0 for a, b in sizes
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_groups_match_all_pairs_comparison(spark, without_broadcasts, threshold):
    boilerplate = generate_text(99, 60)
    texts = [
        replace_random_words(generate_text(n % 6, 90 + 7 * (n % 11)), n, edits=n % 7)
        for n in range(90)
    ]
    texts += [f"{boilerplate} {generate_text(100 + n, 3 * n)}" for n in range(30)] + [
        generate_text(0, 100)
    ] * 50
    rows = list(enumerate(texts[::-1]))
    assert sort_rows(
        group_similar_documents(table(spark, rows), threshold).collect()
    ) == _expected_groups(rows, threshold)


def test_handles_edge_case_rows(odd_docs):
    assert sort_rows(group_similar_documents(odd_docs).collect()) == _expected_groups(
        EDGE_CASE_ROWS, 0.8
    )


def test_handles_empty_input(no_docs):
    assert group_similar_documents(no_docs).collect() == []


def test_large_batch_signatures_are_yielded_in_size_bounded_slices():
    # The texts are synthetic.
    texts = pa.array(
        " ".join(f"the word{doc_id}x{position}" for position in range(doc_id % 7 * 500))
        for doc_id in range(200)
    )
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    extractor = SpotSignatureExtractor(SpotSigsSettings().anchors, 3, 1)
    slices = list(extractor.signed_slices([batch[:0], batch[:3], batch[3:]]))
    actual = pa.Table.from_batches(slices)
    assert (
        max(batch_slice.nbytes for batch_slice in slices)
        < SLICE_BYTES
        < actual.nbytes / 4
    )
    assert actual["doc_id"].to_pylist() == list(range(len(texts)))
    assert actual["signatures"].combine_chunks() == extractor.signatures(texts).field(
        "signatures"
    )
    assert len(extractor.signatures(texts[:0])) == 0
