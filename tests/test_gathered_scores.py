"""Scores grouped by request produce the same rankings as scores stored one row per candidate."""

import numpy as np
import pyarrow as pa
import pytest

from newsloom.operators import blending, blocks, scoring
from newsloom.runtime import materialize
from tests.comparing import assert_same_rows
from tests.traffic import measure_shuffle_bytes

ARTICLES, USERS, LENGTH = 60, 100, 15
NAMES = ["tfidf", "entity", "knowledge"]
KEYS = ["user_id", "clicks"]


@pytest.fixture(scope="module")
def catalogue(spark):
    """Generate random features. Some articles have a zero vector, no terms or no entities, causing tied scores."""
    rng = np.random.default_rng(0)
    indices = range(ARTICLES)
    columns = {
        "news_id": [f"N{i}" for i in indices],
        "vector": [rng.normal(size=20) * bool(i % 4) for i in indices],
        "entities": [[f"E{j}" for j in rng.permutation(9)[: i % 4]] for i in indices],
        "terms": [
            np.sort(rng.permutation(30)[: i % 7]).astype(np.int32) for i in indices
        ],
        "weights": [rng.random(i % 7) for i in indices],
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


@pytest.fixture(scope="module")
def requests(spark):
    """Generate random requests, including duplicate and unknown IDs, empty lists and a null user ID."""
    sampled_ids = np.random.default_rng(1).integers(0, ARTICLES + 5, (USERS, 3, LENGTH))
    rows = [
        (f"U{i}", *([f"N{j}" for j in ids] for ids in id_lists))
        for i, id_lists in enumerate(sampled_ids)
    ]
    rows += [
        ("new", [], ["N1", "N2"], ["N1"]),
        ("idle", ["N1"], [], []),
        (None, ["N1"], ["N2"], ["N2"]),
    ]
    schema = "user_id string, history array<string>, candidates array<string>, clicks array<string>"
    return materialize(spark.createDataFrame(rows, schema))


@pytest.fixture(
    scope="module",
    params=[blocks.FEATURE_BYTES_PER_BLOCK, 10_000],
    ids=["blocks", "slices"],
)
def forms(catalogue, requests, request):
    """Return the same scores in two layouts: one row per candidate, and grouped by request with clicks."""
    features = scoring.prepare_features(NAMES, catalogue)
    flat_df = materialize(scoring.score_candidates(requests, features, NAMES))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "FEATURE_BYTES_PER_BLOCK", request.param)
        return flat_df, materialize(
            scoring.score_candidates(requests, features, NAMES, KEYS, gathered=True)
        )


def assert_same_without_shuffle(score_dfs, operator):
    actual, shuffle_bytes = measure_shuffle_bytes(operator(score_dfs[1]).toArrow)
    assert_same_rows(actual, operator(score_dfs[0]).toArrow())
    assert len(actual) > 0 and shuffle_bytes == 0


def test_grouped_scores_are_ranked_without_shuffle(forms):
    assert_same_without_shuffle(
        forms, lambda scores: blending.rank_blend(blending.rescale_components(scores))
    )
    assert_same_without_shuffle(
        forms, lambda scores: blending.rank_component(scores, "entity")
    )


def test_als_scores_apply_to_candidates_without_content_scores(forms, requests):
    pairs_df = requests.filter("user_id IS NOT NULL").selectExpr(
        "user_id", "explode(candidates || clicks) AS news_id"
    )
    als_df = (
        pairs_df.distinct()
        .selectExpr("*", "double(hash(user_id, news_id) % 9) AS als")
        .filter("als <> 0")
    )
    expected, actual = (
        blending.rank_blend(blending.rescale_components(df, als_df)).toArrow()
        for df in forms
    )
    assert actual["tfidf"].null_count > 0 and actual["als"].null_count > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "block_bytes", [blocks.FEATURE_BYTES_PER_BLOCK, 10_000], ids=["blocks", "slices"]
)
def test_text_variants_rank_the_same_scored_jointly_or_separately(
    catalogue, requests, monkeypatch, block_bytes
):
    truncated_df = catalogue.selectExpr(
        "news_id", "slice(terms, 1, 2) AS terms", "slice(weights, 1, 2) AS weights"
    )
    variants = {"whole": catalogue, "shorter": truncated_df}
    separate_scores = {
        name: scoring.score_component("tfidf", requests, df)
        for name, df in variants.items()
    }
    monkeypatch.setattr(blocks, "FEATURE_BYTES_PER_BLOCK", block_bytes)
    joint_scores = materialize(scoring.score_text_variants(requests, variants, KEYS))
    for name, scores in separate_scores.items():
        actual = blending.rank_component(
            joint_scores.filter(joint_scores.variant == name), "tfidf"
        )
        assert_same_rows(
            actual.toArrow(), blending.rank_component(scores, "tfidf").toArrow()
        )
