"""When the catalogue exceeds one block, results are unchanged and vectors are not shuffled once per reference."""

import numpy as np
import pyarrow as pa
import pytest

from newsloom.operators import blocks, knowledge, profiles, scoring
from newsloom.runtime import materialize
from tests.comparing import assert_same_rows
from tests.traffic import measure_shuffle_bytes

ARTICLES = 300
USERS = 300
READS = 20
DIM = 100
TERMS = 40


@pytest.fixture(scope="module")
def catalogue(spark):
    """Generate random features. Some articles have a zero vector, no terms or no entities."""
    rng = np.random.default_rng(0)
    term_counts = [TERMS * bool(i % 7) for i in range(ARTICLES)]
    columns = {
        "news_id": [f"N{i}" for i in range(ARTICLES)],
        "vector": [rng.normal(size=DIM) * bool(i % 9) for i in range(ARTICLES)],
        "entities": [
            [f"E{j}" for j in rng.permutation(30)[: i % 4]] for i in range(ARTICLES)
        ],
        "terms": [
            np.sort(rng.permutation(60)[:num_terms]).astype(np.int32)
            for num_terms in term_counts
        ],
        "weights": [rng.normal(1, size=num_terms).clip(0) for num_terms in term_counts],
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


@pytest.fixture(scope="module")
def requests(spark):
    """Generate random requests with duplicate and unknown IDs. Some lists are empty or contain only unknown IDs."""
    sampled_ids = np.random.default_rng(1).integers(0, ARTICLES + 20, (USERS, 2, READS))
    rows = [
        (f"U{i}", *([f"N{j}" for j in ids] for ids in id_lists))
        for i, id_lists in enumerate(sampled_ids)
    ]
    rows += [
        ("new", [], ["N1"]),
        ("stranger", ["unknown"], ["N1"]),
        ("idle", ["N1"], []),
        (None, ["N0"], ["N2"]),
    ]
    return materialize(
        spark.createDataFrame(
            rows, "user_id string, history array<string>, candidates array<string>"
        )
    )


@pytest.fixture
def assert_scales(monkeypatch, request):
    """Assert that an operator returns the same result on the large-catalogue path, within a shuffle size limit."""

    def check(operator, max_shuffle_bytes):
        expected = operator().toArrow()
        request.getfixturevalue("without_broadcasts")
        monkeypatch.setattr(blocks, "FEATURE_BYTES_PER_BLOCK", 100_000)
        monkeypatch.setattr("newsloom.runtime.MAX_TASKS", 12)
        actual, shuffle_bytes = measure_shuffle_bytes(lambda: operator().toArrow())
        assert_same_rows(actual, expected)
        assert 0 < shuffle_bytes < max_shuffle_bytes

    return check


def test_score_candidates_does_not_shuffle_a_vector_per_reference(
    catalogue, requests, assert_scales
):
    components = ["tfidf", "entity", "knowledge"]
    text_vectors = catalogue.select("news_id", "terms", "weights").filter(
        "news_id <> 'N5'"
    )
    features = scoring.prepare_features(
        components, text_vectors, catalogue.drop("terms", "weights")
    )
    assert_scales(
        lambda: scoring.score_candidates(requests, features, components),
        USERS * READS * DIM * 8 / 2,
    )


def test_build_entity_vectors_does_not_shuffle_an_embedding_per_mention(
    catalogue, requests, assert_scales
):
    embeddings = catalogue.selectExpr("news_id AS entity_id", "vector")
    entity_sets = requests.selectExpr(
        "user_id AS news_id", "7L AS line_no", "array_distinct(history) AS entities"
    )
    assert_scales(
        lambda: knowledge.build_entity_vectors(entity_sets, embeddings, DIM),
        USERS * READS * DIM * 8 / 3,
    )


def test_build_entity_profiles_does_not_shuffle_a_vector_per_read(
    catalogue, requests, assert_scales
):
    assert_scales(
        lambda: profiles.build_entity_profiles(requests, catalogue),
        USERS * READS * DIM * 8 / 2,
    )


def test_build_text_profiles_does_not_shuffle_a_vector_per_read(
    catalogue, requests, monkeypatch, assert_scales
):
    monkeypatch.setattr(profiles, "READS_PER_TASK", 500)
    assert_scales(
        lambda: profiles.build_text_profiles(requests, catalogue),
        USERS * READS * TERMS * 8 / 3,
    )


def test_score_pairs_does_not_shuffle_a_vector_per_pair(
    catalogue, requests, set_conf, assert_scales
):
    pairs = materialize(knowledge.count_consecutive_reads(requests))
    set_conf("spark.sql.shuffle.partitions", "40")
    assert_scales(
        lambda: knowledge.score_pairs(pairs, catalogue), USERS * READS * DIM * 8 / 2
    )


def test_requests_are_shuffled_into_blocks_only_once(catalogue, requests):
    _, baseline_bytes = measure_shuffle_bytes(
        requests.repartition(2, "user_id").toArrow
    )
    _, shuffle_bytes = measure_shuffle_bytes(
        scoring.score_component("knowledge", requests, catalogue).toArrow
    )
    assert 0 < shuffle_bytes < 1.3 * baseline_bytes


def test_features_are_not_shuffled_per_lane(
    catalogue, requests, monkeypatch, assert_scales
):
    monkeypatch.setattr(
        "newsloom.operators.slices.MENTIONS_PER_LANE", 2 * USERS * READS // 10
    )
    assert_scales(
        lambda: scoring.score_component("entity", requests, catalogue),
        3 * ARTICLES * DIM * 8,
    )


def test_partial_sums_are_merged_without_reshuffling_histories(
    spark, catalogue, requests, monkeypatch
):
    history_ids = np.random.default_rng(2).integers(0, ARTICLES + 1, (USERS, 200))
    rows = [
        (f"U{i}", [f"N{j}" for j in ids], ["N1", "unknown"])
        for i, ids in enumerate(history_ids)
    ]
    long_history_df = materialize(spark.createDataFrame(rows, requests.schema))
    expected = scoring.score_component("tfidf", long_history_df, catalogue).toArrow()

    monkeypatch.setattr(blocks, "FEATURE_BYTES_PER_BLOCK", 100_000)
    actual, shuffle_bytes = measure_shuffle_bytes(
        scoring.score_component("tfidf", long_history_df, catalogue).toArrow
    )
    assert_same_rows(actual, expected)
    assert 0 < shuffle_bytes < history_ids.size / 2
