"""Test column expressions against hand-computed values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from newsloom.functions import entities, impressions, metrics, text, vectors
from newsloom.operators.blending import Weights, min_max_scale
from newsloom.operators.hashed_text import tokenize
from newsloom.operators.vocabulary import extract_article_terms


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1, numPartitions=1).select(column).first()[0]


def _article(spark, title):
    return spark.sql(
        "SELECT 'N1' AS news_id, ? AS title, string(NULL) AS abstract", [title]
    )


def test_dcg_discounts_gain_by_rank(value):
    assert value(metrics.dcg_at(lit([1, 0, 1, 0, 1]), 3)) == pytest.approx(1.5)
    assert value(metrics.dcg_at(lit([3, 0, 2]), 3)) == pytest.approx(4.0)


@pytest.mark.parametrize(
    ("relevances", "k", "expected"),
    [
        ([1, 0, 1, 0, 1], 3, 0.703918),
        ([1, 1, 1, 0, 0], 3, 1),
        ([1, 0, 1, 0], 2, 0.613147),
        ([1, 0, 1, 0], 4, 0.919721),
        ([0, 0], 2, 0),
    ],
)
def test_ndcg_normalizes_by_ideal_ranking_of_same_list(value, relevances, k, expected):
    assert value(metrics.ndcg_at(lit(relevances), k)) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    ("relevances", "expected"), [([1, 0, 0], 1), ([0, 1, 0], 0.5), ([0, 0, 0], 0)]
)
def test_reciprocal_rank(value, relevances, expected):
    assert value(metrics.reciprocal_rank(lit(relevances))) == expected


def test_precision_and_recall(value):
    relevances = lit([1, 1, 0, 1, 0])
    assert [value(metrics.precision_at(relevances, k)) for k in (0, 3, 5, 10)] == [
        0,
        2 / 3,
        3 / 5,
        3 / 10,
    ]
    assert [value(metrics.recall_at(relevances, lit(4), k)) for k in (3, 5)] == [
        2 / 4,
        3 / 4,
    ]
    assert value(metrics.recall_at(relevances, lit(0), 3)) == 0


def test_extract_article_ids_splits_on_last_hyphen(value):
    assert value(
        impressions.extract_article_ids(lit(" A-B-1  N5 N5-x N5-10 -1 N6-0 "))
    ) == ["A-B", "N6"]


def test_extract_clicked_ids_uses_last_label_per_article(value):
    assert value(impressions.extract_clicked_ids(lit("A-1 B-0 A-0 B-1 C-1 C-1"))) == [
        "B",
        "C",
    ]


@pytest.mark.parametrize(
    ("log_time", "expected"),
    [
        ("9/29/2024 9:05:08 PM", datetime(2024, 9, 29, 21)),
        ("09/29/2024 12:00:00 AM", datetime(2024, 9, 29, 0)),
        ("2/29/2024 12:59:59 PM", datetime(2024, 2, 29, 12)),
        ("2/29/2023 1:00:00 PM", None),
        ("9/29/2024 0:05:08 AM", None),
        ("2024-09-29 21:05:08", None),
    ],
)
def test_parse_impression_hour(value, log_time, expected):
    assert value(impressions.parse_impression_hour(lit(log_time))) == expected


def test_parse_impression_hour_ignores_session_time_zone(value, set_conf):
    set_conf("spark.sql.session.timeZone", "America/New_York")
    assert value(
        impressions.parse_impression_hour(lit("3/10/2024 2:30:00 AM"))
    ) == datetime(2024, 3, 10, 2)


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        ("The Café, open!", ["caf", "", "", "open"]),
        (" a  b", ["", "a", "", "b"]),
        ("", [""]),
        ("?!", []),
        ("HTTP://a.example", [""]),
        ("İs 📰5", ["i", "s", "", "5"]),
    ],
)
def test_hashed_model_tokenization(spark, raw, expected):
    assert tokenize(_article(spark, raw), ["the"]).first().tokens == expected


def test_bigrams_span_stop_words_and_punctuation(spark):
    terms = (
        extract_article_terms(_article(spark, "Été of the x, big_day"), ["of", "the"])
        .first()
        .terms
    )
    assert terms == ["été", "big_day", "été big_day"]


def test_clean_text(value):
    assert (
        value(text.clean_text(lit("Café-Bar, see http://a.example now!")))
        == "cafbar, see now!"
    )


@pytest.mark.parametrize(
    ("annotations", "expected"),
    [
        ('[{"WikidataId": "Q1"}, {"x": 1}, {"WikidataId": "Q2"}]', ["Q1", "Q2"]),
        ('[{"WikidataId": "Q1", "WikidataId": "Q2"}]', ["Q2"]),
        ('[{"WikidataId": "Q1"},]', []),
        ('[{"WikidataId": "Q1"}],[]', []),
        ('[{"WikidataId": "Q1"}]]', []),
        ("garbage", []),
    ],
)
def test_extract_entity_ids(value, annotations, expected):
    assert value(entities.extract_entity_ids(lit(annotations))) == expected


def test_l2_normalize_preserves_zero_vector(value):
    assert value(vectors.l2_normalize(lit([3.0, -4.0]))) == [0.6, -0.8]
    assert value(vectors.l2_normalize(lit([0.0, 0.0]))) == [0, 0]


def test_min_max_scale_handles_equal_and_extreme_scores(value):
    assert value(min_max_scale(lit(3.0), lit(3.0), lit(3.0))) == 1
    assert value(min_max_scale(lit(0.0), lit(-1.5e308), lit(1.5e308))) == 0.5


def test_normalized_weights_sum_to_one():
    assert Weights(5, 5, 6, 4).normalized() == Weights()
    with pytest.raises(ValueError, match="positive finite sum"):
        Weights(0, 0, 0, 0).normalized()
