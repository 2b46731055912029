"""Prediction and error evaluation avoid shuffling factors with every row when they can be broadcast."""

import pytest
from pyspark.sql.functions import array, col, explode, lit, pmod, transform, xxhash64

from newsloom import runtime
from newsloom.operators import factors, least_squares
from newsloom.operators.ordering import rank_by_score
from newsloom.operators.ratings import prepare_ratings, split_interactions
from tests.traffic import measure_shuffle_bytes

IDS, ROWS = 2000, 40_000
SETTINGS = factors.ALSSettings(rank=20, iterations=2)


@pytest.fixture(scope="module")
def ratings(spark):
    """Generate ratings from random clicks distributed uniformly across users and articles."""
    cardinalities = {"user_id": IDS, "news_id": IDS, "label": 2}
    random_cols = (
        pmod(xxhash64(lit(name), "id"), lit(n)).alias(name)
        for name, n in cardinalities.items()
    )
    df = spark.range(ROWS).select(
        col("id").alias("impression_id"), lit(1).alias("pos"), *random_cols
    )
    interactions = df.withColumns(
        {name: col(name).cast("string") for name in ("user_id", "news_id")}
    )
    return prepare_ratings(split_interactions(interactions))


@pytest.mark.parametrize(
    "sizes", [(0, 2**40), (2**40, 0)], ids=["many articles", "many users"]
)
def test_broadcast_factors_are_not_shuffled_in_join_with_large_side(
    ratings, set_conf, sizes
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    model = factors.fit_factors(ratings, SETTINGS)
    assert sorted(map(runtime.fits_broadcast, sizes)) == [False, True]
    asymmetric_model = factors.FactorModel(
        model.users, model.articles, SETTINGS, *sizes
    )
    errors, shuffle_bytes = measure_shuffle_bytes(
        factors.compute_prediction_errors(asymmetric_model, ratings).first
    )
    assert errors.asDict() == pytest.approx(
        factors.compute_prediction_errors(model, ratings).first().asDict()
    )
    assert 0 < shuffle_bytes < ROWS * 4 * SETTINGS.rank / 2


def test_convergence_trace_does_not_shuffle_ratings_when_training_broadcasts(
    ratings, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", (4 * SETTINGS.rank + 64) * IDS)
    models = list(factors._numbered_models(ratings, SETTINGS))
    monkeypatch.setattr(factors, "_numbered_models", lambda *_: models)
    trace, shuffle_bytes = measure_shuffle_bytes(
        lambda: factors.trace_convergence(ratings, SETTINGS).collect()
    )
    assert [row.round_no for row in trace] == [1, 2]
    assert shuffle_bytes < ROWS


def test_building_training_blocks_shuffles_few_bytes_per_rating(ratings):
    id_maps = ratings.users, ratings.articles
    blocks, shuffle_bytes = measure_shuffle_bytes(
        lambda: least_squares._materialize_blocks(ratings.cells, ROWS, *id_maps)
    )
    assert blocks.select(explode("given")).distinct().count() == IDS
    assert shuffle_bytes < ROWS * 7


@pytest.mark.parametrize("scale", [1, 0], ids=["trained users", "all articles tie"])
def test_candidates_in_top_k_match_full_search(ratings, scale):
    model = factors.fit_factors(ratings, SETTINGS)
    user_factors = model.users.withColumn(
        "factors", transform("factors", lambda value: value * scale)
    )
    model = factors.FactorModel(
        user_factors, model.articles, SETTINGS, model.user_bytes, model.article_bytes
    )
    sampled_ids = array(
        *(pmod(xxhash64("user_id", lit(i)), lit(IDS)).cast("string") for i in range(20))
    )
    requests = user_factors.select("user_id", sampled_ids.alias("candidates"))
    expected = (
        model.recommend(requests)
        .join(requests, "user_id")
        .filter("array_contains(candidates, news_id)")
    )
    actual = (
        factors.rank_candidates_in_top_k(model, requests)
        .select("user_id", "news_id", "global_rank")
        .collect()
    )
    assert actual and sorted(actual) == sorted(
        expected.select("user_id", "news_id", "rank").collect()
    )


def test_large_model_predictions_are_ranked_without_extra_shuffle(ratings, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    users, articles = (
        least_squares.init_random_factors(ids, SETTINGS.rank, 0)
        for ids in (ratings.users, ratings.articles)
    )
    model = factors.FactorModel(users, articles, SETTINGS, 2**40, 2**40)
    scores_df = model.with_factors(
        ratings.cells, "user_idx", "news_idx"
    ).withColumnRenamed("prediction", "score")
    ranked_df = rank_by_score(scores_df, ["user_idx"], k=None, ties="news_idx")
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (scores_df, ranked_df)
    ]
    assert plans[1].count("Exchange") == plans[0].count("Exchange")
