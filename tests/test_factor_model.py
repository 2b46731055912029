"""Validate the factor model and its downstream jobs against NumPy and by their accuracy on held-out rows."""

import numpy as np
import pandas as pd
import pytest

from newsloom.operators import factors
from newsloom.operators.ratings import prepare_ratings, split_interactions
from newsloom.plans import steps
from newsloom.sources.dataset import Dataset
from tests.comparing import run_in_duckdb


def _vectors(factors_pdf, key):
    return pd.DataFrame(
        np.stack(factors_pdf.factors).astype(float), index=factors_pdf[key]
    )


def _assert_users_are_optimal(user_factors, article_factors, train_pdf):
    for user_id, user_ratings in train_pdf.groupby("user_id"):
        x = article_factors.loc[user_ratings.news_id].to_numpy()
        expected = np.linalg.solve(
            x.T @ x + 0.1 * len(user_ratings) * np.eye(10), x.T @ user_ratings.rating
        )
        assert user_factors.loc[user_id].to_numpy() == pytest.approx(expected, abs=1e-5)


def _sorted_rows(pdf, columns):
    return sorted(pdf[list(columns)].itertuples(index=False, name=None))


def test_split_is_independent_of_partitioning(spark, awkward_dir):
    interactions = steps.load_interactions(Dataset(spark, awkward_dir))
    expected, actual = (
        sorted(split_interactions(interactions.repartition(n)).collect())
        for n in (1, 5)
    )
    assert expected == actual


def test_model_with_skewed_user_is_exact_and_independent_of_partitioning(
    spark, set_conf, request
):
    rng = np.random.default_rng(0)
    ids = {
        "user_id": rng.integers(-30, 30, 2000).clip(0),
        "news_id": rng.integers(0, 40, 2000),
    }
    pdf = (
        pd.DataFrame(ids)
        .astype(str)
        .assign(label=rng.integers(0, 2, 2000), impression_id=range(2000), pos=1)
    )

    def fit_model(num_partitions):
        split_df = split_interactions(
            spark.createDataFrame(pdf).repartition(num_partitions), train_share=1.0
        )
        model = factors.fit_factors(
            prepare_ratings(split_df), factors.ALSSettings(iterations=3)
        )
        factor_dfs = {"user_id": model.users, "news_id": model.articles}
        return [
            _vectors(df.toPandas(), key).sort_index() for key, df in factor_dfs.items()
        ]

    baseline_factors = fit_model(1)
    _assert_users_are_optimal(*baseline_factors, pdf.assign(rating=pdf.label))
    request.getfixturevalue("without_broadcasts")
    set_conf("spark.sql.shuffle.partitions", "5")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for expected, actual in zip(baseline_factors, fit_model(7)):
        pd.testing.assert_frame_equal(expected, actual, atol=1e-6)


@pytest.fixture(scope="module")
def offers(sample_dir):
    """Return each user's distinct candidates in order, with their labels and the original list length."""
    requests = run_in_duckdb("user_requests", sample_dir).to_pandas()
    pdf = (
        requests.assign(offered=requests.candidates.map(len))
        .explode(["candidates", "labels"])
        .dropna()
    )
    pdf = pdf.rename(
        columns={"candidates": "news_id", "labels": "label"}
    ).drop_duplicates(["user_id", "news_id"])
    return pdf[["user_id", "news_id", "label", "offered"]].reset_index(drop=True)


def _rank_per_user(scores_pdf):
    sorted_pdf = scores_pdf.sort_values("score", ascending=False, kind="stable")
    return sorted_pdf.assign(rank=sorted_pdf.groupby("user_id").cumcount() + 1)
