"""Tests that blocked ALS matches a direct solution of the normal equations without shuffling those equations."""

import numpy as np
import pandas as pd
import pytest

from newsloom.operators import least_squares
from newsloom.operators.ratings import prepare_ratings, split_interactions
from tests.traffic import measure_shuffle_bytes

RANK, REG, SEED = 10, 0.1, 1


@pytest.fixture(scope="module")
def ratings(spark):
    """Build ratings from skewed random clicks: one user has about half the rows and one article about a third."""
    rng = np.random.default_rng(0)
    ids = {
        "user_id": rng.integers(-60, 60, 1500).clip(0),
        "news_id": rng.integers(-40, 80, 1500).clip(0),
    }
    pdf = (
        pd.DataFrame(ids)
        .astype(str)
        .assign(label=rng.integers(0, 2, 1500), impression_id=range(1500), pos=1)
    )
    return prepare_ratings(split_interactions(spark.createDataFrame(pdf)))


def _expected_factors(ratings_pdf, solve_col, fixed_col, fixed_factors):
    expected = {}
    for idx, group in ratings_pdf.groupby(solve_col):
        design_matrix = np.array(
            [fixed_factors[fixed_idx] for fixed_idx in group[fixed_col]]
        )
        lhs = design_matrix.T @ (
            design_matrix * group.n.to_numpy()[:, None]
        ) + REG * group.n.sum() * np.eye(RANK)
        expected[idx] = pytest.approx(
            np.linalg.solve(lhs, design_matrix.T @ group.clicks).tolist(), abs=1e-6
        )
    return expected


def test_als_iteration_does_not_shuffle_when_factors_are_broadcast(ratings):
    iterations = least_squares.iterate_als(ratings, RANK, REG, SEED)
    next(iterations)
    assert measure_shuffle_bytes(lambda: next(iterations))[1] == 0


@pytest.mark.parametrize("broadcast", [True, False])
def test_factors_match_normal_equations_for_regular_and_skewed_ids(
    ratings, monkeypatch, set_conf, request, broadcast
):
    monkeypatch.setattr(least_squares, "CELLS_PER_BLOCK", 50)
    monkeypatch.setattr("newsloom.runtime.MAX_TASKS", 3)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    initial_factors = dict(
        least_squares.init_random_factors(ratings.users, RANK, SEED).collect()
    )
    user_factors, article_factors = (
        df.collect() for df in next(least_squares.iterate_als(ratings, RANK, REG, SEED))
    )
    train_pdf = ratings.cells.where("train").toPandas()
    assert (len(user_factors), len(article_factors)) == (
        train_pdf.user_idx.nunique(),
        train_pdf.news_idx.nunique(),
    )
    assert dict(article_factors) == _expected_factors(
        train_pdf, "news_idx", "user_idx", initial_factors
    )
    assert dict(user_factors) == _expected_factors(
        train_pdf, "user_idx", "news_idx", dict(article_factors)
    )
