"""Test user sampling and approximate audience statistics."""

from collections import Counter

import numpy as np
import pandas as pd

from newsloom.operators.requests import sample_users
from tests.comparing import run_in_duckdb


def test_demo_user_eligibility_uses_first_impression(on_sample, sample_dir):
    impressions = (
        run_in_duckdb("parsed_log", sample_dir).to_pandas().sort_values("impression_id")
    )
    history_lengths = (
        impressions.drop_duplicates("user_id").set_index("user_id").history.map(len)
    )
    sampled_users = on_sample("sample_demo_users")
    assert sampled_users.user_id.nunique() == len(sampled_users) == 5
    assert (
        sampled_users.history_count.tolist()
        == history_lengths[sampled_users.user_id].tolist()
    )
    assert sampled_users.history_count.min() >= 3


def test_user_sampling_is_not_biased_by_impression_count(spark):
    rows = [(impression_id, "busy", "a b c") for impression_id in range(10, 200)]
    rows += [
        (1, "one", "a b c"),
        (2, "other", "a a a a"),
        (3, "late", "a  b"),
        (4, "late", "a b c"),
        (5, "none", None),
    ]
    impressions_df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["impression_id", "user_id", "history"])
    )
    assert sorted(sample_users(impressions_df).collect()) == [
        ("busy", 3),
        ("one", 3),
        ("other", 4),
    ]
    selection_counts = Counter(
        sample_users(impressions_df, count=1, seed=seed).first().user_id
        for seed in range(12)
    )
    assert set(selection_counts) == {"busy", "one", "other"}


def test_audience_estimates_are_within_tolerance(on_sample, sample_dir):
    categories = (
        run_in_duckdb("catalogue", sample_dir).to_pandas().set_index("news_id").category
    )
    interactions = run_in_duckdb("build_interactions", sample_dir).to_pandas()
    by_category = interactions.assign(
        clicker=interactions.user_id.where(interactions.label == 1)
    ).groupby(interactions.news_id.map(categories).fillna("unknown"))
    actual = on_sample("approx_audience_statistics").set_index("category").sort_index()
    assert actual.interactions.to_dict() == by_category.size().to_dict()
    assert actual.positives.to_dict() == by_category.label.sum().to_dict()
    exact_counts = by_category[["user_id", "clicker", "news_id"]].nunique().to_numpy()
    assert (
        abs(actual[["users", "clicking_users", "articles"]].to_numpy() - exact_counts)
        <= np.maximum(0.03 * exact_counts, 1)
    ).all()
