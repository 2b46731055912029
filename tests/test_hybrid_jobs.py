"""Validate jobs that depend on training against their source rankings and held-out clicks."""

from collections import defaultdict
from functools import partial

import numpy as np
import pandas as pd
import pytest
from newsloom.operators.learning import hill_climb
from newsloom.plans import reports, steps, tuning
from newsloom.runtime import run_in_parallel
from tests import awkward_data
from tests.comparing import assert_same_rows, run_in_duckdb


def _ndcg_per_request(rankings, requests):
    """Return NDCG@10 for each request, or 0 if the request has no ranking."""
    clicks = {row["user_id"]: row["clicks"] for row in requests}
    hit_ranks = defaultdict(list)
    for row in rankings[rankings["rank"] <= 10].itertuples():
        if row.news_id in clicks[row.user_id]:
            hit_ranks[row.user_id].append(row.rank)

    def dcg(ranks):
        return sum(1 / np.log2(rank + 1) for rank in ranks)

    return np.array(
        [
            dcg(hit_ranks[user]) / (dcg(range(1, len(hit_ranks[user]) + 1)) or 1)
            for user in clicks
        ]
    )


def _mean_ndcg(rankings, requests):
    return _ndcg_per_request(rankings, requests).mean()


def test_models_with_too_few_users_are_skipped_and_logged(
    spark, awkward_dir, monkeypatch, caplog
):
    monkeypatch.setattr(reports, "MIN_USERS", 1000)
    assert reports.content_evaluation_report(spark, awkward_dir).isEmpty()
    assert all(f"{model} is left out" in caplog.text for model in steps.CONTENT_MODELS)


def test_learned_weights_match_newtons_method(on_sample, sample_dir):
    labels = (
        run_in_duckdb("offers", sample_dir)
        .to_pandas()[["user_id", "news_id", "label"]]
        .drop_duplicates()
    )
    examples = (
        run_in_duckdb("components", sample_dir)
        .to_pandas()
        .merge(labels)
        .assign(intercept=1.0)
    )
    actual = on_sample("learned_blend_weights")
    x = examples[actual.term].to_numpy()
    penalty = np.diag(0.01 * (actual.term != "intercept"))
    weights = np.zeros(4)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (probs - examples.label) / len(x) + penalty @ weights
        weights -= np.linalg.solve(
            x.T * probs * (1 - probs) @ x / len(x) + penalty, gradient
        )
    assert actual.coefficient.tolist() == pytest.approx(weights, abs=2e-4)
    assert set(actual.examples) == {len(examples)}


def test_learned_ranker_has_no_dev_label_leakage(spark, awkward_dir, tmp_path):
    unclicked_rows = [
        (*row[:4], row[4] and row[4].replace("-1", "-0"))
        for row in awkward_data.DEV_BEHAVIORS
    ]
    for name, rows in {**awkward_data.TABLES, "dev_behaviors": unclicked_rows}.items():
        awkward_data.append_parquet_file(tmp_path, name, rows)
    jobs = (
        partial(tuning.learned_hybrid_ranker, spark, data_dir)
        for data_dir in (awkward_dir, str(tmp_path))
    )
    assert_same_rows(
        *(ranked_df.toArrow() for ranked_df in run_in_parallel(spark, *jobs))
    )


def test_approx_auc_of_content_models_is_close_to_exact(on_sample, sample_dir):
    actual = on_sample("approx_model_auc").set_index("model")
    for model, pdf in (
        run_in_duckdb("content_scores", sample_dir).to_pandas().groupby("model")
    ):
        positive_scores, negative_scores = (
            pdf.score[pdf.label == label].to_numpy() for label in (1, 0)
        )
        exact_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
        assert actual.loc[model].tolist() == [
            len(pdf),
            len(positive_scores),
            pytest.approx(exact_auc, abs=0.004),
        ]


def test_hill_climb_stops_at_first_local_maximum_and_evaluates_each_setting_once():
    evaluated = []

    def evaluate(settings):
        evaluated.extend(settings)
        return {weights: -abs(weights[0] - 6) for weights in settings}

    assert hill_climb((4, 3, 3), evaluate) == [
        ((4, 3, 3), -2),
        ((5, 3, 2), -1),
        ((6, 3, 1), 0),
    ]
    assert len(evaluated) == len(set(evaluated))
