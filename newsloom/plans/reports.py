"""Jobs that evaluate and compare the library's own recommenders."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.operators import blending, classification, evaluation
from newsloom.operators.factors import rank_candidates_in_top_k
from newsloom.operators.ordering import deduplicate_by_key
from newsloom.operators.requests import parse_requests, eligible_requests
from newsloom.operators.scoring import score_component
from newsloom.plans import steps
from newsloom.plans.settings import DEFAULTS, Settings
from newsloom.plans.steps import CONTENT_MODELS
from newsloom.runtime import (
    run_in_parallel,
    materialize,
    materialize_as_parquet,
    summary_table,
)
from newsloom.sources.dataset import Dataset
from newsloom.sources.outputs import save_report

logger = logging.getLogger(__name__)

# Metrics averaged over fewer users than this are too noisy to report.
MIN_USERS = 10


def _report_on_served_users(
    recommendations: DataFrame,
    requests: DataFrame,
    models: Sequence[str],
    path: str,
    cutoffs: Sequence[int],
) -> DataFrame:
    """Save each model's metrics over the eligible users it serves. Warn about and omit models below ``MIN_USERS``."""
    user_metrics = evaluation.evaluate_model_lists(
        recommendations, eligible_requests(requests), models, cutoffs
    )
    report = save_report(
        evaluation.summarize_served(user_metrics).filter(col("users") >= MIN_USERS),
        path,
    )
    reported_models = {row.model for row in report.select("model").collect()}
    for model in models:
        if model not in reported_models:
            logger.warning(
                "%s is left out of the report: it serves fewer than %d users.",
                model,
                MIN_USERS,
            )
    return report


def content_evaluation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the three content recommenders on the users they can serve and save the report."""
    data = Dataset(spark, data_dir, output_dir)
    requests, scores = steps.content_scores(data, settings, gathered=True)
    path = f"{data.output}/reports/content_models"
    recommendations = blending.build_model_lists(scores, CONTENT_MODELS, settings.k)
    return _report_on_served_users(
        recommendations, requests, list(CONTENT_MODELS), path, settings.cutoffs
    )


def all_models_evaluation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate all five recommenders, including standalone ALS, on the users they can serve and save the report."""
    data = Dataset(spark, data_dir, output_dir)
    hybrid = steps.compute_hybrid_scores(data, settings, gathered=True)
    als_candidates = rank_candidates_in_top_k(
        hybrid.factors, hybrid.requests, settings.k
    )
    als_candidates = als_candidates.withColumnsRenamed({"rank": "pos", "score": "als"})
    recommendations = (
        blending.build_model_lists(hybrid.content, CONTENT_MODELS, settings.k)
        .unionByName(
            blending.build_blend_lists(
                hybrid.components, {"Hybrid": settings.weights}, settings.k
            )
        )
        .unionByName(
            blending.build_model_lists(als_candidates, {"ALS": "als"}, settings.k)
        )
    )
    path = f"{data.output}/reports/all_models"
    return _report_on_served_users(
        recommendations,
        hybrid.requests,
        [*CONTENT_MODELS, "Hybrid", "ALS"],
        path,
        settings.cutoffs,
    )


def dev_holdout_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the content recommenders and their blend on the held-out dev split and save the report."""
    data = Dataset(spark, data_dir, output_dir)
    requests, models = run_in_parallel(
        spark,
        lambda: steps.current_requests(data, "dev_behaviors"),
        lambda: steps.build_content_models(
            data, steps.extended_catalogue(data), settings
        ),
    )
    scores = materialize_as_parquet(
        models.score(requests, steps.KEYS_WITH_CLICKS, gathered=True)
    )
    blend_weights = {"Content-Blend": settings.weights}
    recommendations = blending.build_model_lists(
        scores, CONTENT_MODELS, settings.k
    ).unionByName(
        blending.build_blend_lists(
            blending.rescale_components(scores), blend_weights, settings.k
        )
    )
    user_metrics = evaluation.evaluate_model_lists(
        recommendations, requests, [*CONTENT_MODELS, *blend_weights], settings.cutoffs
    )
    report = evaluation.summarize_metrics(user_metrics, ["model"])
    return save_report(report, f"{data.output}/reports/dev_holdout")


def metrics_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each content recommender's metrics for cold-start, light and heavy users."""
    data = Dataset(spark, data_dir)
    (requests, scores), known_articles = run_in_parallel(
        spark, lambda: steps.content_scores(data), lambda: steps.article_lookup(data)
    )
    banded_requests = evaluation.with_history_band(requests, known_articles)
    user_metrics = evaluation.evaluate_model_lists(
        blending.build_model_lists(scores, CONTENT_MODELS),
        banded_requests,
        CONTENT_MODELS,
    )
    return evaluation.summarize_metrics(
        user_metrics, ["model", "band"], ["ndcg_10", "mrr"]
    )


def replay_all_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the knowledge-aware recommender on every logged impression, not just each user's latest."""
    data = Dataset(spark, data_dir)
    requests, features = run_in_parallel(
        spark,
        lambda: materialize(
            parse_requests(
                deduplicate_by_key(data.spread("behaviors"), "impression_id")
            )
        ),
        lambda: steps.entity_features(data),
    )
    scores = score_component(
        "knowledge",
        requests,
        features,
        keys=["impression_id", *steps.KEYS_WITH_CLICKS],
        gathered=True,
    )
    return evaluation.evaluate_impression_scores(scores, requests, "knowledge")


def _content_examples(data: Dataset) -> DataFrame:
    requests, scores = steps.content_scores(
        data, keys=steps.KEYS_WITH_CLICKS, gathered=True
    )
    return blending.unpivot_model_scores(
        classification.with_click_label(scores, requests), CONTENT_MODELS
    )


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each content recommender's AUC over all users' candidates from a score histogram."""
    auc_estimates = classification.estimate_auc(
        _content_examples(Dataset(spark, data_dir)), "model"
    )
    model_names = summary_table(
        spark, [(name,) for name in CONTENT_MODELS], "model string"
    )
    return model_names.join(auc_estimates, "model", "left").fillna(
        0, ["examples", "positives"]
    )


def content_classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save click prediction metrics for the content recommenders: exact AUC, accuracy, precision, recall and F1."""
    data = Dataset(spark, data_dir, output_dir)
    report = classification.classification_summary(_content_examples(data), "model")
    return save_report(report, f"{data.output}/reports/content_classification")


def content_coverage_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save catalogue coverage and recommendation uniqueness metrics for each content recommender."""
    data = Dataset(spark, data_dir, output_dir)
    _, scores = steps.content_scores(data, settings, gathered=True)
    recommendations = materialize(
        blending.build_model_lists(scores, CONTENT_MODELS, settings.k)
    )
    report = evaluation.compute_coverage_and_uniqueness(
        recommendations, data.table("news"), "model"
    )
    return save_report(report, f"{data.output}/reports/content_coverage")
