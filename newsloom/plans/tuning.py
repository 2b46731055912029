"""Hyperparameter tuning jobs for the blend weights and the text feature size.

Configurations are always evaluated on top-10 lists; ``settings`` affects only the underlying models.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.operators import blending, evaluation, hashed_text
from newsloom.operators.scoring import score_text_variants
from newsloom.plans import steps, tuning_steps
from newsloom.plans.settings import DEFAULTS, Settings
from newsloom.runtime import run_in_parallel, materialize
from newsloom.sources.dataset import Dataset

BUCKET_COUNTS = (1000, 5000, 20000)


def content_weight_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each weight configuration without ALS, matching how the blend behaves for new users."""
    data = Dataset(spark, data_dir)
    requests, scores = steps.content_scores(
        data, settings, steps.KEYS_WITH_CLICKS, gathered=True
    )
    components = blending.rescale_components(scores)
    user_metrics = tuning_steps.judge_weights(
        components, requests, tuning_steps.weights_to_try(data)
    )
    return evaluation.summarize_metrics(user_metrics, ["config_name"])


def hybrid_weight_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate each weight configuration of the four-component blend in one scoring pass and save the best."""
    data = Dataset(spark, data_dir, output_dir)
    hybrid = steps.compute_hybrid_scores(data, settings, gathered=True)
    return tuning_steps.sweep_weights(data, hybrid.components, hybrid.requests).report


def feature_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the number of hash buckets affects the text model's size and ranking quality."""
    data = Dataset(spark, data_dir)
    requests, texts, stop_words = run_in_parallel(
        spark,
        lambda: steps.current_requests(data),
        lambda: materialize(data.articles().select("news_id", "title", "abstract")),
        data.stop_words,
    )
    fit_results = run_in_parallel(
        spark,
        *(
            partial(hashed_text.fit_text_model, texts, stop_words, buckets)
            for buckets in BUCKET_COUNTS
        )
    )
    vectors_by_variant = {
        str(buckets): vectors
        for buckets, (_, vectors) in zip(BUCKET_COUNTS, fit_results)
    }
    usage = reduce(
        DataFrame.unionByName,
        map(hashed_text.bucket_usage, vectors_by_variant.values(), BUCKET_COUNTS),
    )
    scores = score_text_variants(requests, vectors_by_variant, steps.KEYS_WITH_CLICKS)
    recommendations = blending.build_model_lists(
        scores, {"TF-IDF": "tfidf"}
    ).withColumn("model", col("variant"))
    metrics = evaluation.summarize_metrics(
        evaluation.evaluate_model_lists(
            recommendations, requests, map(str, BUCKET_COUNTS)
        ),
        ["model"],
    )
    return usage.join(
        metrics.select(col("model").cast("int").alias("buckets"), "ndcg_10", "mrr"),
        "buckets",
        "left",
    )


def blend_weight_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Hill-climb the content blend weights in steps of 0.1 until NDCG@10 stops improving, then save them."""
    data = Dataset(spark, data_dir, output_dir)
    requests, scores = steps.content_scores(
        data, settings, steps.KEYS_WITH_CLICKS, gathered=True
    )
    return tuning_steps.search_weights(data, requests, scores).report


def learned_blend_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Learn weights for the three content scores from click labels and save them."""
    data = Dataset(spark, data_dir, output_dir)
    return tuning_steps.learn_weights(
        data, *steps.content_scores(data, settings)
    ).report


def learned_hybrid_ranker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a click probability model on all four recommenders' scores, then rank the dev candidates."""
    data = Dataset(spark, data_dir, output_dir)
    ranker, requests = run_in_parallel(
        spark,
        lambda: tuning_steps.learn_ranker(data, settings),
        lambda: steps.current_requests(data, "dev_behaviors"),
    )
    return ranker.rank(requests)
