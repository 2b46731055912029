"""Jobs that evaluate ranked lists produced by external rankers."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.common import round_score
from newsloom.operators import classification, evaluation
from newsloom.operators.blending import normalize_lists
from newsloom.operators.evaluation import METRICS
from newsloom.operators.requests import latest_candidates
from newsloom.sources.dataset import Dataset
from newsloom.sources.outputs import save_report

MAX_CUTOFF = 20


def _evaluate_ranked_lists(data: Dataset) -> DataFrame:
    return evaluation.evaluate_lists(
        data.spread("ranked_lists"), latest_candidates(data.table("behaviors"))
    )


def normalize_list_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each list's scores to [0, 1] so that rankers can be blended."""
    return normalize_lists(Dataset(spark, data_dir).spread("ranked_lists"))


def ranking_metrics_per_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG, reciprocal rank, precision and recall for each list against the user's clicks."""
    return _evaluate_ranked_lists(Dataset(spark, data_dir)).select(
        "user_id", "ranker", *METRICS
    )


def ranking_metrics_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean and dispersion of each ranker's metrics, and write the means to a CSV report."""
    data = Dataset(spark, data_dir, output_dir)
    summary = evaluation.summarize_metrics(
        _evaluate_ranked_lists(data), ["ranker"], spread=True
    )
    metric_cols = summary.drop("ranker", "users").columns
    rounded = summary.withColumns(
        {name: round_score(summary[name]) for name in metric_cols}
    )
    return save_report(
        rounded, f"{data.output}/reports/rankers", ["ranker", "users", *METRICS]
    )


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranker's metrics at every cutoff k from 1 to 20."""
    return evaluation.summarize_cutoffs(
        _evaluate_ranked_lists(Dataset(spark, data_dir)), "ranker", MAX_CUTOFF
    )


def ranker_ab_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of rankers on the users both served, with the standard error of the difference."""
    return evaluation.compare_rankers(_evaluate_ranked_lists(Dataset(spark, data_dir)))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each ranker's scores as click predictions: AUC, accuracy, precision, recall and F1."""
    data = Dataset(spark, data_dir)
    examples = classification.list_examples(
        data.spread("ranked_lists"), latest_candidates(data.table("behaviors"))
    )
    return classification.classification_summary(examples, "ranker")


def coverage_and_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranker's catalogue coverage and the uniqueness of the items in its lists."""
    data = Dataset(spark, data_dir)
    return evaluation.compute_coverage_and_uniqueness(
        data.table("ranked_lists"), data.table("news"), "ranker"
    )
