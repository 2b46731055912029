"""Model persistence. All artifacts saved in one call are published atomically."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.blending import COMPONENTS, Weights
from newsloom.operators.factors import FactorModel, ALSSettings
from newsloom.operators.hashed_text import TextModel
from newsloom.operators.learning import ClickModel
from newsloom.operators.recommender import (
    ContentModels,
    HybridRecommender,
    LearnedRanker,
)
from newsloom.runtime import run_in_parallel
from newsloom.sources.files import Location, read_json, write_json
from newsloom.sources.outputs import MissingOutputError, VersionedOutput

# Schemas of the tables a saved model may contain, keyed by path relative to the model directory.
_TABLE_SCHEMAS = {
    "text/vectors": "news_id string, terms array<int>, counts array<int>, weights array<double>",
    "text/similar_pairs": "news_id_a string, news_id_b string, score double",
    "entity/features": "news_id string, entities array<string>, known_count int, vector array<double>",
    "entity/similar_pairs": "news_id_a string, news_id_b string, score double",
    "knowledge/entity_embeddings": "entity_id string, vector array<double>",
    "knowledge/relation_embeddings": "relation_id string, vector array<double>",
    "factors/users": "user_id string, user_idx bigint, factors array<float>",
    "factors/articles": "news_id string, news_idx bigint, factors array<float>",
}

# Model artifacts (tables, MLlib models and small settings dicts), keyed by relative path.
Artifacts = dict[str, DataFrame | IDFModel | dict]


def text_artifacts(model: TextModel, vectors: DataFrame | None = None) -> Artifacts:
    """Return the artifacts for a fitted text model, including the article vectors if given."""
    settings = {"stop_words": list(model.stop_words), "buckets": model.buckets}
    artifacts = {"text/settings.json": settings, "text/bucket_weights": model.idf}
    return artifacts if vectors is None else {**artifacts, "text/vectors": vectors}


def factor_artifacts(model: FactorModel) -> Artifacts:
    """Return the ALS settings and the user and article factor tables, which also map original IDs to indices."""
    settings = {
        "fitted": asdict(model.settings),
        "user_bytes": model.user_bytes,
        "article_bytes": model.article_bytes,
    }
    return {
        "factors/settings.json": settings,
        "factors/users": model.users,
        "factors/articles": model.articles,
    }


def content_artifacts(models: ContentModels) -> Artifacts:
    """Return the artifacts for the text model, the article entity features and the entity embeddings."""
    return {
        **text_artifacts(models.text, models.text_vectors),
        "entity/features": models.entity_features,
        "knowledge/entity_embeddings": models.entity_embeddings,
    }


def weight_artifacts(
    weights: Weights, components: Sequence[str] = COMPONENTS
) -> Artifacts:
    """Return the blend weights artifact for the given components."""
    return {"blend/weights.json": {name: getattr(weights, name) for name in components}}


def click_model_artifacts(model: ClickModel) -> Artifacts:
    """Return the artifact for a fitted click model."""
    return {"blend/click_model.json": asdict(model)}


def hybrid_artifacts(recommender: HybridRecommender) -> Artifacts:
    """Return the artifacts for all five models: text, entity, knowledge, ALS and blend."""
    return {
        **content_artifacts(recommender.content),
        "knowledge/relation_embeddings": recommender.relation_embeddings,
        **factor_artifacts(recommender.factors),
        **weight_artifacts(recommender.weights),
    }


def ranker_artifacts(ranker: LearnedRanker) -> Artifacts:
    """Return the artifacts for a ranker's click model and the base models whose scores it was trained on."""
    return {
        **content_artifacts(ranker.content),
        **factor_artifacts(ranker.factors),
        **click_model_artifacts(ranker.combination),
    }


def save_model(spark: SparkSession, path: str, artifacts: Artifacts) -> "SavedModel":
    """Save ``artifacts`` as a new model version that supersedes any earlier one at ``path``."""

    def make_writer(
        artifact: DataFrame | IDFModel | dict, artifact_path: str
    ) -> Callable[[], None]:
        if isinstance(artifact, dict):
            return partial(write_json, spark, artifact_path, artifact)
        return partial(
            (
                artifact.write.parquet
                if isinstance(artifact, DataFrame)
                else artifact.save
            ),
            artifact_path,
        )

    def write_artifacts(version_dir: str) -> None:
        run_in_parallel(
            spark,
            *(
                make_writer(artifact, f"{version_dir}/{name}")
                for name, artifact in artifacts.items()
            ),
        )

    VersionedOutput(spark, path).publish(write_artifacts)
    return SavedModel(spark, path)


class SavedModel:
    """The latest model version at a path. Raises :class:`MissingOutputError` for missing or corrupt artifacts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedOutput(spark, path).current()

    def table(self, name: str) -> DataFrame:
        """Read one of the model's tables."""
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(self._place(name))

    def text(self) -> TextModel:
        """Load the fitted text model."""
        return TextModel(
            **self._settings("text/settings.json"),
            idf=IDFModel.load(self._place("text/bucket_weights")),
        )

    def factors(self) -> FactorModel:
        """Load the ALS model."""
        settings = self._settings("factors/settings.json")
        als_settings = ALSSettings(**settings.pop("fitted"))
        return FactorModel(
            self.table("factors/users"),
            self.table("factors/articles"),
            als_settings,
            **settings,
        )

    def content(self) -> ContentModels:
        """Load the three content models."""
        table_names = ("text/vectors", "knowledge/entity_embeddings", "entity/features")
        return ContentModels(self.text(), *map(self.table, table_names))

    def weights(self) -> Weights:
        """Load the blend weights, defaulting to 0 for components that are not in the blend."""
        return Weights(
            **dict.fromkeys(COMPONENTS, 0.0) | self._settings("blend/weights.json")
        )

    def click_model(self) -> ClickModel:
        """Load the fitted click model."""
        return ClickModel(**self._settings("blend/click_model.json"))

    def hybrid(self) -> HybridRecommender:
        """Load all five models as a hybrid recommender."""
        relation_embeddings = self.table("knowledge/relation_embeddings")
        return HybridRecommender(
            self.content(), self.factors(), relation_embeddings, self.weights()
        )

    def ranker(self) -> LearnedRanker:
        """Load the learned ranker: the click model and its base models."""
        return LearnedRanker(self.content(), self.factors(), self.click_model())

    def tuning(self) -> dict[str, float] | ClickModel:
        """Load the click model if one was saved, otherwise the weights of the components in the blend."""
        has_click_model = Location(
            self.spark, f"{self.folder}/blend/click_model.json"
        ).exists()
        return (
            self.click_model()
            if has_click_model
            else self._settings("blend/weights.json")
        )

    def _settings(self, name: str) -> dict:
        return read_json(self.spark, self._place(name))

    def _place(self, name: str) -> str:
        artifact_path = f"{self.folder}/{name}"
        if not Location(self.spark, artifact_path).exists():
            raise MissingOutputError(
                f"The model in {self.folder} was saved without {name}."
            )
        return artifact_path
