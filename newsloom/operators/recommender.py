"""Recommenders that combine the fitted models to serve requests."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from newsloom.functions.common import round_score
from newsloom.operators.blending import (
    DEFAULT_WEIGHTS,
    Weights,
    rank_blend,
    rescale_components,
)
from newsloom.operators.blocks import Features
from newsloom.operators.catalogue import upsert_articles
from newsloom.operators.factors import (
    FactorModel,
    collaborative_scores,
    predict_candidates,
)
from newsloom.operators.hashed_text import TextModel
from newsloom.operators.knowledge import extract_entity_sets, build_entity_vectors
from newsloom.operators.learning import ClickModel, build_click_features
from newsloom.operators.ordering import TOP_K, rank_by_score
from newsloom.operators.scoring import prepare_features, score_candidates
from newsloom.runtime import materialize

_CONTENT_SCORES = ("tfidf", "entity", "knowledge")


@dataclass(frozen=True)
class ContentModels:
    """The text, entity and knowledge models of one catalogue."""

    text: TextModel
    text_vectors: DataFrame
    entity_embeddings: DataFrame
    entity_features: DataFrame

    @cached_property
    def _features(self) -> list[Features]:
        return prepare_features(
            _CONTENT_SCORES, self.text_vectors, self.entity_features
        )

    def with_articles(self, articles: DataFrame) -> "ContentModels":
        """Return a copy of the models with ``articles`` upserted, without refitting."""
        (dim,) = self.entity_embeddings.select(size("vector")).first() or (0,)
        entities = build_entity_vectors(
            extract_entity_sets(articles), self.entity_embeddings, dim
        )
        return replace(
            self,
            text_vectors=upsert_articles(
                self.text_vectors, materialize(self.text.transform(articles))
            ),
            entity_features=upsert_articles(
                self.entity_features, materialize(entities)
            ),
        )

    def score(
        self,
        requests: DataFrame,
        keys: Sequence[str] = ("user_id",),
        gathered: bool = False,
    ) -> DataFrame:
        """Compute the ``tfidf``, ``entity`` and ``knowledge`` scores of every candidate in one pass."""
        return score_candidates(
            requests, self._features, _CONTENT_SCORES, keys, gathered
        )

    def recommend(
        self,
        requests: DataFrame,
        keys: Sequence[str] = ("user_id",),
        weights: Weights = DEFAULT_WEIGHTS,
        k: int = TOP_K,
    ) -> DataFrame:
        """Return the top ``k`` candidates per request, ranked by a weighted blend of the three scores."""
        return rank_blend(
            rescale_components(self.score(requests, keys, gathered=True), keys=keys),
            weights,
            keys,
            k,
        )


@dataclass(frozen=True)
class HybridRecommender:
    """A weighted blend of the content models and the factor model.

    The relation embeddings are stored with the knowledge model but are not used for scoring.
    """

    content: ContentModels
    factors: FactorModel
    relation_embeddings: DataFrame
    weights: Weights = DEFAULT_WEIGHTS

    def recommend(
        self, requests: DataFrame, k: int = TOP_K, all_candidates: bool = False
    ) -> DataFrame:
        """Return the top ``k`` candidates per user, with the blended score and its four components."""
        collaborative = collaborative_scores(self.factors, requests, all_candidates)
        scores = self.content.score(requests, gathered=True)
        return rank_blend(
            rescale_components(scores, collaborative, few=not all_candidates),
            self.weights,
            k=k,
        )


def build_candidate_features(
    content: ContentModels,
    factors: FactorModel,
    requests: DataFrame,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Build click model features for every distinct candidate from the scores of the four recommenders."""
    return build_click_features(
        content.score(requests, keys), predict_candidates(factors, requests, keys), keys
    )


@dataclass(frozen=True)
class LearnedRanker:
    """A ranker that uses a trained click model to turn content and factor model scores into a click probability."""

    content: ContentModels
    factors: FactorModel
    combination: ClickModel

    def rank(
        self, requests: DataFrame, keys: Sequence[str] = ("user_id",)
    ) -> DataFrame:
        """Rank all distinct candidates of each request by click probability. ``keys`` must include ``user_id``."""
        features = build_candidate_features(self.content, self.factors, requests, keys)
        predictions = features.withColumn(
            "score", round_score(self.combination.chance())
        )
        return rank_by_score(predictions, keys, k=None).select(
            *keys, "news_id", "score", "rank"
        )
