"""Initial pipeline steps shared by several jobs. Results that are read more than once are materialized."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from newsloom.operators.blending import rescale_components
from newsloom.operators.catalogue import upsert_articles
from newsloom.operators.factors import FactorModel, collaborative_scores, fit_factors
from newsloom.operators.hashed_text import TextModel, fit_text_model
from newsloom.operators.interactions import explode_interactions
from newsloom.operators.knowledge import extract_entity_sets, build_entity_vectors
from newsloom.operators.ordering import latest_per_key, prune_outdated_rows
from newsloom.operators.ratings import Ratings, prepare_ratings, split_interactions
from newsloom.operators.recommender import ContentModels, HybridRecommender
from newsloom.operators.requests import latest_histories, latest_requests
from newsloom.operators.vocabulary import (
    extract_article_terms,
    fit_vocabulary,
    compute_term_weights,
)
from newsloom.plans.settings import DEFAULTS, Settings
from newsloom.runtime import (
    broadcast_if_small,
    run_in_parallel,
    materialize,
    materialize_as_parquet,
)
from newsloom.sources.dataset import Dataset
from newsloom.sources.text_files import Embeddings, parse_log_lines, parse_news_lines

# Maps each content recommender's display name in reports to its score column.
CONTENT_MODELS = {"TF-IDF": "tfidf", "Entity": "entity", "Knowledge-Aware": "knowledge"}

# Request columns carried through scoring for use in evaluation.
KEYS_WITH_CLICKS = ("user_id", "clicks")


def current_requests(data: Dataset, table_name: str = "behaviors") -> DataFrame:
    """Return the latest request for each user."""
    return materialize(
        latest_requests(
            prune_outdated_rows(data.table(table_name), "user_id", "impression_id")
        )
    )


def build_histories_and_features(
    data: Dataset, build_features: Callable[[Dataset], DataFrame]
) -> list[DataFrame]:
    """Build the latest user histories and the article features in parallel."""
    return run_in_parallel(
        data.spark,
        lambda: materialize(latest_histories(data.table("behaviors"))),
        lambda: build_features(data),
    )


def extended_catalogue(data: Dataset) -> DataFrame:
    """Return the training catalogue with the dev split's articles upserted into it."""
    return upsert_articles(data.articles("news"), data.articles("dev_news"))


def article_lookup(data: Dataset, *columns: str) -> DataFrame:
    """Build an article lookup table with the given columns, for joins that are skewed on ``news_id``.

    If the table is too large to broadcast, Spark splits the skewed join partitions instead. It can do so
    only when neither side is aggregated in the same stage as the join.
    """
    return broadcast_if_small(
        materialize(data.table("news").select("news_id", *columns).distinct())
    )


def fit_catalogue_text_model(
    data: Dataset, settings: Settings = DEFAULTS
) -> tuple[TextModel, DataFrame]:
    """Fit the hashed text model on the catalogue and return it with the article vectors."""
    return fit_text_model(data.articles(), data.stop_words(), settings.buckets)


def text_vectors(data: Dataset, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each article's TF-IDF vector as ``terms`` and ``weights`` columns."""
    return fit_catalogue_text_model(data, settings)[1].drop("counts")


def vocabulary_weights(data: Dataset) -> DataFrame:
    """Compute the weight of each vocabulary term in each article that contains it."""
    terms = materialize(extract_article_terms(data.articles(), data.stop_words()))
    return compute_term_weights(terms, materialize(fit_vocabulary(terms)))


def entity_embeddings(data: Dataset) -> Embeddings:
    """Load and materialize the entity embeddings."""
    embeddings = data.embeddings("entity")
    return embeddings._replace(vectors=materialize(embeddings.vectors))


def _embeddings_and_features(
    data: Dataset, articles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    embeddings, entity_sets = run_in_parallel(
        data.spark,
        lambda: entity_embeddings(data),
        lambda: extract_entity_sets(articles),
    )
    return embeddings.vectors, materialize(
        build_entity_vectors(entity_sets, embeddings.vectors, embeddings.dim)
    )


def entity_features(data: Dataset) -> DataFrame:
    """Return each article's ``entities`` and entity ``vector``."""
    return _embeddings_and_features(data, data.articles())[1]


def build_content_models(
    data: Dataset, articles: DataFrame, settings: Settings = DEFAULTS
) -> ContentModels:
    """Build the three content models from an article catalogue."""
    text_outputs, entity_outputs = run_in_parallel(
        data.spark,
        lambda: fit_text_model(articles, data.stop_words(), settings.buckets),
        lambda: _embeddings_and_features(data, articles),
    )
    return ContentModels(*text_outputs, *entity_outputs)


def content_scores(
    data: Dataset,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = ("user_id",),
    gathered: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the latest requests and the three content scores for their candidates."""
    requests, models = run_in_parallel(
        data.spark,
        lambda: current_requests(data),
        lambda: build_content_models(data, data.articles(), settings),
    )
    return requests, models.score(requests, keys, gathered)


def load_interactions(data: Dataset) -> DataFrame:
    """Load the user-article interactions from the training log."""
    return explode_interactions(data.spread("behaviors"))


def split(interactions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert interactions to ratings and assign each to the train or test split."""
    return split_interactions(interactions, settings.train_share, settings.factors.seed)


def split_ratings(data: Dataset, settings: Settings = DEFAULTS) -> Ratings:
    """Build ratings from the training log, with a train/test split and indexed IDs."""
    return prepare_ratings(split(load_interactions(data), settings))


def train_factor_model(data: Dataset, settings: Settings = DEFAULTS) -> FactorModel:
    """Fit the ALS model on the log's train split."""
    return fit_factors(split_ratings(data, settings), settings.factors)


class HybridScores(NamedTuple):
    """The latest requests, their content scores, the ALS model and the four rescaled component scores."""

    requests: DataFrame
    content: DataFrame
    factors: FactorModel
    components: DataFrame


def compute_hybrid_scores(
    data: Dataset,
    settings: Settings = DEFAULTS,
    all_candidates: bool = False,
    gathered: bool = False,
) -> HybridScores:
    """Fit all four recommenders and score the latest requests with them."""

    def score_content() -> tuple[DataFrame, DataFrame]:
        requests, scores = content_scores(data, settings, gathered=gathered)
        return requests, materialize_as_parquet(scores)

    factor_model, (requests, scores) = run_in_parallel(
        data.spark, lambda: train_factor_model(data, settings), score_content
    )
    als_scores = collaborative_scores(factor_model, requests, all_candidates)
    components = rescale_components(scores, als_scores, few=not all_candidates)
    return HybridScores(requests, scores, factor_model, components)


def fit_all_models(
    data: Dataset,
    behaviors: DataFrame,
    articles: DataFrame,
    settings: Settings = DEFAULTS,
) -> tuple[HybridRecommender, Ratings]:
    """Fit all five models on a behavior log and catalogue. Return the hybrid recommender and the ALS ratings."""

    def fit_als() -> tuple[Ratings, FactorModel]:
        ratings = prepare_ratings(split(explode_interactions(behaviors), settings))
        return ratings, fit_factors(ratings, settings.factors)

    (ratings, factor_model), content_models, relation_embeddings = run_in_parallel(
        data.spark,
        fit_als,
        lambda: build_content_models(data, articles, settings),
        lambda: data.embeddings("relation"),
    )
    return (
        HybridRecommender(
            content_models, factor_model, relation_embeddings.vectors, settings.weights
        ),
        ratings,
    )


class IncomingBatch(NamedTuple):
    """The latest row per key in an incoming file, and the number of rejected lines."""

    rows: DataFrame
    rejected_lines: int


def load_incoming_batches(data: Dataset) -> list[IncomingBatch]:
    """Load and deduplicate the incoming impressions and articles, quarantining malformed lines."""

    def ingest(
        table_name: str,
        parse: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
        key: str,
    ) -> IncomingBatch:
        accepted, rejected = parse(data.table(table_name))
        latest_rows = latest_per_key(accepted, key, "line_no").drop("line_no")
        return IncomingBatch(
            materialize(latest_rows), data.quarantine(table_name, rejected)
        )

    return run_in_parallel(
        data.spark,
        lambda: ingest("behavior_lines", parse_log_lines, "impression_id"),
        lambda: ingest("news_lines", parse_news_lines, "news_id"),
    )
