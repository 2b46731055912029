"""Training, prediction and recommendation for the ALS collaborative filtering model."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    size,
    sqrt,
    try_divide,
    when,
)

from newsloom.functions.common import round_score
from newsloom.operators.least_squares import (
    estimate_factor_bytes,
    factor_dot_product,
    iterate_als,
)
from newsloom.operators.ordering import TOP_K, rank_by_score
from newsloom.operators.ratings import SEED, IdMap, Ratings
from newsloom.operators.requests import distinct_candidates
from newsloom.operators.search.products import score_lower_bounds, highest_products
from newsloom.operators.search.tiles import NO_MIN_SCORE, SCORE_STEP, as_recommendations
from newsloom.runtime import (
    broadcast_if_small,
    fits_broadcast,
    run_in_parallel,
    materialize,
)


@dataclass(frozen=True)
class ALSSettings:
    """ALS hyperparameters: number of latent factors, iteration count, regularisation and initialisation seed."""

    rank: int = 10
    iterations: int = 10
    reg: float = 0.1
    seed: int = SEED

    def __post_init__(self):
        if min(self.rank, self.iterations, self.reg) <= 0:
            raise ValueError(
                "The number of factors, the number of sweeps and the regularisation must be positive."
            )


DEFAULT_SETTINGS = ALSSettings()


@dataclass(frozen=True)
class FactorModel:
    """The latent ``factors`` of each user and article seen in training, with its original id and index.

    ``user_bytes`` and ``article_bytes`` are upper bounds on the sizes of the two tables.
    """

    users: DataFrame
    articles: DataFrame
    settings: ALSSettings
    user_bytes: int
    article_bytes: int

    def with_factors(
        self, pairs: DataFrame, user_key: str, article_key: str
    ) -> DataFrame:
        """Join the user factors ``u`` and article factors ``v``, and add their dot product as ``prediction``."""
        factor_tables = [
            (
                self.article_bytes,
                article_key,
                self.articles.select(article_key, col("factors").alias("v")),
            ),
            (
                self.user_bytes,
                user_key,
                self.users.select(user_key, col("factors").alias("u")),
            ),
        ]
        # Do the broadcast join last, so its factors aren't shuffled with every row for the other join.
        # If neither table is broadcast, join users last to leave the rows partitioned by user for ranking.
        for size_bytes, join_key, table in sorted(
            factor_tables, key=lambda entry: fits_broadcast(entry[0])
        ):
            pairs = pairs.join(broadcast_if_small(table, size_bytes), join_key, "left")
        return pairs.withColumn(
            "prediction", factor_dot_product("u", "v", self.settings.rank)
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` for each user-article pair; null if either wasn't seen in training."""
        return self.with_factors(pairs, "user_id", "news_id").select(
            *pairs.columns, "prediction"
        )

    def queries_and_items(self, users: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return query vectors for the ``users`` seen in training with ``k > 0``, and item vectors for all articles."""
        queries = self.users.select("user_id", col("factors").alias("vector")).join(
            users.filter("k > 0"), "user_id"
        )
        items = self.articles.selectExpr("news_id AS item_id", "factors AS vector")
        return queries.withColumnRenamed("user_id", "query_id"), items

    def best_articles(self, users: DataFrame) -> DataFrame:
        """Find the top articles for the ``users`` seen in training, given per-user ``k`` and optional ``excluded``."""
        return highest_products(*self.queries_and_items(users))

    def recommend(self, users: DataFrame | None = None, k: int = TOP_K) -> DataFrame:
        """The ``k`` highest predictions among all articles, for all trained users or for those in ``users``.

        Ties go to the smaller article id.
        """
        target_users = (
            self.users.select("user_id")
            if users is None
            else users.select("user_id").distinct()
        )
        return as_recommendations(
            self.best_articles(target_users.withColumn("k", lit(k)))
        )


def _numbered_models(ratings: Ratings, settings: ALSSettings) -> Iterator[FactorModel]:
    """Yield the model after each ALS iteration, with users and articles keyed by index only."""
    table_bytes = [
        estimate_factor_bytes(ids, settings.rank)
        for ids in (ratings.users, ratings.articles)
    ]
    states = islice(
        iterate_als(ratings, settings.rank, settings.reg, settings.seed),
        settings.iterations,
    )
    return (FactorModel(*state, settings, *table_bytes) for state in states)


def fit_factors(
    ratings: Ratings, settings: ALSSettings = DEFAULT_SETTINGS
) -> FactorModel:
    """Minimise (rating - u.v)^2 + reg * (|u|^2 + |v|^2) over the training rows by alternating least squares.

    The same algorithm is used for any input size, and the result doesn't depend on how the ratings are partitioned.
    """

    def with_ids(factors: DataFrame, ids: IdMap) -> DataFrame:
        return materialize(ids.for_join().join(factors, ids.index_column))

    def estimate_bytes(ids: IdMap) -> int:
        return estimate_factor_bytes(ids, settings.rank) + 32 * ids.size + ids.id_bytes

    *_, model = _numbered_models(ratings, settings)
    join_jobs = partial(with_ids, model.users, ratings.users), partial(
        with_ids, model.articles, ratings.articles
    )
    users, articles = run_in_parallel(ratings.cells.sparkSession, *join_jobs)
    return FactorModel(
        users,
        articles,
        settings,
        estimate_bytes(ratings.users),
        estimate_bytes(ratings.articles),
    )


def with_train_rows(factors: DataFrame, ratings: Ratings, ids: IdMap) -> DataFrame:
    """Return user or article factors with their original ids and training row counts."""
    counts = (
        ratings.cells.filter("train")
        .groupBy(ids.index_column)
        .agg(F.sum("n").alias("train_rows"))
    )
    return factors.join(counts, ids.index_column).select(
        ids.id_column, "train_rows", "factors"
    )


def _count_rows(cells: Column | bool) -> Column:
    return coalesce(F.sum(when(lit(cells), col("n"))), lit(0))


def _mean_per_row(cell_total: Column, cells: Column) -> Column:
    """Compute the mean per interaction from per-cell totals, over the cells matching the ``cells`` predicate."""
    return try_divide(F.sum(when(cells, cell_total)), _count_rows(cells))


def _error_sum(power: int) -> Column:
    """Return the sum of a rating cell's absolute errors, each raised to ``power``."""
    clicks = col("clicks")
    prediction = col("prediction")
    return (
        clicks * F.abs(1 - prediction) ** power
        + (col("n") - clicks) * F.abs(prediction) ** power
    )


def _is_scored() -> Column:
    return ~col("train") & isnotnull("prediction")


def compute_prediction_errors(model: FactorModel, ratings: Ratings) -> DataFrame:
    """Return one row of train/test split sizes and error metrics for the ratings a model was fitted to.

    Test rows whose user or article wasn't seen in training are not scored.
    """
    is_train, is_scored = col("train"), _is_scored()
    return model.with_factors(ratings.cells, "user_idx", "news_idx").agg(
        _count_rows(True).alias("interactions"),
        _count_rows(is_train).alias("train_rows"),
        _count_rows(~is_train).alias("test_rows"),
        _count_rows(is_scored).alias("scored_rows"),
        sqrt(_mean_per_row(_error_sum(2), is_train)).alias("train_rmse"),
        sqrt(_mean_per_row(_error_sum(2), is_scored)).alias("rmse"),
        _mean_per_row(_error_sum(2), is_scored).alias("mse"),
        _mean_per_row(_error_sum(1), is_scored).alias("mae"),
        sqrt(_mean_per_row(col("clicks"), is_scored)).alias("zero_rmse"),
    )


def trace_convergence(
    ratings: Ratings, settings: ALSSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mean objective and train/test RMSE after each iteration (``round_no``) of :func:`fit_factors`."""
    is_train = col("train")
    penalty = (
        col("n")
        * settings.reg
        * sum(factor_dot_product(column, column, settings.rank) for column in "uv")
    )
    losses = (
        model.with_factors(ratings.cells, "user_idx", "news_idx").agg(
            lit(iteration).alias("round_no"),
            _mean_per_row(_error_sum(2) + penalty, is_train).alias("objective"),
            sqrt(_mean_per_row(_error_sum(2), is_train)).alias("train_rmse"),
            sqrt(_mean_per_row(_error_sum(2), _is_scored())).alias("test_rmse"),
        )
        for iteration, model in enumerate(_numbered_models(ratings, settings), 1)
    )
    return reduce(DataFrame.unionByName, map(materialize, losses))


def rank_candidates_in_top_k(
    model: FactorModel, requests: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Filter each user's global top ``k`` articles to their candidates and re-rank them.

    The full catalogue is searched only for users with a candidate that could reach the top ``k``, including ties.
    """
    query_users = requests.select("user_id").distinct().withColumn("k", lit(k))
    eligible_users = _prune_candidates(
        model, requests, query_users, slack=2 * SCORE_STEP
    ).select("user_id")
    requests = requests.join(broadcast_if_small(eligible_users), "user_id", "left_semi")
    top_k = model.recommend(eligible_users, k).withColumnRenamed("rank", "global_rank")
    top_candidates = top_k.join(requests, "user_id").filter(
        array_contains("candidates", col("news_id"))
    )
    ranked = rank_by_score(top_candidates, k=None, ties="global_rank")
    return ranked.select("user_id", "rank", "news_id", "score", "global_rank")


def predict_candidates(
    model: FactorModel, requests: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return each request's distinct candidates with their prediction as ``score``."""
    return model.predict(distinct_candidates(requests, keys)).withColumnRenamed(
        "prediction", "score"
    )


def _prune_candidates(
    model: FactorModel, requests: DataFrame, query_users: DataFrame, slack: float = 0.0
) -> DataFrame:
    """Keep candidates whose rounded ``score`` plus ``slack`` exceeds the top-k bound from the largest-norm articles."""
    bounds = materialize(
        score_lower_bounds(*model.queries_and_items(query_users)).withColumnRenamed(
            "query_id", "user_id"
        )
    )
    candidate_lists = requests.select(
        "user_id", "candidates", array().cast("array<string>").alias("clicks")
    )
    bounded = candidate_lists.join(broadcast_if_small(bounds), "user_id", "left")
    scores = predict_candidates(model, bounded, ["user_id", "assured"]).withColumn(
        "score", round_score(col("score"))
    )
    exceeds_bound = col("score") + slack > coalesce("assured", lit(NO_MIN_SCORE))
    return materialize(
        scores.filter(exceeds_bound).select("user_id", "news_id", "score")
    )


def _filter_top_candidates(model: FactorModel, requests: DataFrame) -> DataFrame:
    """Keep candidates in their user's global top k, where k is the request's candidate count.

    Non-candidates win ties, so a user for whom all articles tie gets no rows. The full catalogue is searched only
    for the few users who still have candidates after pruning.
    """
    query_users = requests.select(
        "user_id", size("candidates").alias("k"), col("candidates").alias("excluded")
    )
    candidates = _prune_candidates(model, requests, query_users)
    hits = model.best_articles(query_users.join(candidates, "user_id", "left_semi"))
    non_candidate_scores = hits.selectExpr(
        "query_id AS user_id", "k", "scores AS rivals"
    )
    ranked = rank_by_score(candidates, k=None, ties="news_id")
    global_rank = col("rank") + size(
        F.filter("rivals", lambda other_score: other_score >= col("score"))
    )
    return ranked.join(non_candidate_scores, "user_id", "left").filter(
        isnull("rivals") | (global_rank <= col("k"))
    )


def collaborative_scores(
    model: FactorModel, requests: DataFrame, all_candidates: bool = False
) -> DataFrame:
    """Compute the ``als`` component of a blended score.

    By default, only candidates in the user's global top k are scored, where k is the request's candidate count.
    With ``all_candidates``, every candidate known to the model is scored.
    """
    scores = (
        predict_candidates(model, requests)
        if all_candidates
        else _filter_top_candidates(model, requests)
    )
    return scores.filter(isnotnull("score")).select(
        "user_id", "news_id", col("score").alias("als")
    )
