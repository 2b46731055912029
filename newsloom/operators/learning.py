"""Learn score blending weights from click data."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
)

from newsloom.operators.blending import (
    COMPONENTS,
    DEFAULT_WEIGHTS,
    get_component_names,
    rescale_components,
)
from newsloom.runtime import materialize_as_parquet

# L2 regularization strength: the coefficient on the sum of squared weights added to the log loss.
RIDGE_PENALTY = 0.005

# Candidate features for the learned hybrid: each score rescaled within its request, each raw score, and
# indicators for whether the content models and the factor model produced a score.
CLICK_FEATURES = (
    *COMPONENTS,
    *(f"raw_{name}" for name in COMPONENTS),
    "has_content",
    "has_als",
)
CLICK_MODEL_PENALTY = 2e-4

WeightUnits = tuple[int, ...]


@dataclass(frozen=True)
class ClickModel:
    """A logistic regression model of click probability, with its number of training examples."""

    intercept: float
    weights: dict[str, float]
    examples: int

    def chance(self) -> Column:
        """Return the click probability predicted from the feature columns, treating nulls as 0."""
        terms = (
            weight * coalesce(name, lit(0.0)) for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def build_click_features(
    content_scores: DataFrame,
    predictions: DataFrame,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Build the ``CLICK_FEATURES`` for each candidate in ``predictions``, along with its ``pos`` and ``label``."""
    scores = content_scores.unionByName(
        predictions.withColumnRenamed("score", "als").drop("pos"),
        allowMissingColumns=True,
    )
    raw_columns = {f"raw_{name}": col(name) for name in COMPONENTS}
    return rescale_components(scores.withColumns(raw_columns), keys=keys).withColumns(
        {
            "has_content": isnotnull("tfidf").cast("double"),
            "has_als": isnotnull("als").cast("double"),
        }
    )


def _fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str], estimator: Estimator
) -> ClickModel | None:
    training_data = materialize_as_parquet(
        examples.select("label", *feature_cols).fillna(0.0)
    )
    num_examples, num_clicks = training_data.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if not 0 < num_clicks < num_examples:
        return None
    model = estimator.fit(
        training_data.select(
            "label", array_to_vector(array(*feature_cols)).alias("features")
        )
    )
    return ClickModel(
        model.intercept,
        dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        num_examples,
    )


def fit_blend_weights(
    examples: DataFrame, penalty: float = RIDGE_PENALTY
) -> ClickModel | None:
    """Fit ``label`` on the rescaled components without standardization. Return None unless both classes occur."""
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=1e-10, family="binomial"
    )
    return _fit_logistic_regression(examples, get_component_names(examples), estimator)


def fit_click_model(examples: DataFrame) -> ClickModel:
    """Fit ``label`` on ``CLICK_FEATURES``, falling back to the default blend's ranking unless both classes occur.

    The features are strongly correlated. Newton's method converges in a few passes over the data, whereas
    gradient methods would need many and stop at a slightly different solution on each run.
    """
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=CLICK_MODEL_PENALTY, tol=1e-7
    )
    return _fit_logistic_regression(examples, CLICK_FEATURES, estimator) or ClickModel(
        0.0, DEFAULT_WEIGHTS._asdict(), examples=0
    )


def _neighbours(weights: WeightUnits) -> list[WeightUnits]:
    """Return the weight vectors obtained by moving one unit from one component to another."""
    moves = (
        move for move in permutations(range(len(weights)), 2) if weights[move[0]] > 0
    )
    return [
        tuple(units - (i == source) + (i == target) for i, units in enumerate(weights))
        for source, target in moves
    ]


def hill_climb(
    start: WeightUnits,
    evaluate: Callable[[Iterable[WeightUnits]], dict[WeightUnits, float]],
) -> list[tuple[WeightUnits, float]]:
    """Run steepest-ascent hill climbing from ``start`` and return each weight vector on the path with its score.

    ``evaluate`` is called once per step with all unevaluated weight vectors so it can score them in a single
    pass over the data. Ties are broken in favour of more weight on earlier components.
    """
    scores: dict[WeightUnits, float] = {}
    path = [start]
    while True:
        neighbours = _neighbours(path[-1])
        unevaluated = [
            weights for weights in [path[-1], *neighbours] if weights not in scores
        ]
        if unevaluated:
            scores.update(evaluate(unevaluated))
        best = max(neighbours, key=lambda weights: (scores[weights], weights))
        if scores[best] <= scores[path[-1]]:
            return [(weights, scores[weights]) for weights in path]
        path.append(best)
