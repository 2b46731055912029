"""User-configurable job settings."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from newsloom.functions.metrics import CUTOFFS
from newsloom.operators.blending import DEFAULT_WEIGHTS, Weights
from newsloom.operators.factors import ALSSettings
from newsloom.operators.hashed_text import BUCKETS
from newsloom.operators.ordering import TOP_K
from newsloom.operators.ratings import TRAIN_FRACTION


@dataclass(frozen=True)
class Settings:
    """Job configuration. Each job uses only the settings relevant to it.

    Attributes:
        k: Length of each recommendation list.
        cutoffs: Rank cutoffs for the evaluation metrics.
        weights: Component weights of the blend.
        buckets: Number of hash buckets in the text model.
        train_share: Fraction of interactions used to train the ALS model.
        factors: ALS hyperparameters.
    """

    k: int = TOP_K
    cutoffs: tuple[int, ...] = CUTOFFS
    weights: Weights = DEFAULT_WEIGHTS
    buckets: int = BUCKETS
    train_share: float = TRAIN_FRACTION
    factors: ALSSettings = ALSSettings()

    def __post_init__(self):
        if not self.cutoffs or min(self.k, self.buckets, *self.cutoffs) < 1:
            raise ValueError(
                "The list length, the cutoffs and the number of buckets must be positive."
            )
        if not 0 < self.train_share <= 1:
            raise ValueError("The training share must be above 0 and at most 1.")


DEFAULTS = Settings()


def require_known_models(
    selected_models: Sequence[str], known_models: Collection[str]
) -> None:
    """Raise ``ValueError`` if the selection is empty or contains an unknown model."""
    if not selected_models or not set(selected_models) <= set(known_models):
        raise ValueError(
            f"Unknown models in {list(selected_models)}; choose one or more of {', '.join(known_models)}."
        )
