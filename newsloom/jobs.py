"""Job registry: every public function in the job modules, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from newsloom.plans import (
    audience,
    collaborative,
    features,
    ingestion,
    lifecycle,
    rankers,
    recommendations,
    reports,
    saved_models,
    similarity,
    tuning,
)
from newsloom.streaming import jobs as streaming

_MODULES = (
    lifecycle,
    saved_models,
    ingestion,
    features,
    audience,
    recommendations,
    collaborative,
    similarity,
    reports,
    rankers,
    tuning,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
