"""Shared column expression helpers."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    floor,
    from_json,
    lit,
    pmod,
    transform,
    try_divide,
    xxhash64,
)

# Round scores before ranking so that floating-point summation order never decides a tie.
SCORE_DECIMALS = 9


def round_score(score: Column) -> Column:
    """Round a score for comparison, avoiding the slow decimal conversion in SQL's ``round``."""
    return floor(score * 10.0**SCORE_DECIMALS + 0.5) / 10.0**SCORE_DECIMALS


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 where the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def is_finite(value: Column) -> Column:
    """Return false for null, infinite and NaN values. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a loop."""
    return transform(array(value), func)[0]


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a nested-type literal, sent to the JVM as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` uniformly into ``num_buckets`` buckets. The result is deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
