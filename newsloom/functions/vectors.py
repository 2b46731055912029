"""Arithmetic on dense vectors stored as array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, rint, sqrt, transform, zip_with

from newsloom.functions.common import bind_once, ratio_or_zero

# Decimal places for vectors in reports. Model vectors are not rounded.
VECTOR_DECIMALS = 12


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    return array_sum(zip_with(left, right, lambda x, y: x.cast("double") * y))


def length(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit norm. A zero vector stays zero."""
    return bind_once(
        length(vector), lambda norm: transform(vector, lambda x: ratio_or_zero(x, norm))
    )


def round_vector(vector: Column | str) -> Column:
    """Round a vector to report precision and normalize negative zeros."""
    return transform(
        vector, lambda x: rint(x * 10.0**VECTOR_DECIMALS) / 10.0**VECTOR_DECIMALS + 0.0
    )
