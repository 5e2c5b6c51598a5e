"""Vector arithmetic on `array<double>` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return norm(F.zip_with(left, right, lambda x, y: x - y))


def l1_norm(vector: Column | str) -> Column:
    """Return the sum of the absolute values of a vector's elements."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.abs(x))


def is_nonzero(vector: Column | str) -> Column:
    """Return true if a vector has at least one nonzero element."""
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)


def is_valid_vector(vector: Column | str, dim: Column | int) -> Column:
    """Return true if a vector has exactly `dim` elements and none is null, NaN or infinite."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) == dim) & all_finite, F.lit(False))
