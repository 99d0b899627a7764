"""Arithmetic on `array<double>` columns."""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    from_json,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

# Vectors with a smaller norm are numerical noise and treated as zero (cosine similarity 0).
NORM_EPSILON = 1e-9


def array_literal(values: np.ndarray, sql_type: str = "double") -> Column:
    """Build an array literal from one JSON string, since `lit` makes a JVM call per element."""
    return from_json(lit(json.dumps(values.tolist())), f"array<{sql_type}>")


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors of the same size."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def length(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vector: Column, zero_length: float = NORM_EPSILON) -> Column:
    """Scale the vector to unit norm, or return all zeros if its norm is below `zero_length`."""

    def scale(squared_norm: Column) -> Column:
        factor = when(
            sqrt(squared_norm) >= zero_length, 1 / sqrt(squared_norm)
        ).otherwise(0.0)
        return transform(vector, lambda x: x * factor)

    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x, scale)


def is_valid_vector(vector: Column, size: int) -> Column:
    """Check whether the vector has exactly `size` elements, all of them finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce((F.size(vector) == size) & is_finite, lit(False))
