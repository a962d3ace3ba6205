"""Expressions on `array<double>` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    expr,
    hypot,
    lit,
    transform,
    zip_with,
)


def squared_norm(vector: Column | str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    return squared_norm(zip_with(left, right, lambda x, y: x - y))


def is_nonzero(vector: Column | str) -> Column:
    return (array_min(vector) != 0) | (array_max(vector) != 0)


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit L2 norm. The vector must not be all zeros."""
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, x: hypot(acc, x),
        lambda norm: transform(vector, lambda x: x / norm),
    )


def vector_sum(column: str, k: int) -> Column:
    """Sum vectors of length `k` element-wise, using `k` scalar sums to allow map-side partial aggregation."""
    return _aggregate_elementwise("sum", column, k)


def vector_mean(column: str, k: int) -> Column:
    """Average vectors of length `k` element-wise, using `k` scalar means to allow map-side partial aggregation."""
    return _aggregate_elementwise("avg", column, k)


def _aggregate_elementwise(agg_func: str, column: str, k: int) -> Column:
    elements = ", ".join(f"{agg_func}({column}[{index}])" for index in range(k))
    return expr(f"cast(array({elements}) as array<double>)")
