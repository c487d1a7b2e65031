"""Numeric functions that Spark lacks or defines differently."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

# Bounds are considered equal if they differ by at most the absolute tolerance plus the relative tolerance.
_ABSOLUTE_TOLERANCE = 1e-8
_RELATIVE_TOLERANCE = 1e-5


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    """Scale ``low`` to 0 and ``high`` to 1. Return a neutral 0.5 for a null value or a missing or zero-width range."""
    if (
        low is None
        or high is None
        or high - low <= _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * abs(high)
    ):
        return lit(0.5)
    return coalesce((value - low) / (high - low), lit(0.5))


def weighted_count(value: str, weight: str) -> Column:
    """Aggregate function: count the non-null values, using ``weight`` as a frequency weight."""
    return expr(f"sum(if({value} IS NULL, 0, {weight}))")


def weighted_mean(value: str, weight: str) -> Column:
    """Aggregate function: average the non-null values, using ``weight`` as a frequency weight.

    If all values are equal, return that exact value to avoid floating-point summation error.
    """
    included_value = f"if(({weight}) > 0, {value}, NULL)"
    return expr(
        f"if(min({included_value}) = max({included_value}), min({included_value}), "
        f"try_divide(sum({value} * ({weight})), sum(if({value} IS NULL, 0, {weight}))))"
    )


def weighted_squared_deviation(value: str, weight: str) -> Column:
    """Aggregate function: sum the squared deviations from the mean, using ``weight`` as a frequency weight.

    Computed as ``Sxy(w*x, x) - mean*Sxy(w, x)``. Spark's centred co-moments are numerically stable, whereas the
    naive ``sum(w*x^2) - n*mean^2`` suffers catastrophic cancellation for large values with a small variance.
    """
    product_comoment = expr(f"regr_sxy({value} * ({weight}), {value})")
    weight_comoment = expr(f"regr_sxy({weight}, {value})")
    sum_of_squares = F.abs(
        product_comoment - weighted_mean(value, weight) * weight_comoment
    )
    return when(expr(f"min({value}) = max({value})"), 0.0).otherwise(sum_of_squares)
