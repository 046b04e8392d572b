"""Rounding, logarithms and statistics of short arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    lit,
    log1p,
    rint,
    size,
    sqrt,
    transform,
    when,
)


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0, preserving nulls."""
    return when(value <= 0, 0.0).otherwise(value)


def round_to_units(prediction: Column) -> Column:
    """Round a prediction to a non-negative whole number of units, rounding half to even."""
    return rint(clip_at_zero(prediction))


def round_forecast(value: Column) -> Column:
    """Round to two decimals by scaling doubles; differs from ``bround`` on values like 1.015."""
    return rint(value * 100) / 100


def log1p_or_zero(value: Column | str) -> Column:
    """Return ln(1 + value), or 0 where that is undefined."""
    return coalesce(log1p(value), lit(0.0))


def array_sum(values: Column | str) -> Column:
    """Sum an array from left to right; null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def array_mean(values: Column | str) -> Column:
    """Return the mean of a non-empty array; null if any element is null."""
    return array_sum(values) / size(values)


def array_stddev_pop(values: Column | str, mean: Column) -> Column:
    """Return the population standard deviation of an array; exactly 0 if all elements are equal."""
    variance = array_mean(transform(values, lambda value: F.pow(value - mean, 2)))
    is_constant = mean.isNotNull() & (array_min(values) == array_max(values))
    return when(is_constant, 0.0).otherwise(sqrt(variance))
