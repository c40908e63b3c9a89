"""Aggregate metrics for evaluating predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, nanvl, sqrt, when


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None).cast("double"))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error over rows where both values are present."""
    error = nan_as_null(actual - predicted)
    return sqrt(avg(error * error))


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error over rows where both values are present."""
    return avg(F.abs(nan_as_null(actual - predicted)))


def n_scored(actual: Column, predicted: Column) -> Column:
    """Count the rows that contribute to `rmse` and `mae`."""
    return count(nan_as_null(actual - predicted))


def strict_mean(value: Column) -> Column:
    """Return the mean, or null if any value is null or NaN."""
    cleaned = nan_as_null(value)
    return when(count(cleaned) == count("*"), avg(cleaned))


def round_for_ranking(score: Column | str, decimals: int = 9) -> Column:
    """Round a score so that floating-point summation order does not affect tie-breaking."""
    return F.round(score, decimals)
