"""Count, mean and population variance as a mergeable struct.

Constant input yields an exact mean and a variance of exactly 0. The spike rule relies on this:
any value above a constant baseline is a spike, while a value equal to it is not.
"""

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    greatest,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from marketscreen.functions.columns import as_column

# Relative tolerance for floating-point error in a computed threshold.
_ROUNDING_TOLERANCE = 1e-14


def moments(count: Column, mean: Column, variance: Column) -> Column:
    return struct(count.alias("count"), mean.alias("mean"), variance.alias("variance"))


def _over_window(window: WindowSpec | None) -> Callable[[Column], Column]:
    return lambda aggregate: aggregate if window is None else aggregate.over(window)


def summarize(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Aggregate values into moments, per group or over ``window``."""
    over = _over_window(window)
    count = over(F.count(value))
    minimum = over(F.min(value))
    stats = moments(count, over(avg(value)), over(var_pop(value)))
    return when(
        minimum == over(F.max(value)), moments(count, minimum, lit(0.0))
    ).otherwise(stats)


def pool(parts: Column | str, window: WindowSpec | None = None) -> Column:
    """Aggregate the moments of disjoint subsets into overall moments."""
    over = _over_window(window)
    n, part_mean, variance = (
        as_column(parts)[name] for name in ("count", "mean", "variance")
    )
    count = over(F.sum(n))
    min_mean = over(F.min(part_mean))
    mean = over(F.sum(n * part_mean)) / count
    # Between-group sum of squares: sum(n * (part_mean - mean)^2). Spark's covariance is numerically
    # stable; a naive sum of squares suffers catastrophic cancellation on large, similar volumes.
    ss_between = over(F.count(part_mean)) * (
        over(covar_pop(n * part_mean, part_mean)) - mean * over(covar_pop(n, part_mean))
    )
    ss_within = over(F.sum(n * variance))
    equal_mean_stats = moments(count, min_mean, ss_within / count)
    stats = moments(
        zeroifnull(count), mean, (ss_within + greatest(ss_between, lit(0.0))) / count
    )
    return when(min_mean == over(F.max(part_mean)), equal_mean_stats).otherwise(stats)


def merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two disjoint subsets. Either may be empty or null."""
    count = left["count"] + right["count"]
    delta = right["mean"] - left["mean"]
    sum_squares = (
        left["count"] * left["variance"]
        + right["count"] * right["variance"]
        + delta * delta * left["count"] * right["count"] / count
    )
    merged = moments(
        count, left["mean"] + delta * right["count"] / count, sum_squares / count
    )
    return (
        when((left["count"] > 0) & (right["count"] > 0), merged)
        .when(left["count"] > 0, left)
        .otherwise(right)
    )


def summarize_array(values: Column) -> Column:
    """Compute the moments of an array's elements."""

    def update_moments(acc: Column, value: Column) -> Column:
        count = acc["count"] + 1
        mean_delta = (value - acc["mean"]) / count
        variance = acc["count"] * (acc["variance"] / count + mean_delta * mean_delta)
        return moments(count, acc["mean"] + mean_delta, variance)

    return F.aggregate(
        values, moments(lit(0).cast("bigint"), lit(0.0), lit(0.0)), update_moments
    )


def population_stddev(stats: Column | str) -> Column:
    """Return the population standard deviation (divisor n), which is 0 for a single value."""
    return sqrt(as_column(stats)["variance"])


def sigma_threshold(
    mean: Column | str, stddev: Column | str, k: Column | float
) -> Column:
    """Return ``mean + k * stddev`` plus a floating-point tolerance.

    A computed standard deviation is inexact, so values within rounding error of the threshold
    are treated as equal to it.
    """
    mean = as_column(mean)
    margin = as_column(stddev) * k
    tolerance = when(
        margin > 0, (F.abs(mean) + margin) * _ROUNDING_TOLERANCE
    ).otherwise(0.0)
    return mean + margin + tolerance


def exceeds_sigma(
    value: Column | str, mean: Column | str, stddev: Column | str, k: Column | float = 3
) -> Column:
    """Check whether ``value > mean + k * stddev`` (strict and one-sided)."""
    return as_column(value) > sigma_threshold(mean, stddev, k)
