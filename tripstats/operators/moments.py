"""Sufficient statistics for confidence intervals, t-tests and ANOVA.

A sample of any size is aggregated map-side into one ``moments`` struct: ``n``, ``total``, ``low``, ``high`` and
``squares`` (the sum of squared deviations from the mean). ``squares`` is set to exactly 0 for a constant sample, since
merging partial variances would leave floating-point error that looks like real variance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    nanvl,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tripstats.functions import ColumnOrName, as_column


def moments(value: ColumnOrName) -> Column:
    """Return an aggregate expression for the moments of a group's values, ignoring null and NaN."""
    value = nanvl(as_column(value).cast("double"), lit(None))
    n = count(value)
    return _moments_struct(
        n, F.sum(value), F.min(value), F.max(value), var_pop(value) * n
    )


def mean_of(sample: Column) -> Column:
    """Return the sample mean, or null if the sample is empty."""
    return try_divide(sample["total"], sample["n"])


def variance_of_mean(sample: Column) -> Column:
    """Return the squared standard error of the mean, or null if the sample has fewer than two values."""
    return try_divide(try_divide(sample["squares"], sample["n"] - 1), sample["n"])


def pad_with_zeros(sample: Column, n: Column) -> Column:
    """Return the moments of the sample after zero-padding it to ``n`` values."""
    num_zeros = n - sample["n"]
    pad_value = when(num_zeros > 0, 0.0)
    sum_squares = sample["squares"] + mean_of(sample) ** 2 * sample["n"] * try_divide(
        num_zeros, n
    )
    low = least(sample["low"], pad_value)
    high = greatest(sample["high"], pad_value)
    return _moments_struct(
        n, coalesce(sample["total"], pad_value), low, high, sum_squares
    )


def pooled_moments(sample: Column) -> Column:
    """Return an aggregate expression that merges the moments of any number of samples without rescanning their rows."""
    n = zeroifnull(F.sum(sample["n"]))
    sum_squares = F.sum(sample["squares"]) + _between_sum_of_squares(sample)
    return _moments_struct(
        n,
        F.sum(sample["total"]),
        F.min(sample["low"]),
        F.max(sample["high"]),
        sum_squares,
    )


def pool_moments(moments_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the ``moments`` of each group's subgroups, such as the ages within an age band.

    Also returns the number of non-empty subgroups (``parts``) and the ``within`` and ``between`` sums of squares.
    """
    sample = col("_part")
    return (
        moments_df.withColumnRenamed("moments", "_part")
        .filter(sample["n"] > 0)
        .groupBy(*by)
        .agg(
            pooled_moments(sample).alias("moments"),
            count("*").cast("int").alias("parts"),
            F.sum(sample["squares"]).alias("within"),
            _between_sum_of_squares(sample).alias("between"),
        )
    )


def _between_sum_of_squares(sample: Column) -> Column:
    """Return the sum of ``n * (mean - overall mean)^2`` over the samples.

    This equals the number of samples times the covariance of ``total - n * overall mean`` and ``mean``. Covariances
    support map-side aggregation and avoid the catastrophic cancellation of subtracting raw sums of squares.
    """
    mean = mean_of(sample)
    grand_mean = try_divide(F.sum(sample["total"]), F.sum(sample["n"]))
    return F.abs(
        count(mean)
        * (covar_pop(sample["total"], mean) - grand_mean * covar_pop(sample["n"], mean))
    )


def _moments_struct(
    n: Column, total: Column, low: Column, high: Column, sum_squares: Column
) -> Column:
    sum_squares = when(low == high, 0.0).otherwise(sum_squares)
    return struct(
        n.alias("n"),
        total.alias("total"),
        low.alias("low"),
        high.alias("high"),
        sum_squares.alias("squares"),
    )
