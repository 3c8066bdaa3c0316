"""Gaussian kernel density estimation (KDE)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exp,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tripstats.numerics.smoothing import BANDWIDTH_FACTOR, NORMAL_IQR
from tripstats.operators.joins import attach_summary
from tripstats.operators.quantiles import (
    exact_quantiles,
    weighted_quantiles,
    with_group_stats,
)
from tripstats.session import get_target_parallelism
from tripstats.storage.workspace import materialize

CURVE_POINTS = 512
# Kernels are truncated at this many bandwidths, where they fall below 1e-31 of their peak.
KERNEL_CUTOFF = 12


def kernel_density(
    frequencies: DataFrame,
    value: str,
    by: Sequence[str] = (),
    grid_size: int = CURVE_POINTS,
) -> DataFrame:
    """Estimate each group's ``density`` at ``grid_size`` evenly spaced points ``x`` from its minimum to its maximum.

    The ``bandwidth`` follows Silverman's rule of thumb. Each row of the frequency table contributes a kernel to nearby
    grid points, so cost scales with the number of distinct values rather than source rows. Groups with a single
    distinct value produce no curve. Each group's bandwidth is computed in one task, so the column must have bounded
    cardinality (e.g. time of day); otherwise use ``continuous_density``.
    """
    df = _with_bandwidth(
        frequencies.select(*by, col(value).cast("double").alias("_value"), "weight"), by
    )
    # The window functions leave each group in one partition, so repartition before the expensive kernel evaluation.
    return _sum_kernels(
        df.repartition(get_target_parallelism(df.sparkSession), "_value"), by, grid_size
    )


def continuous_density(
    df: DataFrame, value: str, by: Sequence[str] = (), grid_size: int = CURVE_POINTS
) -> DataFrame:
    """Compute the same curves as ``kernel_density`` from raw rows of a high-cardinality column, such as speed.

    Accuracy is the same, but no task holds an entire large group: quartiles come from a bucket search, and kernels are
    summed map-side before the shuffle. Null, NaN and infinite values are ignored.
    """
    finite_df = df.select(*by, col(value).cast("double").alias("_value")).filter(
        F.abs("_value") < math.inf
    )
    frequencies = materialize(
        finite_df.groupBy(*by, "_value").agg(count("*").alias("weight"))
    )
    quartiles = exact_quantiles(frequencies, "_value", by=by).select(
        *by, col("quantiles").alias("_quartiles")
    )
    joined_df = attach_summary(
        frequencies, materialize(quartiles), by, spread_by=["_value"]
    )
    # Centre on the median, which is within one standard deviation of the mean, to avoid catastrophic cancellation.
    deviation = col("_value") - col("_quartiles")[1]
    weight = col("weight")
    n = F.sum("weight")
    sum_squares = F.sum(weight * deviation**2) - F.sum(weight * deviation) ** 2 / n
    group_stats = joined_df.groupBy(*by).agg(
        n.alias("_n"),
        F.min("_value").alias("_least"),
        F.max("_value").alias("_greatest"),
        _bandwidth(
            n, sum_squares, first(col("_quartiles")[2] - col("_quartiles")[0])
        ).alias("bandwidth"),
    )
    return _sum_kernels(
        attach_summary(frequencies, materialize(group_stats), by, spread_by=["_value"]),
        by,
        grid_size,
    )


def _sum_kernels(df: DataFrame, by: Sequence[str], grid_size: int) -> DataFrame:
    centre, minimum, bandwidth, step = map(
        col, ("_value", "_least", "bandwidth", "_step")
    )
    df = df.withColumn("_step", (col("_greatest") - minimum) / (grid_size - 1)).filter(
        step > 0
    )
    first_index = greatest(
        floor(try_divide(centre - minimum - KERNEL_CUTOFF * bandwidth, step)), lit(0)
    )
    last_index = least(
        ceil(try_divide(centre - minimum + KERNEL_CUTOFF * bandwidth, step)),
        lit(grid_size - 1),
    )
    # Evaluate the minimum's kernel over the whole grid so that points far from any value still appear in the output.
    grid_indices = sequence(
        first_index, when(centre == minimum, grid_size - 1).otherwise(last_index)
    )
    x = minimum + col("_index") * step
    kernel = exp(-(((x - centre) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(math.tau)
    )
    return (
        df.withColumn("_index", explode(grid_indices))
        .groupBy(*by, (col("_index") + 1).cast("int").alias("point_no"))
        .agg(
            first(x).alias("x"),
            first(bandwidth).alias("bandwidth"),
            F.sum(col("weight") / col("_n") * kernel).alias("density"),
        )
    )


def _with_bandwidth(df: DataFrame, by: Sequence[str]) -> DataFrame:
    value, weight, n, quartiles = map(col, ("_value", "weight", "_n", "_quartiles"))
    df = with_group_stats(
        df,
        by,
        _n=F.sum(weight),
        _total=F.sum(value * weight),
        _least=F.min(value),
        _greatest=F.max(value),
        _quartiles=weighted_quantiles("_value"),
    )
    df = with_group_stats(
        df, by, _squares=F.sum(weight * (value - col("_total") / n) ** 2)
    )
    return df.withColumn(
        "bandwidth", _bandwidth(n, col("_squares"), quartiles[2] - quartiles[0])
    )


def _bandwidth(n: Column, sum_squares: Column, iqr: Column) -> Column:
    scale = least(sqrt(try_divide(sum_squares, n - 1)), when(iqr > 0, iqr / NORMAL_IQR))
    return BANDWIDTH_FACTOR * scale * n**-0.2
