"""Summaries of the ``replicates`` arrays returned by the bootstrap operators.

Each array has one element per resample regardless of group size, so summaries are computed per row without a shuffle.
Null, NaN and infinite replicates are excluded from all summaries.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_remove,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    get,
    lit,
    log2,
    posexplode,
    raise_error,
    sequence,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
)

from tripstats.functions.numpy_calls import call_per_group
from tripstats.numerics.resampling import percentile_rank, sort_finite_values
from tripstats.numerics.smoothing import density_curve
from tripstats.operators.bootstrap import RESAMPLES
from tripstats.operators.columns import with_column_evaluated_once
from tripstats.operators.density import CURVE_POINTS
from tripstats.operators.hypotheses import Alternative


def explode_replicates(df: DataFrame) -> DataFrame:
    """Return one row per group and ``replicate``, numbered from 1, with its ``statistic``."""
    exploded_df = df.select(
        "*", posexplode("replicates").alias("replicate", "statistic")
    )
    return exploded_df.withColumn("replicate", col("replicate") + 1).drop("replicates")


def collect_replicates(exploded_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect stored ``explode_replicates`` output back into one array of non-null ``replicates`` per group."""
    return exploded_df.groupBy(*by).agg(collect_list("statistic").alias("replicates"))


def percentile_interval(
    df: DataFrame,
    confidence: float = 0.95,
    alternative: Alternative | str = Alternative.TWO_SIDED,
    num_resamples: int = RESAMPLES,
) -> DataFrame:
    """Replace the ``replicates`` array with its count of finite values, and add ``std_error``, ``ci_low``, ``ci_high``.

    A one-sided interval has one infinite bound. Arrays must not be longer than ``num_resamples``.
    """
    alternative = Alternative(alternative)
    sorted_values = col("_ordered")
    m = F.size("_ordered")
    tail_mass = alternative.tail_mass(confidence)

    def interpolate_quantile(probability: float) -> Column:
        ranks = ",".join(
            str(percentile_rank(size, probability)) for size in range(num_resamples + 1)
        )
        rank = split(lit(ranks), ",").cast("array<double>")[m]
        lower, upper = (
            element_at(sorted_values, round_fn(rank).cast("int"))
            for round_fn in (floor, ceil)
        )
        size_error = raise_error(f"a group has more than {num_resamples} replicates")
        return when(m > num_resamples, size_error).otherwise(
            lower + (upper - lower) * (rank % 1)
        )

    def sum_squared_deviations(mean: Column) -> Column:
        return aggregate(
            sorted_values, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )

    sum_of_squares = aggregate(
        sorted_values,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: sum_squared_deviations(total / m),
    )
    return _with_sorted_replicates(df).select(
        *df.drop("replicates").columns,
        m.alias("replicates"),
        when(m > 1, sqrt(sum_of_squares / (m - 1))).alias("std_error"),
        when(
            m > 0,
            (
                -math.inf
                if alternative is Alternative.LESS
                else interpolate_quantile(tail_mass)
            ),
        ).alias("ci_low"),
        when(
            m > 0,
            (
                math.inf
                if alternative is Alternative.GREATER
                else interpolate_quantile(1 - tail_mass)
            ),
        ).alias("ci_high"),
    )


def replicate_histogram(
    df: DataFrame, width: float, low: float, high: float
) -> DataFrame:
    """Compute each group's histogram ``count`` and ``density`` over shared bins covering ``low`` to ``high``.

    Bin ``bin_no`` is right-closed and centred on ``bin_no * width``. ``low`` and ``high`` bound the statistic.
    """
    min_bin, max_bin = (math.ceil(bound / width - 0.5) for bound in (low, high))
    strides = transform(
        sequence(floor(log2(F.size("_ordered") + 1)), lit(0)), lambda bit: F.pow(2, bit)
    )

    def count_up_to(edge: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            return when(
                get("_ordered", count + stride - 1) <= edge, count + stride
            ).otherwise(count)

        return aggregate("_strides", lit(0), advance)

    # Use binary search to find the cumulative replicate count at each bin edge.
    cum_counts = transform(
        sequence(lit(min_bin), lit(max_bin + 1)),
        lambda i: count_up_to((i - 0.5) * width),
    )
    counts_df = with_column_evaluated_once(
        _with_sorted_replicates(df), "_strides", strides.cast("array<int>")
    )
    counts_df = with_column_evaluated_once(
        counts_df, "_running", cum_counts
    ).withColumn("_total", F.size("_ordered"))
    index = col("bin_no") - min_bin
    count = col("_running")[index + 1] - col("_running")[index]
    return counts_df.withColumn(
        "bin_no", explode(sequence(lit(min_bin), lit(max_bin)))
    ).select(
        *df.drop("replicates").columns,
        "bin_no",
        count.alias("count"),
        try_divide(count, col("_total") * width).alias("density"),
    )


def replicate_density(df: DataFrame, points: int = CURVE_POINTS) -> DataFrame:
    """Estimate each group's Gaussian kernel ``density`` and ``bandwidth`` at ``points`` evenly spaced ``x`` values.

    The curve spans the replicates, with an error of at most 0.4% of its peak. It is null if they are all equal.
    """

    def estimate_density(
        replicates: np.ndarray,
    ) -> tuple[float, float, float, np.ndarray]:
        return density_curve(sort_finite_values(replicates), points)

    passthrough_cols = df.drop("replicates").columns
    result_schema = (
        "_least double, _greatest double, bandwidth double, _densities array<double>"
    )
    curves_df = with_column_evaluated_once(
        df, "_curve", call_per_group(estimate_density, result_schema, "replicates")
    )
    curves_df = curves_df.select(*passthrough_cols, "_curve.*")
    x = col("_least") + (col("_greatest") - col("_least")) * (
        col("_index") / (points - 1)
    )
    return curves_df.select(
        "*", posexplode("_densities").alias("_index", "density")
    ).select(
        *passthrough_cols,
        (col("_index") + 1).alias("point_no"),
        x.alias("x"),
        "bandwidth",
        "density",
    )


def _with_sorted_replicates(df: DataFrame) -> DataFrame:
    finite_values = col("replicates")
    for non_finite in (math.nan, math.inf, -math.inf):
        finite_values = array_remove(finite_values, non_finite)
    return with_column_evaluated_once(
        df, "_ordered", sort_array(array_compact(finite_values))
    )
