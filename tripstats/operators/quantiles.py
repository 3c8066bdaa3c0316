"""Exact quantiles, interpolated linearly at rank ``1 + (n - 1) * p``, and approximate quantiles.

Exact quantiles start by reducing a column to a *frequency table* in one scan. For a column with bounded cardinality,
such as age or time of day in seconds, each group's frequency table is small regardless of its row count, so
``with_group_stats``, ``weighted_quantiles`` and the operators built on them process it in one task. Use
``exact_quantiles``, which makes no such assumption, for high-cardinality IDs, timestamps and measurements.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    lit,
    percentile,
    percentile_approx,
    rint,
    struct,
    transform,
    try_divide,
    try_subtract,
    when,
)
from pyspark.sql.types import IntegralType

from tripstats.operators.columns import is_missing
from tripstats.operators.joins import attach_summary
from tripstats.storage.workspace import materialize

QUARTILES = (0.25, 0.5, 0.75)
# Maximum distinct values that ``exact_quantiles`` sorts in one task, and the number of buckets per range in each pass.
VALUES_PER_TASK = 262_144


def frequency_table(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct value, with its row count as ``weight``. Missing values are excluded."""
    return (
        df.filter(~is_missing(df, value_col))
        .groupBy(*by, value_col)
        .agg(count("*").alias("weight"))
    )


def with_group_stats(
    freq_df: DataFrame, by: Sequence[str], **stats: Column
) -> DataFrame:
    """Add named per-group aggregates to each row of a frequency table."""
    if by:
        return freq_df.withColumns(
            {name: stat.over(Window.partitionBy(*by)) for name, stat in stats.items()}
        )
    return attach_summary(
        freq_df, freq_df.agg(*(stat.alias(name) for name, stat in stats.items()))
    )


def weighted_quantiles(
    value_col: str, probabilities: Sequence[float] = QUARTILES
) -> Column:
    """Return an aggregate that computes an array of exact quantiles from a frequency table."""
    return percentile(value_col, list(probabilities), col("weight"))


def equal_frequency_quantiles(
    freq_df: DataFrame, value_col: str, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's size ``n`` and ``points``, the ``num_bins + 1`` quantile bin edges from min to max."""
    edges = weighted_quantiles(value_col, [i / num_bins for i in range(num_bins + 1)])
    if isinstance(freq_df.schema[value_col].dataType, IntegralType):
        # For integers, these quantiles are multiples of 1/num_bins, so rounding removes all floating-point error.
        edges = transform(edges, lambda edge: rint(edge * num_bins) / num_bins)
    return freq_df.groupBy(*by).agg(F.sum("weight").alias("n"), edges.alias("points"))


def exact_quantiles(
    freq_df: DataFrame,
    value_col: str,
    probabilities: Sequence[float] = QUARTILES,
    by: Sequence[str] = (),
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute each group's ``quantiles`` array from a numeric frequency table of any cardinality.

    Ranges too large to sort in one task are bucketed and counted, and only buckets containing a target rank go on to
    the next pass. One pass handles about 60 billion uniformly distributed values. Each pass rereads ``freq_df``, so
    materialize it first. Integer input produces decimal results to avoid floating-point rounding.
    """
    values_df = freq_df.select(*by, col(value_col).alias("_value"), "weight")
    fractions = [
        Fraction(probability).limit_denominator(1_000_000)
        for probability in probabilities
    ]
    has_target_rank = reduce(
        or_,
        (lower | upper for lower, upper in map(_contains_quantile_ranks, fractions)),
    )
    matched_df = _ranked_candidates(
        values_df, by, has_target_rank, values_per_task
    ).filter(has_target_rank)

    is_integral = isinstance(freq_df.schema[value_col].dataType, IntegralType)
    exact_value = col("_low").cast("decimal(20,0)" if is_integral else "double")
    return matched_df.groupBy(*by).agg(
        array(*(_interpolate(exact_value, p) for p in fractions)).alias("quantiles")
    )


def _ranked_candidates(
    df: DataFrame, by: Sequence[str], has_target_rank: Column, values_per_task: int
) -> DataFrame:
    """Return single-value ranges with their rank offsets within the group, covering at least every target rank."""
    too_large = col("_entries") > values_per_task
    ranges_df = df.groupBy(*by).agg(
        *_range_aggregates(),
        F.sum("weight").alias("_n"),
        lit(0).cast("long").alias("_below"),
    )
    if by and ranges_df.filter(too_large).isEmpty():
        window = Window.partitionBy(*by)
        weight_below = F.sum("weight").over(window.orderBy("_value")) - col("weight")
        return df.withColumns(
            {
                "_low": col("_value"),
                "_n": F.sum("weight").over(window),
                "_below": weight_below,
            }
        )
    while not ranges_df.filter(too_large).isEmpty():
        ranges_df = materialize(
            _split_ranges(df, ranges_df, by, _bucket(values_per_task)).filter(
                has_target_rank
            )
        )
    return _split_ranges(df, ranges_df, by, col("_value"))


def _range_aggregates() -> list[Column]:
    return [
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        count("*").alias("_entries"),
        F.sum("weight").alias("weight"),
    ]


def _contains_quantile_ranks(share: Fraction) -> list[Column]:
    """Return two predicates: whether a range contains the floor of a quantile's rank, and whether its ceiling."""
    ranks = (
        f"((_n - 1) * {share.numerator} + {bias}) div {share.denominator}"
        for bias in (0, share.denominator - 1)
    )
    return [expr(f"_below <= {rank} AND {rank} < _below + weight") for rank in ranks]


def _split_ranges(
    df: DataFrame, ranges_df: DataFrame, by: Sequence[str], bucket: Column
) -> DataFrame:
    """Split each range into non-empty buckets, with their bounds and the total weight of lower values as ``_below``."""
    grouped_df = ranges_df.groupBy(*by).agg(
        collect_list(struct("_n", "_low", "_high", "_below")).alias("_ranges")
    )
    candidates_df = attach_summary(df, grouped_df, by).select("*", inline("_ranges"))
    in_range_df = candidates_df.filter("_value BETWEEN _low AND _high")
    buckets_df = in_range_df.groupBy(*by, "_n", "_below", bucket.alias("_bucket")).agg(
        *_range_aggregates()
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*by, "_below").orderBy("_bucket")
    )
    return buckets_df.withColumn(
        "_below", col("_below") + cumulative_weight - col("weight")
    ).drop("_bucket")


def _bucket(num_buckets: int) -> Column:
    """Return a value's equal-width bucket index. Endpoints get their own buckets so even an infinite range shrinks."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    width = try_subtract(high, low)
    safe_fraction = try_divide(value / 2 - low / 2, high / 2 - low / 2)
    fraction = when(
        width < float("inf"), try_divide(try_subtract(value, low), width)
    ).otherwise(safe_fraction)
    return (
        when(value == low, -1)
        .when(value == high, num_buckets + 1)
        .otherwise(floor(fraction * num_buckets))
    )


def _interpolate(value: Column, share: Fraction) -> Column:
    lower, upper = (
        F.max(when(contains_rank, value))
        for contains_rank in _contains_quantile_ranks(share)
    )
    remainder = expr(
        f"CAST(max((_n - 1) * {share.numerator} % {share.denominator}) AS INT)"
    )
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * remainder / share.denominator
    )


def approximate_quantiles(
    value_col: str, rank_error: float, probabilities: Sequence[float] = QUARTILES
) -> Column:
    """Return an aggregate that estimates an array of quantiles in one scan, each within ``rank_error * n`` ranks."""
    return percentile_approx(value_col, list(probabilities), round(1 / rank_error))
