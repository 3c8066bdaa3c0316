"""Outlier detection and box plots using the interquartile range (IQR). A value equal to a fence is not an outlier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    lit,
    sort_array,
    struct,
    when,
)

from tripstats.functions.numpy_calls import call_per_group
from tripstats.numerics.fences import trim_until_stable
from tripstats.operators.columns import is_missing, with_column_evaluated_once
from tripstats.operators.joins import attach_summary
from tripstats.operators.quantiles import weighted_quantiles, with_group_stats

# Distance from a quartile to its Tukey fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def upper_fence(quartiles: Column) -> Column:
    """Return the upper fence for a ``[q1, median, q3]`` array."""
    return quartiles[2] + IQR_MULTIPLIER * (quartiles[2] - quartiles[0])


def lower_fence(quartiles: Column) -> Column:
    """Return the lower fence for a ``[q1, median, q3]`` array."""
    return quartiles[0] - IQR_MULTIPLIER * (quartiles[2] - quartiles[0])


def upper_fences(
    freq_df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's upper ``fence`` from a frequency table."""
    return freq_df.groupBy(*by).agg(
        upper_fence(weighted_quantiles(value_col)).alias("fence")
    )


def filter_above_fence(
    df: DataFrame, value_col: str, fences_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose value is strictly above their group's fence, with the ``fence`` column added."""
    return attach_summary(df, fences_df, by).filter(
        ~is_missing(df, value_col) & (col(value_col) > col("fence"))
    )


def weighted_count_if(condition: Column) -> Column:
    """Return an aggregate that sums ``weight`` over the frequency table rows matching ``condition``."""
    return F.sum(when(condition, col("weight")).otherwise(0))


def box_plot(freq_df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's ``n``, quartiles, whiskers (min and max within the fences) and ``beyond_whiskers``."""
    quartiles = col("_quartiles")
    within_fences = col(value_col).between(
        lower_fence(quartiles), upper_fence(quartiles)
    )
    return (
        with_group_stats(freq_df, by, _quartiles=weighted_quantiles(value_col))
        .groupBy(*by)
        .agg(
            F.sum("weight").alias("n"),
            F.min(when(within_fences, col(value_col))).alias("whisker_low"),
            *(
                first(quartiles[index]).alias(name)
                for index, name in enumerate(("q1", "median", "q3"))
            ),
            F.max(when(within_fences, col(value_col))).alias("whisker_high"),
            weighted_count_if(~within_fences).alias("beyond_whiskers"),
        )
    )


def trim_outliers(
    freq_df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Remove each group's values above its upper fence, recompute the fence, and repeat until nothing is removed.

    Returns ``n``, the ``kept`` count, the number of ``passes`` that removed values, the final ``fence`` and the
    trimmed ``mean``. A group's frequency table is bounded, so all passes run in one task to avoid a shuffle per pass.
    """
    entries = sort_array(
        collect_list(struct(col(value_col).cast("double").alias("value"), "weight"))
    )
    grouped_df = (
        freq_df.groupBy(*by)
        .agg(F.sum("weight").alias("n"), entries.alias("_rows"))
        .filter(col("n") > 0)
    )
    result_schema = "kept bigint, passes int, fence double, mean double"
    trimmed = call_per_group(
        trim_until_stable,
        result_schema,
        "_rows.value",
        "_rows.weight",
        lit(IQR_MULTIPLIER),
    )
    return with_column_evaluated_once(grouped_df, "_trimmed", trimmed).select(
        *by, "n", "_trimmed.*"
    )
