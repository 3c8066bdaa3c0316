"""Bands and histograms. Every band and bin is right-closed: ``(20,25]`` includes 25 but not 20."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    lit,
    sequence,
    size,
    when,
)

from tripstats.operators.quantiles import equal_frequency_quantiles, with_group_stats


def with_bands(
    df: DataFrame,
    value: str,
    breaks: Sequence[float] | Column,
    include_lowest: bool = False,
) -> DataFrame:
    """Add the 1-based ``band_no`` and the label ``band`` for ascending breaks, given as numbers or an array column.

    Both are null for values outside the breaks, and for the lowest break itself unless ``include_lowest`` is set.
    """
    value, edges, band_no = col(value), col("_breaks"), col("band_no")
    left_bracket = lit("(")
    raw_band_no = size(F.filter(edges, lambda edge: edge < value))
    if include_lowest:
        raw_band_no = when(value == get(edges, 0), 1).otherwise(raw_band_no)
        left_bracket = when(band_no == 1, "[").otherwise(left_bracket)
    low, high = (get(edges, index).cast("string") for index in (band_no - 1, band_no))
    return (
        df.withColumn(
            "_breaks", breaks if isinstance(breaks, Column) else lit(list(breaks))
        )
        .withColumn("band_no", raw_band_no)
        .withColumn("band_no", when(band_no.between(1, size(edges) - 1), band_no))
        .withColumn("band", concat(left_bracket, low, lit(","), high, lit("]")))
        .drop("_breaks")
    )


def equal_frequency_breaks(
    frequencies: DataFrame, value: str, num_bands: int
) -> Column:
    """Breaks for bands of about equal weight: a frequency table's quantiles, cut to whole numbers, repeats merged.

    Unlike ``ntile``, these bands never separate equal values. The result is a scalar subquery for ``with_bands``.
    """
    quantiles = equal_frequency_quantiles(frequencies, value, num_bands)
    return quantiles.select(
        array_distinct(col("points").cast("array<bigint>"))
    ).scalar()


def histogram_by_width(
    frequencies: DataFrame, value: str, width: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a histogram from a frequency table: ``bin_no``, ``bin_low``, ``bin_high`` and ``count``.

    Bin k is centred on ``k * width``. Bins cover the minimum to the maximum value, including empty bins. A minimum that
    falls on a bin edge is assigned to the bin above rather than to a separate bin.
    """
    return _histogram(frequencies, value, by, span=lit(float(width)), steps=lit(1))


def histogram_by_bin_count(
    frequencies: DataFrame,
    value: str,
    bins: int,
    by: Sequence[str] = (),
    width_if_constant: float = 0.1,
) -> DataFrame:
    """Like ``histogram_by_width``, with each group's bin width set to its range divided by ``bins - 1``."""
    if bins < 2:
        raise ValueError("a histogram needs at least two bins")
    extent = col("_greatest").cast("double") - col("_least")
    span = when(extent > 0, extent).otherwise(width_if_constant)
    steps = when(extent > 0, bins - 1).otherwise(1)
    return _histogram(frequencies, value, by, span, steps)


def _histogram(
    frequencies: DataFrame, value: str, by: Sequence[str], span: Column, steps: Column
) -> DataFrame:
    """Count values in bins of width ``span / steps``, kept as a ratio so integers are binned by one exact division."""
    bounds_df = with_group_stats(
        frequencies, by, _least=F.min(value), _greatest=F.max(value)
    )
    df = bounds_df.withColumns({"_span": span, "_steps": steps})

    def bin_position(name: str) -> Column:
        return (2.0 * col(name) * col("_steps") - col("_span")) / (2 * col("_span"))

    first_bin = floor(bin_position("_least")) + 1
    value_bin, last_bin = (
        greatest(first_bin, ceil(bin_position(name))) for name in (value, "_greatest")
    )
    # Explode the minimum value's row to every bin in its group, so that empty bins appear in the output.
    bin_numbers = when(
        col(value) == col("_least"), sequence(first_bin, last_bin)
    ).otherwise(array(value_bin))
    counts = (
        df.withColumn("bin_no", explode(bin_numbers))
        .groupBy(*by, "_span", "_steps", "bin_no")
        .agg(
            F.sum(when(col("bin_no") == value_bin, col("weight")).otherwise(0)).alias(
                "count"
            )
        )
    )
    low, high = (
        (col("bin_no") + offset) * col("_span") / col("_steps")
        for offset in (-0.5, 0.5)
    )
    return counts.select(
        *by, "bin_no", low.alias("bin_low"), high.alias("bin_high"), "count"
    )


def with_bar_density(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``density``, the bar height normalised so that each group's bars have a total area of 1."""
    total = F.sum("count").over(Window.partitionBy(*by))
    return histogram.withColumn(
        "density", col("count") / (total * (col("bin_high") - col("bin_low")))
    )
