"""Trip duration distributions and outlier detection. Trips without a parseable duration are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofweek,
    first,
    posexplode,
    when,
)

from tripstats.functions.durations import parse_duration_seconds, in_minutes
from tripstats.operators.binning import (
    histogram_by_bin_count,
    histogram_by_width,
    with_bar_density,
)
from tripstats.operators.density import kernel_density
from tripstats.operators.joins import attach_summary
from tripstats.operators.outliers import (
    filter_above_fence,
    box_plot,
    trim_outliers,
    upper_fence,
    upper_fences,
    weighted_count_if,
)
from tripstats.operators.quantiles import (
    approximate_quantiles,
    equal_frequency_quantiles,
    frequency_table,
    weighted_quantiles,
    with_group_stats,
)
from tripstats.operators.sampling import sample_exact
from tripstats.operators.trips import COMPARED_GENDERS, ROUTE_KEY, filter_timed_trips
from tripstats.plans.inputs import load_raw_trips, load_origin_trips, load_route_trips
from tripstats.storage.workspace import materialize

HISTOGRAM_BINS = 80
BIN_MINUTES = 3
# Densities below this threshold are reported as 0.
NEGLIGIBLE_DENSITY = 1e-12


def duration_histogram(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of trip durations over their full range.

    Returns one row per bin, including empty bins, with its edges in minutes and its ``trip_count``. Bins are
    right-closed and centred on multiples of the bin width. The width is the range divided by ``bins - 1``, or 0.1
    minutes if all durations are equal.
    """
    return full_range_bins(materialize(_duration_frequencies(spark, data_dir)), bins)


def full_range_bins(frequencies: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """The rows of ``duration_histogram`` from a frequency table of ``seconds``."""
    return _format_histogram_in_minutes(
        histogram_by_bin_count(frequencies, "seconds", bins, width_if_constant=6)
    )


def weekday_duration_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of trip duration for each weekday, without sampling.

    Returns one row per weekday: ``n``, the exact quartiles in minutes, the whiskers (the most extreme durations within
    1.5 * IQR of the box), and the number of trips ``beyond_whiskers``.
    """
    trips = filter_timed_trips(load_raw_trips(spark, data_dir)).withColumn(
        "weekday", dayofweek("start_ts")
    )
    return weekday_box_plots(frequency_table(trips, "seconds", ["weekday"]))


def weekday_box_plots(frequencies: DataFrame) -> DataFrame:
    """Compute the ``weekday_duration_boxplot`` result from a frequency table of ``seconds`` by ``weekday``."""
    box_stats = box_plot(frequencies, "seconds", ["weekday"])
    stat_cols = map(in_minutes, ("whisker_low", "q1", "median", "q3", "whisker_high"))
    return box_stats.select("weekday", "n", *stat_cols, "beyond_whiskers")


def trip_sample(
    spark: SparkSession, data_dir: str, size: int = 20_000, seed: int = 0
) -> DataFrame:
    """Sample exactly ``size`` trips for plotting, or return all trips if there are fewer.

    Sampling is uniform, includes trips without a duration, and is deterministic for a given ``seed``. Returns one row
    per sampled trip, with its ``weekday`` and ``minutes``.
    """
    trips = load_raw_trips(spark, data_dir).select(
        "trip_id", "user_id", "start_ts", "duration_text"
    )
    return sample_exact(trips, size, ["trip_id"], seed).select(
        "trip_id",
        "user_id",
        "start_ts",
        dayofweek("start_ts").alias("weekday"),
        in_minutes(parse_duration_seconds("duration_text")).alias("minutes"),
    )


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose duration exceeds the upper Tukey fence, Q3 + 1.5 * IQR.

    Returns one row per outlier, with its ``minutes`` and the ``fence``. Short trips are never flagged.
    """
    trips = filter_timed_trips(load_raw_trips(spark, data_dir)).select(
        "trip_id", "user_id", "start_ts", "seconds"
    )
    outliers = filter_above_fence(
        trips, "seconds", upper_fences(frequency_table(trips, "seconds"), "seconds")
    )
    return outliers.select(
        "trip_id",
        "user_id",
        "start_ts",
        in_minutes("seconds").alias("minutes"),
        in_minutes("fence"),
    )


def outlier_histogram(
    spark: SparkSession, data_dir: str, bin_minutes: float = BIN_MINUTES
) -> DataFrame:
    """Compute a duration histogram of the trips flagged by ``duration_outliers``.

    Returns one row per bin from the shortest outlier to the longest, including empty bins, with its edges in minutes
    and its ``trip_count``.
    """
    return outlier_bins(
        materialize(_duration_frequencies(spark, data_dir)), bin_minutes
    )


def outlier_bins(frequencies: DataFrame, bin_minutes: float = BIN_MINUTES) -> DataFrame:
    """Compute the ``outlier_histogram`` result from a frequency table of ``seconds``."""
    outliers = filter_above_fence(
        frequencies, "seconds", upper_fences(frequencies, "seconds")
    ).drop("fence")
    return _format_histogram_in_minutes(
        histogram_by_width(outliers, "seconds", bin_minutes * 60)
    )


def duration_density_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of trip duration for genders M and F.

    Returns 512 grid points ``x`` per gender, from its shortest to its longest trip, with the ``density`` per minute
    over all its trips and the ``bandwidth`` used. A gender whose durations are all equal is omitted.
    """
    curves = kernel_density(_gender_frequencies(spark, data_dir), "seconds", ["gender"])
    density_per_minute = col("density") * 60
    density = when(
        density_per_minute >= NEGLIGIBLE_DENSITY, density_per_minute
    ).otherwise(0.0)
    return curves.select(
        "gender",
        "point_no",
        in_minutes("x"),
        in_minutes("bandwidth"),
        density.alias("density"),
    )


def duration_histogram_by_gender(
    spark: SparkSession, data_dir: str, bin_minutes: float = BIN_MINUTES
) -> DataFrame:
    """Compute duration histograms for genders M and F, normalized to unit area so unequal groups are comparable.

    Returns one row per gender and bin, including empty bins: edges in minutes, ``trip_count``, and ``density``, on the
    same scale as ``duration_density_by_gender``.
    """
    bins = histogram_by_width(
        _gender_frequencies(spark, data_dir), "seconds", bin_minutes * 60, ["gender"]
    )
    bins = bins.withColumns(
        {edge: in_minutes(edge) for edge in ("bin_low", "bin_high")}
    )
    return with_bar_density(bins, ["gender"]).withColumnRenamed("count", "trip_count")


def route_duration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip duration deciles for each route.

    Returns eleven rows per route, from ``decile`` 0 (minimum) to 10 (maximum), each with the route's trip count ``n``
    and the exact quantile in ``minutes``.
    """
    frequencies = frequency_table(
        load_route_trips(spark, data_dir), "seconds", ROUTE_KEY
    )
    deciles = equal_frequency_quantiles(frequencies, "seconds", 10, ROUTE_KEY)
    exploded = deciles.select(
        *ROUTE_KEY, "n", posexplode("points").alias("decile", "seconds")
    )
    return exploded.select(
        *ROUTE_KEY, "decile", "n", in_minutes("seconds").alias("minutes")
    )


def route_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's duration outlier rate using a per-route fence.

    A global fence flags most trips on long routes and almost none on short ones. Each route therefore gets its own
    ``route_fence`` in minutes, with the count and rate of its ``n`` trips above it. ``network_outliers`` counts its
    trips above the global fence for comparison.
    """
    frequencies = frequency_table(
        load_route_trips(spark, data_dir), "seconds", ROUTE_KEY
    )
    frequencies = with_group_stats(
        frequencies, ROUTE_KEY, quartiles=weighted_quantiles("seconds")
    )
    frequencies = attach_summary(
        frequencies, upper_fences(_duration_frequencies(spark, data_dir), "seconds")
    )
    route_fence = upper_fence(col("quartiles"))
    trip_count = F.sum("weight")
    outlier_count = weighted_count_if(col("seconds") > route_fence)
    return frequencies.groupBy(*ROUTE_KEY).agg(
        trip_count.alias("n"),
        in_minutes(first(route_fence)).alias("route_fence"),
        outlier_count.alias("route_outliers"),
        (outlier_count / trip_count).alias("outlier_rate"),
        weighted_count_if(col("seconds") > col("fence")).alias("network_outliers"),
    )


def iterated_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's non-stop duration by iteratively trimming upper outliers.

    Removing outliers lowers the fence and can expose more, so trimming repeats until convergence. Returns one row per
    route: the trip count ``n``, the number ``kept``, the number of ``rounds`` that removed trips, the ``final_fence``
    and the ``mean_minutes`` of the remaining trips.
    """
    trimmed = trim_outliers(
        frequency_table(load_route_trips(spark, data_dir), "seconds", ROUTE_KEY),
        "seconds",
        ROUTE_KEY,
    )
    return trimmed.select(
        *ROUTE_KEY,
        "n",
        "kept",
        col("passes").alias("rounds"),
        in_minutes("fence").alias("final_fence"),
        in_minutes("mean").alias("mean_minutes"),
    )


def approx_station_fences(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Count duration outliers per origin station using approximate quartiles.

    Returns one row per station: the trip count ``n``, ``q1`` and ``q3`` in minutes (each accurate to within
    ``rank_error * n`` ranks), the resulting upper ``fence``, and the exact number of ``outliers`` above it.
    """
    trips = load_origin_trips(spark, data_dir).select("trip_id", "origin_id", "seconds")
    sketch = approximate_quantiles("seconds", rank_error)
    # Sketch results depend on merge order, so materialize them to ensure retried tasks see the same fences.
    quartiles = materialize(trips.groupBy("origin_id").agg(sketch.alias("quantiles")))
    estimates = col("quantiles")
    return (
        attach_summary(trips, quartiles, ["origin_id"], spread_by=["trip_id"])
        .groupBy("origin_id")
        .agg(
            count("*").alias("n"),
            in_minutes(first(estimates[0])).alias("q1"),
            in_minutes(first(estimates[2])).alias("q3"),
            in_minutes(first(upper_fence(estimates))).alias("fence"),
            count_if(col("seconds") > upper_fence(estimates)).alias("outliers"),
        )
    )


def _duration_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency_table(
        filter_timed_trips(load_raw_trips(spark, data_dir)), "seconds"
    )


def _gender_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load_raw_trips(spark, data_dir).filter(
        col("gender").isin(*COMPARED_GENDERS)
    )
    return frequency_table(filter_timed_trips(trips), "seconds", ["gender"])


def _format_histogram_in_minutes(histogram: DataFrame) -> DataFrame:
    return histogram.select(
        "bin_no",
        in_minutes("bin_low"),
        in_minutes("bin_high"),
        col("count").alias("trip_count"),
    )
