"""Network-wide usage by day, month, weekday and holiday. Days without trips are omitted, not zero-filled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_distinct,
    dayofweek,
    explode,
    lit,
    month,
    struct,
    when,
    zeroifnull,
)

from tripstats.functions.dates import month_name, weekday_name
from tripstats.operators.anova import level_pairs
from tripstats.operators.keys import slice_rows
from tripstats.operators.means import intervals_overlap, mean_interval
from tripstats.operators.trips import trip_date, with_holiday_flag, exclude_holidays
from tripstats.plans.inputs import load_holidays, load_raw_trips

ALL_DAYS, NO_HOLIDAYS = "all_days", "no_holidays"


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by start date, to track network growth.

    Returns one row per ``trip_date`` with its weekday number and name. Incomplete trips are included.
    """
    return count_by_day(load_raw_trips(spark, data_dir))


def count_by_day(trips: DataFrame) -> DataFrame:
    """Compute ``daily_trip_counts`` from a DataFrame of trips."""
    daily_counts = trips.groupBy(trip_date()).agg(count("*").alias("trip_count"))
    weekday = dayofweek("trip_date")
    return daily_counts.select(
        "trip_date",
        weekday.alias("weekday"),
        weekday_name(weekday).alias("weekday_name"),
        "trip_count",
    )


def monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by start month, to show seasonality.

    Returns one row per ``month_no`` with trips, including the month name. Each month is pooled across years.
    """
    return sum_by_month(
        load_raw_trips(spark, data_dir).select(trip_date(), lit(1).alias("trip_count"))
    )


def sum_by_month(counts: DataFrame) -> DataFrame:
    """Compute ``monthly_trip_counts`` from a DataFrame with ``trip_date`` and ``trip_count`` columns."""
    monthly_counts = counts.groupBy(month("trip_date").alias("month_no")).agg(
        F.sum("trip_count").alias("trip_count")
    )
    return monthly_counts.select(
        "month_no", month_name("month_no").alias("month_name"), "trip_count"
    )


def non_holiday_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out trips that start on a holiday, for analyses that holidays would distort.

    Returns one row per trip with its rider, start time and ``trip_date``. Weekends are kept, and a holiday applies only
    to its own year.
    """
    trips = load_raw_trips(spark, data_dir).select(
        "trip_id", "user_id", "start_ts", trip_date()
    )
    return exclude_holidays(trips, load_holidays(spark, data_dir))


def weekday_usage_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Estimate mean daily trips for each weekday, with a confidence interval.

    Returns one row per weekday: ``n_days``, ``mean_trips`` and its Student's t confidence interval, which is null for a
    single day or constant counts. ``sort_position`` runs from Saturday back to Sunday, the order in which a horizontal
    chart stacks its rows.
    """
    return with_weekday_sort_position(
        trips_per_weekday(daily_trip_counts(spark, data_dir), confidence)
    )


def weekday_usage_intervals_no_holidays(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Estimate mean daily trips for each weekday, excluding holidays because they lower the mean.

    The output has the same columns as ``weekday_usage_intervals``, except for ``sort_position``.
    """
    daily_counts = exclude_holidays(
        daily_trip_counts(spark, data_dir), load_holidays(spark, data_dir)
    )
    return trips_per_weekday(daily_counts, confidence)


def weekday_rider_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Estimate weekday usage in distinct riders rather than trips, so that a few heavy users can't dominate it.

    Returns one row per weekday: ``n_days``, ``mean_riders`` (the mean of the exact daily distinct rider counts) and its
    Student's t confidence interval.
    """
    daily_riders = (
        load_raw_trips(spark, data_dir)
        .groupBy(trip_date())
        .agg(count_distinct("user_id").alias("riders"))
    )
    intervals = mean_interval(
        daily_riders.withColumn("weekday", dayofweek("trip_date")),
        "riders",
        ["weekday"],
        confidence,
    )
    return intervals.withColumnsRenamed({"n": "n_days", "mean": "mean_riders"})


def weekday_interval_overlap(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compare weekday usage pairwise, for both the ``all_days`` and ``no_holidays`` day sets.

    Returns one row per ``day_set`` and weekday pair: the difference in mean daily trips (``mean_diff``, later weekday
    minus earlier) and whether the confidence intervals overlap. Disjoint intervals indicate a clear difference. The
    overlap flag is null if either interval is undefined.
    """
    return level_pairs(
        _intervals_by_day_set(spark, data_dir, confidence), "weekday", ["day_set"]
    ).select(
        "day_set",
        col("a.weekday").alias("weekday_a"),
        col("b.weekday").alias("weekday_b"),
        (col("b.mean") - col("a.mean")).alias("mean_diff"),
        intervals_overlap(col("a"), col("b")).alias("intervals_overlap"),
    )


def holiday_effect_by_weekday(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compare each weekday's mean daily trips with and without holidays.

    Returns one row per weekday: ``holidays_removed``, both means, the ``mean_change`` from excluding holidays, and
    whether the two confidence intervals overlap.
    """
    interval = struct("n", "mean", "ci_low", "ci_high")
    pivot_columns = [
        any_value(when(col("day_set") == name, interval), True).alias(name)
        for name in (ALL_DAYS, NO_HOLIDAYS)
    ]
    all_days = col(ALL_DAYS)
    no_holidays = col(NO_HOLIDAYS)
    return (
        _intervals_by_day_set(spark, data_dir, confidence)
        .groupBy("weekday")
        .agg(*pivot_columns)
        .select(
            "weekday",
            (all_days["n"] - zeroifnull(no_holidays["n"])).alias("holidays_removed"),
            all_days["mean"].alias("mean_all"),
            no_holidays["mean"].alias("mean_no_holidays"),
            (no_holidays["mean"] - all_days["mean"]).alias("mean_change"),
            intervals_overlap(all_days, no_holidays).alias("intervals_overlap"),
        )
    )


def with_weekday_sort_position(weekdays: DataFrame) -> DataFrame:
    """Add ``sort_position``, ordered from Saturday back to Sunday. Expects one row per weekday."""
    ordered = slice_rows(weekdays, [-col("weekday")], 7)
    return ordered.select(*weekdays.columns, col("position").alias("sort_position"))


def trips_per_weekday(daily_counts: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Aggregate ``daily_trip_counts`` output into ``n_days``, ``mean_trips`` and a confidence interval per weekday."""
    intervals = mean_interval(
        daily_counts, "trip_count", ["weekday", "weekday_name"], confidence
    )
    return intervals.withColumnsRenamed({"n": "n_days", "mean": "mean_trips"})


def _intervals_by_day_set(
    spark: SparkSession, data_dir: str, confidence: float
) -> DataFrame:
    """Compute weekday confidence intervals with and without holidays in a single scan of the trip log."""
    daily_counts = with_holiday_flag(
        daily_trip_counts(spark, data_dir), load_holidays(spark, data_dir)
    )
    day_sets = when(col("is_holiday"), lit([ALL_DAYS])).otherwise(
        lit([ALL_DAYS, NO_HOLIDAYS])
    )
    daily_counts = daily_counts.withColumn("day_set", explode(day_sets))
    return mean_interval(daily_counts, "trip_count", ["day_set", "weekday"], confidence)
