"""Data quality reports for the trip log: profiling, missing values and consistency checks."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofweek, expr, getbit, lit, trunc, when

from tripstats.functions.dates import (
    WEEKDAY_NAMES,
    to_epoch_seconds,
    weekday_name,
    year_month,
)
from tripstats.functions.durations import contains_hms, in_minutes
from tripstats.operators import profile
from tripstats.operators.columns import (
    FINGERPRINT_COLUMNS,
    is_missing,
    with_fingerprint,
)
from tripstats.operators.independence import independence_tests
from tripstats.operators.keys import slice_rows
from tripstats.operators.summary import describe_columns
from tripstats.operators.trips import (
    repair_stations,
    trip_date,
    explode_trip_ends,
    with_derived_columns,
    with_seconds,
)
from tripstats.plans.inputs import load_raw_trips, load_repaired_trips
from tripstats.sources.tables import RAW_TRIP_COLUMNS, read_table, table_path

NUMBER_COLUMNS = (
    "user_id",
    "origin_id",
    "origin_lon",
    "origin_lat",
    "dest_id",
    "dest_lon",
    "dest_lat",
    "minutes",
)
TIME_COLUMNS = ("start_ts", "end_ts", "trip_date")
TEXT_COLUMNS = (
    "gender",
    "origin_name",
    "origin_address",
    "duration_text",
    "dest_name",
    "dest_address",
)


def trip_log_preview(
    spark: SparkSession, data_dir: str, rows: int = 5, skip: int = 0
) -> DataFrame:
    """Preview raw values from the trip log.

    Returns the raw ``start_ts`` and ``duration_text`` of ``rows`` trips in ``trip_id`` order, starting at offset
    ``skip``, with a 1-based ``row_position``.
    """
    trips = load_raw_trips(spark, data_dir).select(
        "trip_id", "start_ts", "duration_text"
    )
    return slice_rows(trips, [col("trip_id")], rows, skip).withColumnRenamed(
        "position", "row_position"
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the trip log's columns by missing value count, before station repair.

    Returns one row per raw or derived column: ``missing`` (null, NaN, or a duration with no H:M:S part),
    ``completeness`` (1 - missing / *present*), the more conventional ``present_fraction``, and the rank as
    ``sort_position``.
    """
    return profile.missing_profile(
        with_derived_columns(load_raw_trips(spark, data_dir)).drop("trip_id")
    )


def missing_patterns_around_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing value patterns before and after station repair.

    Returns one row per ``stage`` (``before`` or ``after``) and ``pattern`` of missing columns, with its
    ``trip_count``; complete trips are excluded. ``columns_with_missing`` counts the columns with any missing value at
    that stage. Both stages are computed in a single scan.
    """
    trips = with_derived_columns(load_raw_trips(spark, data_dir))
    pattern = profile.missing_pattern(trips, RAW_TRIP_COLUMNS)
    repaired_trips = repair_stations(
        trips.withColumn("before", pattern),
        read_table(spark, data_dir, "station_fixes"),
    )
    patterns = repaired_trips.withColumn("after", pattern).unpivot(
        [], ["before", "after"], "stage", "pattern"
    )
    return profile.count_patterns(
        patterns, RAW_TRIP_COLUMNS, ["stage"]
    ).withColumnRenamed("count", "trip_count")


def missing_at_random_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether missing value rates differ by group, in which case dropping incomplete trips would bias results.

    Returns one row per raw column with missing values before repair and per ``factor`` (gender, origin name,
    destination name, weekday, month): the ``missing`` count, the factor's ``levels``, and Pearson's chi-squared test
    (see ``independence_tests``). Almost anything is significant in a large log, so use the effect size ``cramers_v``.
    """
    trips = load_raw_trips(spark, data_dir)
    missing_flags = {name: is_missing(trips, name) for name in RAW_TRIP_COLUMNS} | {
        "duration_text": ~contains_hms("duration_text")
    }
    factors = {name: name for name in ("gender", "origin_name", "dest_name")}
    factors |= {"weekday": dayofweek(trip_date()), "trip_month": year_month("start_ts")}
    tests = independence_tests(trips, missing_flags, factors).filter(
        "outcome != factor"
    )
    return tests.withColumnsRenamed({"outcome": "column_name", "events": "missing"})


def unidentified_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station names logged with a null id, as candidates for station fixes.

    Returns one row per ``trip_end`` (``origin`` or ``dest``) and exact ``station_name``, with its ``trip_count`` and
    ``has_fix``, which flags names that already have a fix.
    """
    incomplete_trips = load_raw_trips(spark, data_dir).filter(
        col("origin_id").isNull() | col("dest_id").isNull()
    )
    null_id_ends = explode_trip_ends(incomplete_trips, ["id", "name"]).filter(
        col("id").isNull()
    )
    counts = null_id_ends.groupBy("trip_end", col("name").alias("station_name")).agg(
        count("*").alias("trip_count")
    )
    fix_lookup = (
        read_table(spark, data_dir, "station_fixes")
        .select("station_name", lit(True).alias("fixed"))
        .distinct()
    )
    return counts.join(fix_lookup, "station_name", "left").select(
        "trip_end",
        "station_name",
        "trip_count",
        col("fixed").isNotNull().alias("has_fix"),
    )


def trip_summary_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ids, coordinates and minutes of the repaired trips, to detect out-of-range values.

    Returns one row per column: the value count ``n``, the ``missing`` count (null or NaN), and the exact minimum,
    quartiles, mean and maximum.
    """
    return summarize_numeric_columns(load_repaired_trips(spark, data_dir))


def summarize_numeric_columns(repaired_trips: DataFrame) -> DataFrame:
    """Compute the ``trip_summary_numbers`` statistics for the given repaired trips."""
    return profile.summarise_numbers(
        with_seconds(repaired_trips).withColumn("minutes", in_minutes("seconds")),
        NUMBER_COLUMNS,
    )


def trip_summary_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip start times, end times and dates, to check the log's actual date range.

    Returns one row per column: the value count ``n``, the ``missing`` count, and the exact minimum, quartiles, mean and
    maximum, rounded down to the second.
    """
    return profile.summarise_times(
        with_derived_columns(load_raw_trips(spark, data_dir)), TIME_COLUMNS
    )


def trip_summary_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw string columns, to detect values that would fail an exact match.

    Returns one row per column: the value count ``n``, the counts of ``missing``, ``empty`` and space-``padded`` values,
    and the minimum and maximum length.
    """
    return profile.summarise_texts(load_raw_trips(spark, data_dir), TEXT_COLUMNS)


def trip_summary_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed gender and weekday levels with their category codes and trip counts.

    Genders are not normalized, so variant spellings appear as separate levels. They are numbered in code point order,
    with 0 for null. Weekdays keep their usual numbers.
    """
    trips = load_raw_trips(spark, data_dir).withColumn(
        "weekday", weekday_name(dayofweek("start_ts"))
    )
    levels = profile.summarise_levels(
        trips, ["gender", "weekday"], {"weekday": WEEKDAY_NAMES}
    )
    return levels.withColumnRenamed("count", "trip_count")


def column_summary(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("registrations", "route_responses"),
    categories: Collection[str] = ("sex",),
) -> DataFrame:
    """Profile Parquet tables in the input directory, by default the two large ones that trips are joined to.

    Returns one row per ``table_name`` and column: its type, its ``missing`` count and, depending on the type, either
    the exact range, quartiles and mean, or string lengths. Boolean columns and any in ``categories`` report their mode.
    """

    def describe_table(name: str) -> DataFrame:
        df = spark.read.parquet(table_path(data_dir, name))
        return describe_columns(df, set(categories) & set(df.columns)).select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(DataFrame.union, map(describe_table, tables))


def approx_trip_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0002
) -> DataFrame:
    """Approximate the quartiles of rider id, start time, end time and minutes, for when exact summaries are too slow.

    Returns one row per column and ``quartile``, with the exact ``n`` and an ``estimate`` whose rank error is at most
    ``rank_error * n``. Timestamps are reported as wall-clock seconds since 1970.
    """
    numeric_columns = {
        "start_ts": to_epoch_seconds("start_ts"),
        "end_ts": to_epoch_seconds("end_ts"),
        "minutes": in_minutes("seconds"),
    }
    trips = with_seconds(load_raw_trips(spark, data_dir)).withColumns(numeric_columns)
    return profile.sketch_quartiles(trips, ["user_id", *numeric_columns], rank_error)


def trip_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate trips and trips with inconsistent times, per month.

    ``repeated`` counts duplicates on all columns except ``trip_id``, excluding the first occurrence. The other checks
    include duplicates: a null or unparseable duration, a null end time, an end before the start, and a
    ``duration_mismatch`` of more than one second between the logged duration and ``end_ts - start_ts``.
    """
    trips = with_fingerprint(
        with_seconds(load_raw_trips(spark, data_dir)), RAW_TRIP_COLUMNS
    )
    duration_text = col("duration_text")
    start = col("start_ts")
    end = col("end_ts")
    one_second = expr("INTERVAL '1' SECOND")
    checks = {
        "no_duration": duration_text.isNull(),
        "unreadable_duration": duration_text.isNotNull() & col("seconds").isNull(),
        "no_end": end.isNull(),
        "ends_before_start": end < start,
        "duration_mismatch": F.abs(end - start - one_second * col("seconds"))
        > one_second,
    }
    # Duplicates fail the same checks, so a failure bitmask can be grouped with the row fingerprint in a single shuffle.
    failure_mask = sum(
        when(check, 1 << bit).otherwise(0) for bit, check in enumerate(checks.values())
    )
    month = trunc(start.cast("date"), "month")
    fingerprint_counts = trips.groupBy(
        month.alias("month"), failure_mask.alias("failed"), *FINGERPRINT_COLUMNS
    ).count()
    row_count = col("count")
    monthly_counts = fingerprint_counts.groupBy("month").agg(
        F.sum(row_count).alias("trip_count"),
        F.sum(row_count - 1).alias("repeated"),
        *(
            F.sum(row_count * getbit("failed", lit(bit))).alias(name)
            for bit, name in enumerate(checks)
        ),
    )
    return monthly_counts.select(
        year_month("month").alias("trip_month"), *monthly_counts.columns[1:]
    )
