"""Reports on rider registrations and how they relate to trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
    zeroifnull,
)

from tripstats.functions.dates import year_month
from tripstats.operators.binning import with_bands
from tripstats.operators.keys import find_conflicting_keys, audit_unmatched_keys
from tripstats.operators.merge import upsert_latest
from tripstats.operators.trips import (
    AGE_BREAKS,
    COMPARED_GENDERS,
    REGISTRATION_ORDER,
    latest_registrations,
)
from tripstats.plans.inputs import load_raw_trips
from tripstats.sources.signups import SIGNUP_TIME_FORMATS, parse_signup_time
from tripstats.sources.tables import read_table
from tripstats.storage.table import StoredTable
from tripstats.storage.workspace import store_path


def rider_age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations by sex (M and F) and five-year age band from 15 to 100, for a population pyramid.

    Registrations are not deduplicated by rider. The ``total`` for M is negated so that its bars extend to the left.
    """
    counts_by_age = (
        read_table(spark, data_dir, "registrations").groupBy("sex", "age").count()
    )
    sign = when(col("sex") == "M", -1).otherwise(1)
    return (
        _with_pyramid_age_band(counts_by_age)
        .groupBy("sex", "age_band")
        .agg((sign * F.sum("count")).alias("total"))
    )


def monthly_signups(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = SIGNUP_TIME_FORMATS
) -> DataFrame:
    """Count registrations and distinct riders per sign-up month.

    Dates are parsed with the first matching format in ``layouts``. Unparseable dates are grouped under the month
    ``unknown``, so every registration is counted once.
    """
    month = coalesce(
        year_month(parse_signup_time("signup_text", layouts)), lit("unknown")
    )
    return (
        read_table(spark, data_dir, "registrations")
        .groupBy(month.alias("signup_month"))
        .agg(
            count("*").alias("registration_count"),
            count_distinct("user_id").alias("riders"),
        )
    )


def unregistered_rider_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the riders and trips that an inner join to registrations would drop.

    Returns a single row: the log's distinct ``riders`` and ``trip_count``, and how many of each have no matching
    registration.
    """
    audit = audit_unmatched_keys(
        load_raw_trips(spark, data_dir),
        read_table(spark, data_dir, "registrations"),
        "user_id",
    )
    return audit.toDF(
        "riders", "unregistered_riders", "trip_count", "unregistered_trips"
    )


def conflicting_rider_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List riders with conflicting ages across registrations, whose trips would fan out in a plain join.

    Returns one row per such rider with ``distinct_ages``, which counts null as a distinct value.
    """
    conflicts = find_conflicting_keys(
        read_table(spark, data_dir, "registrations"), ["user_id"], "age"
    )
    return conflicts.withColumnRenamed("variants", "distinct_ages")


def usage_per_registered_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trips per registered rider, to compare usage across groups of different sizes.

    Returns one row per sex (M and F) and five-year age band, taken from each rider's latest registration: ``riders``,
    ``active_riders`` (at least one trip), ``trip_count``, and ``trips_per_rider``, which includes inactive riders.
    """
    riders = latest_registrations(
        read_table(spark, data_dir, "registrations"), ["sex", "age"]
    )
    trip_counts = load_raw_trips(spark, data_dir).groupBy("user_id").count()
    counts_by_age = (
        riders.join(trip_counts, "user_id", "left")
        .groupBy("sex", "age")
        .agg(
            count("*").alias("riders"),
            count("count").alias("active_riders"),
            zeroifnull(F.sum("count")).alias("trip_count"),
        )
    )
    totals = [
        F.sum(name).alias(name) for name in ("riders", "active_riders", "trip_count")
    ]
    counts_by_band = (
        _with_pyramid_age_band(counts_by_age).groupBy("sex", "age_band").agg(*totals)
    )
    return counts_by_band.withColumn(
        "trips_per_rider", col("trip_count") / col("riders")
    )


def rider_table_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert each rider's latest registration, including null values, into the ``riders`` table.

    Each input year is merged as one batch. The upsert is idempotent and handles out-of-order years. An interrupted run
    leaves the table as of the last completed batch.
    """
    registrations = read_table(spark, data_dir, "registrations").select(
        "user_id", "age", "sex", *REGISTRATION_ORDER
    )
    riders = StoredTable(
        spark, store_path(spark, store_dir, "riders"), registrations.schema
    )
    for (year,) in sorted(registrations.select("file_year").distinct().collect()):
        upsert_latest(
            riders,
            registrations.filter(col("file_year") == year),
            ["user_id"],
            REGISTRATION_ORDER,
        )
    return riders.read()


def _with_pyramid_age_band(df: DataFrame) -> DataFrame:
    """Add a five-year ``age_band``, keeping only rows with sex M or F and an age within the bands."""
    binned = with_bands(
        df.filter(col("sex").isin(*COMPARED_GENDERS)), "age", AGE_BREAKS
    )
    return binned.filter(
        col("age").between(AGE_BREAKS[0] + 1, AGE_BREAKS[-1])
    ).withColumnRenamed("band", "age_band")
