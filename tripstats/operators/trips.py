"""Trip log transformations shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofweek,
    explode,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from tripstats.functions.aggregates import harmonic_mean, weighted_harmonic_mean
from tripstats.functions.durations import (
    extract_hms,
    parse_duration_seconds,
    in_minutes,
)
from tripstats.functions.routing import speed_kmh
from tripstats.operators.columns import with_column_evaluated_once
from tripstats.operators.joins import join_lookup
from tripstats.operators.keys import last_per_key
from tripstats.operators.patches import Patches

TRIP_ENDS = ("origin", "dest")
ROUTE_KEY = ("origin_id", "dest_id")
COORDINATES = ("origin_lat", "origin_lon", "dest_lat", "dest_lon")
# Maps each trip end attribute to the station correction column that overrides it.
CORRECTED_ATTRIBUTES = {
    "id": "station_id",
    "lon": "lon",
    "lat": "lat",
    "address": "address",
}
# Sort columns that order registrations from earliest to latest.
REGISTRATION_ORDER = ("file_year", "reg_id")
# Reported ages above this are treated as data entry errors.
MAX_PLAUSIBLE_AGE = 100
# Bin edges for the five-year age bands, (15,20] to (95,100].
AGE_BREAKS = range(15, 101, 5)
# Values of gender and sex included in comparisons (exact match).
COMPARED_GENDERS = ("M", "F")


def repair_stations(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite the id, coordinates and address of each trip end whose station name exactly matches a correction."""
    patches = Patches(corrections, "station_name")
    for end in TRIP_ENDS:
        column_mapping = {
            f"{end}_{attribute}": source
            for attribute, source in CORRECTED_ATTRIBUTES.items()
        }
        trips = patches.apply(
            trips, f"{end}_name", column_mapping, spread_by=["trip_id"]
        )
    return trips


def with_derived_columns(trips: DataFrame) -> DataFrame:
    """Trim ``duration_text`` to its H:M:S part, and add ``trip_date``, ``minutes`` and ``weekday``."""
    return trips.withColumns(
        {
            "duration_text": extract_hms("duration_text"),
            "trip_date": trip_date(),
            "minutes": in_minutes(parse_duration_seconds("duration_text")),
            "weekday": dayofweek("start_ts"),
        }
    )


def clean(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply station corrections and add derived columns, without filtering or deduplicating trips."""
    return with_derived_columns(repair_stations(trips, corrections)).withColumnRenamed(
        "duration_text", "duration_clock"
    )


def trip_date() -> Column:
    """Return the date a trip is attributed to: its local start date."""
    return col("start_ts").cast("date").alias("trip_date")


def with_seconds(trips: DataFrame) -> DataFrame:
    """Add the duration as integer ``seconds`` unless the column exists. Missing or unparseable durations are null."""
    if "seconds" in trips.columns:
        return trips
    return with_column_evaluated_once(
        trips, "seconds", parse_duration_seconds("duration_text")
    )


def filter_timed_trips(trips: DataFrame) -> DataFrame:
    """Add ``seconds`` and keep the trips with a non-null duration."""
    return with_seconds(trips).filter(col("seconds").isNotNull())


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """Keep trips where both station ids are non-null, including round trips."""
    return trips.filter(col("origin_id").isNotNull() & col("dest_id").isNotNull())


def filter_one_way_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose origin and destination names differ, since a round trip's distance can't be inferred."""
    return trips.filter(col("origin_name") != col("dest_name"))


def explode_trip_ends(trips: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Explode each trip into two rows, adding ``trip_end`` and that end's unprefixed attributes, such as ``lat``."""
    end_structs = [
        struct(
            lit(end).alias("trip_end"),
            *(col(f"{end}_{name}").alias(name) for name in attributes),
        )
        for end in TRIP_ENDS
    ]
    return trips.select("*", inline(array(*end_structs)))


def station_visits(trips: DataFrame) -> DataFrame:
    """Return one row per trip and distinct non-null ``station_id`` at either end, so a round trip counts once."""
    station_ids = array("origin_id", nullif("dest_id", "origin_id"))
    return trips.withColumn("station_id", explode(station_ids)).filter(
        col("station_id").isNotNull()
    )


def latest_registrations(
    registrations: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per rider, with the given attributes from their latest registration."""
    projected = registrations.select("user_id", *attributes, *REGISTRATION_ORDER)
    return last_per_key(projected, ["user_id"], REGISTRATION_ORDER).drop(
        *REGISTRATION_ORDER
    )


def plausible_ages(registrations: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``age`` for riders whose latest registration has a plausible age."""
    return latest_registrations(registrations, ["age"]).filter(
        col("age") <= MAX_PLAUSIBLE_AGE
    )


def with_rider_age(
    trips: DataFrame, ages: DataFrame, measure_on: DataFrame | None = None
) -> DataFrame:
    """Inner join the trips to ``ages`` on ``user_id``.

    If ``trips`` is expensive to compute, pass a cheaper table with roughly the same riders as ``measure_on`` for hot
    key detection.
    """
    return join_lookup(
        trips, ages, ["user_id"], "inner", spread_by=["trip_id"], measure_on=measure_on
    )


def with_speed(
    trips: DataFrame,
    distances: DataFrame,
    extra_columns: Sequence[str] = (),
    measure_on: DataFrame | None = None,
) -> DataFrame:
    """Join distances on exact coordinates and add ``metres``, ``seconds`` and ``kmh``, each null if unknown.

    ``extra_columns`` lists additional columns to select from ``distances``. See ``join_lookup`` for ``measure_on``.
    """
    distances = distances.select(*COORDINATES, "metres", *extra_columns)
    joined = join_lookup(
        trips, distances, COORDINATES, spread_by=["trip_id"], measure_on=measure_on
    )
    return with_seconds(joined).withColumn(
        "kmh", speed_kmh("metres", in_minutes("seconds"))
    )


def mean_speeds() -> list[Column]:
    """Return the ``usable_trips``, ``harmonic_kmh`` and ``weighted_kmh`` aggregates over trips with positive ``kmh``.

    The arithmetic mean would overstate speed, since fast trips take less time. The harmonic mean is correct for trips
    of equal length, and weighting it by distance gives total distance over total time.
    """
    kmh = when(col("kmh") > 0, col("kmh"))
    return [
        count(kmh).alias("usable_trips"),
        harmonic_mean(kmh).alias("harmonic_kmh"),
        weighted_harmonic_mean(kmh, "metres").alias("weighted_kmh"),
    ]


def with_holiday_flag(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday``, true where ``trip_date`` matches a ``holiday_date``. Holiday dates must be unique."""
    holiday_flags = holidays.select("holiday_date", lit(True).alias("is_holiday"))
    return join_lookup(df, holiday_flags, {"trip_date": "holiday_date"}).fillna(
        {"is_holiday": False}
    )


def exclude_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Drop rows whose ``trip_date`` is a holiday. Rows with a null date are kept."""
    return join_lookup(
        df, holidays.select("holiday_date"), {"trip_date": "holiday_date"}, "left_anti"
    )
