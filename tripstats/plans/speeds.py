"""Road distances, routing requests and distance lookups, and riding speeds.

Jobs parse the routing responses in the input, unless ``distances_dir`` points to the table maintained by
``route_distance_ingest``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest

from tripstats.functions.aggregates import weighted_harmonic_mean
from tripstats.functions.durations import in_minutes
from tripstats.functions.routing import build_route_query
from tripstats.numerics.geography import great_circle_metres
from tripstats.operators.binning import with_bands
from tripstats.operators.density import continuous_density
from tripstats.operators.resolver import KEYS_PER_WRITE, Resolver, resolve_once
from tripstats.operators.trips import (
    AGE_BREAKS,
    COMPARED_GENDERS,
    COORDINATES,
    mean_speeds,
    filter_one_way_trips,
)
from tripstats.plans.inputs import (
    load_trips_with_speed,
    load_repaired_trips,
    load_rider_ages,
    load_road_distances,
)
from tripstats.storage.table import StoredTable
from tripstats.storage.workspace import materialize, store_path

STATION_PAIR = (
    "origin_id",
    "origin_lat",
    "origin_lon",
    "dest_id",
    "dest_lat",
    "dest_lon",
)


def trip_speeds(
    spark: SparkSession, data_dir: str, distances_dir: str | None = None
) -> DataFrame:
    """Compute the speed of each one-way trip, assuming it followed the routing service's route.

    Returns one row per trip between differently named stations, with the latest known ``metres`` for its exact
    coordinates, ``minutes`` and ``kmh``. Unknown values are null, as is the speed of a zero-duration trip.
    """
    minutes = in_minutes("seconds").alias("minutes")
    return load_trips_with_speed(spark, data_dir, distances_dir).select(
        "trip_id", "user_id", "metres", minutes, "kmh"
    )


def rider_mean_speed(
    spark: SparkSession, data_dir: str, distances_dir: str | None = None
) -> DataFrame:
    """Compute each rider's harmonic and distance-weighted mean speed (see ``mean_speeds``).

    Returns one row per rider with one-way trips: ``trip_count``, the number of ``usable_trips`` (positive distance and
    duration), and ``harmonic_kmh`` and ``weighted_kmh`` over those trips. Both means are null if no trip is usable.
    """
    return compute_rider_speeds(load_trips_with_speed(spark, data_dir, distances_dir))


def compute_rider_speeds(trips_with_speed: DataFrame) -> DataFrame:
    """Compute ``rider_mean_speed`` from a DataFrame of one-way trips with speeds."""
    return trips_with_speed.groupBy("user_id").agg(
        count("*").alias("trip_count"), *mean_speeds()
    )


def speed_by_gender_and_age(
    spark: SparkSession, data_dir: str, distances_dir: str | None = None
) -> DataFrame:
    """Compute mean riding speed by age band for genders M and F.

    Returns one row per gender and five-year age band, aggregated over its ``n`` trips with a positive speed: the
    harmonic mean, the distance-weighted mean, and ``arithmetic_kmh`` to show the arithmetic mean's upward bias.
    """
    trips = load_trips_with_speed(spark, data_dir, distances_dir)
    trips = trips.filter(col("gender").isin(*COMPARED_GENDERS) & (col("kmh") > 0))
    riders = trips.groupBy("user_id", "gender").agg(
        *mean_speeds(), F.sum("metres").alias("metres"), F.sum("kmh").alias("kmh")
    )
    riders_with_age = riders.join(
        load_rider_ages(spark, data_dir).filter(col("age") > AGE_BREAKS[0]), "user_id"
    )
    n = F.sum("usable_trips")
    harmonic_mean = weighted_harmonic_mean("harmonic_kmh", "usable_trips")
    return (
        with_bands(riders_with_age, "age", AGE_BREAKS)
        .groupBy("gender", col("band").alias("age_band"))
        .agg(
            n.alias("n"),
            harmonic_mean.alias("harmonic_kmh"),
            weighted_harmonic_mean("weighted_kmh", "metres").alias("weighted_kmh"),
            # Clamp so that rounding can't push the arithmetic mean below the harmonic mean when all speeds are equal.
            greatest(F.sum("kmh") / n, harmonic_mean).alias("arithmetic_kmh"),
        )
    )


def speed_density_by_gender(
    spark: SparkSession, data_dir: str, distances_dir: str | None = None
) -> DataFrame:
    """Estimate the speed distribution for genders M and F, since a mean hides slow trips that made a detour.

    Returns 512 points ``x`` per gender, from its minimum to its maximum positive speed in km/h, with the exact Gaussian
    kernel ``density`` over those trips and the ``bandwidth`` used. A gender whose speeds are all equal has no curve.
    """
    trips = load_trips_with_speed(spark, data_dir, distances_dir)
    trips = trips.filter(col("gender").isin(*COMPARED_GENDERS) & (col("kmh") > 0))
    return continuous_density(trips, "kmh", ["gender"])


def pending_route_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    distances_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``route_requests`` with only the unresolved routes, to conserve the routing service's quota.

    Returns one row per observed one-way route with complete coordinates but no usable response: the ``request_text``
    to send and the route's ``trip_count``, which clients can use to prioritise requests.
    """
    routes = (
        filter_one_way_trips(load_repaired_trips(spark, data_dir))
        .groupBy(*COORDINATES)
        .count()
        .dropna()
    )
    pending = routes.join(
        load_road_distances(spark, data_dir, distances_dir),
        list(COORDINATES),
        "left_anti",
    )
    requests = pending.groupBy(
        build_route_query(*COORDINATES).alias("request_text")
    ).agg(F.sum("count").alias("trip_count"))
    table = StoredTable(spark, store_path(spark, store_dir, "route_requests"))
    table.replace(requests)
    return table.read()


def resolve_route_distances(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    distance: Resolver = great_circle_metres,
    keys_per_write: int = KEYS_PER_WRITE,
) -> DataFrame:
    """Resolve distances by calling an expensive user-supplied function once per station pair rather than per trip.

    Returns one row per observed one-way pair with complete ids and coordinates, with ``trip_count`` and ``metres``.
    ``distance`` is called as described in ``resolve_once`` and defaults to the great-circle distance. Results are
    cached in the ``resolved_distances`` table, so later runs resolve only new pairs and an interrupted run loses at
    most about ``keys_per_write`` results.
    """
    pairs = (
        filter_one_way_trips(load_repaired_trips(spark, data_dir))
        .groupBy(*STATION_PAIR)
        .agg(count("*").alias("trip_count"))
    )
    pairs = materialize(pairs.dropna())
    cache_dir = store_path(spark, store_dir, "resolved_distances")
    distances = resolve_once(
        pairs.select(*STATION_PAIR), distance, "metres", cache_dir, keys_per_write
    )
    return pairs.join(distances, list(STATION_PAIR), "left")
