"""Input loaders shared by multiple jobs."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripstats.operators.joins import join_lookup
from tripstats.operators.trips import (
    TRIP_ENDS,
    ROUTE_KEY,
    filter_known_routes,
    filter_one_way_trips,
    plausible_ages,
    repair_stations,
    filter_timed_trips,
    with_rider_age,
    with_speed,
)
from tripstats.plans.distance_table import DistanceTable
from tripstats.sources.holidays import parse_holiday_dates
from tripstats.sources.raw_files import read_lines
from tripstats.sources.routes import get_latest_distances
from tripstats.sources.tables import read_table

# Directed routes, as pairs of station ids or as a DataFrame of ``origin_id`` and ``dest_id``.
Routes = Sequence[Sequence[int]] | DataFrame


def load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip log without corrections."""
    return read_table(spark, data_dir, "trips")


def load_repaired_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with station corrections applied."""
    return repair_stations(
        load_raw_trips(spark, data_dir), read_table(spark, data_dir, "station_fixes")
    )


def build_route_table(spark: SparkSession, routes: Routes) -> DataFrame:
    """Return the distinct routes as a DataFrame."""
    if not isinstance(routes, DataFrame):
        id_arrays = {
            name: pa.array([route[index] for route in routes], pa.int64())
            for index, name in enumerate(ROUTE_KEY)
        }
        routes = spark.createDataFrame(pa.table(id_arrays))
    return routes.select(*ROUTE_KEY).distinct()


def load_route_trips(
    spark: SparkSession, data_dir: str, routes: Routes | None = None
) -> DataFrame:
    """Load repaired trips with both station ids and a duration in ``seconds``, optionally filtered to ``routes``."""
    if routes is None:
        return filter_timed_trips(
            filter_known_routes(load_repaired_trips(spark, data_dir))
        )
    trips = load_raw_trips(spark, data_dir)
    fixes = read_table(spark, data_dir, "station_fixes")
    if not isinstance(routes, DataFrame):
        # Predicates on repaired ids can't be pushed down to the scan, so pre-filter on the matching raw ids and names.
        for endpoint, ids in zip(TRIP_ENDS, zip(*routes)):
            names = [
                row.station_name
                for row in fixes.filter(col("station_id").isin(*set(ids))).collect()
            ]
            trips = trips.filter(
                col(f"{endpoint}_id").isin(*set(ids))
                | col(f"{endpoint}_name").isin(names)
            )
    return filter_timed_trips(
        join_lookup(
            repair_stations(trips, fixes),
            build_route_table(spark, routes),
            ROUTE_KEY,
            "left_semi",
        )
    )


def load_origin_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load repaired trips with a non-null ``origin_id`` and a duration in ``seconds``."""
    return filter_timed_trips(
        load_repaired_trips(spark, data_dir).filter(col("origin_id").isNotNull())
    )


def load_rider_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per rider with a plausible ``age``."""
    return plausible_ages(read_table(spark, data_dir, "registrations"))


def with_age(
    trips: DataFrame, data_dir: str, measure_on: DataFrame | None = None
) -> DataFrame:
    """Add the rider's ``age`` to each trip, dropping trips without a plausible age.

    Skewed rider keys are detected from ``measure_on``, which defaults to the raw trips.
    """
    spark = trips.sparkSession
    return with_rider_age(
        trips,
        load_rider_ages(spark, data_dir),
        measure_on or load_raw_trips(spark, data_dir),
    )


def load_road_distances(
    spark: SparkSession, data_dir: str, distances_dir: str | None = None
) -> DataFrame:
    """Load the latest known distance in ``metres`` for each directed pair of exact coordinates.

    Reads the ``route_distance_ingest`` output at ``distances_dir`` if given, otherwise parses ``route_responses``.
    """
    if distances_dir:
        return DistanceTable.existing(spark, distances_dir).read_roads()
    return get_latest_distances(read_table(spark, data_dir, "route_responses"))


def load_trips_with_speed(
    spark: SparkSession, data_dir: str, distances_dir: str | None = None
) -> DataFrame:
    """Load repaired one-way trips with ``metres``, ``seconds`` and ``kmh``, each null if unknown."""
    return with_speed(
        filter_one_way_trips(load_repaired_trips(spark, data_dir)),
        load_road_distances(spark, data_dir, distances_dir),
    )


def load_csv_lines(
    spark: SparkSession, data_dir: str, table_name: str, csv_dir: str | None
) -> DataFrame:
    """Load CSV lines from the files under ``csv_dir`` if given, otherwise from the input table ``table_name``."""
    return (
        read_lines(spark, csv_dir)
        if csv_dir
        else read_table(spark, data_dir, table_name)
    )


def load_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct ``holiday_date`` values from the holiday feeds."""
    return parse_holiday_dates(read_table(spark, data_dir, "holiday_feeds"))
