"""Pipeline that loads routing responses into a stored distance table and computes mean speed per rider."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tripstats.functions.durations import in_minutes
from tripstats.numerics.geography import great_circle_metres
from tripstats.operators.joins import join_lookup
from tripstats.operators.resolver import KEYS_PER_WRITE, Resolver
from tripstats.operators.trips import (
    COORDINATES,
    mean_speeds,
    filter_one_way_trips,
    with_seconds,
    with_speed,
)
from tripstats.plans.distance_table import RESOLVED, ROAD, DistanceTable
from tripstats.plans.inputs import load_repaired_trips
from tripstats.sources.tables import read_table
from tripstats.storage.table import rebuild_table
from tripstats.storage.workspace import Scratch, materialize, new_folder_path

# A sequence of rider ids, or a DataFrame with a ``user_id`` column.
Riders = Sequence[int] | DataFrame


def speed_study_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    riders: Riders | None = None,
    distance: Resolver = great_circle_metres,
    distances_dir: str | None = None,
    keys_per_write: int = KEYS_PER_WRITE,
) -> DataFrame:
    """Compute mean speeds for the given riders (default: all), including routes missing from the routing service.

    Routing responses are merged into the ``route_distances`` table. If ``distances_dir`` is set, that existing table is
    used instead and no responses are read. The ``distance`` resolver is called only for the riders' coordinate pairs
    missing from the table, and its results are cached there for reruns and restarts. Trips with a null, NaN or infinite
    coordinate are not resolved. The ``trip_speeds`` and ``rider_speeds`` tables are rebuilt from the updated table.

    Returns one row per rider with one-way trips. ``trip_count`` is broken down by distance source into ``road_trips``,
    ``resolved_trips`` and ``unknown_trips``; the other columns match ``rider_mean_speed``.
    """
    store_dir = store_dir or new_folder_path(spark, "study")
    if distances_dir:
        distances = DistanceTable.existing(spark, distances_dir)
    else:
        distances = DistanceTable(spark, f"{store_dir}/route_distances")
        distances.load(read_table(spark, data_dir, "route_responses"))

    with Scratch():
        trips = _with_finite_coordinates(
            filter_one_way_trips(
                _filter_by_riders(load_repaired_trips(spark, data_dir), riders)
            )
        )
        # A single aggregation gives both the pairs to resolve and the skewed keys to split in the join.
        pair_counts = materialize(
            trips.groupBy(*COORDINATES).agg(count("*").alias("weight"))
        )
        distances.complete(pair_counts, distance, keys_per_write)
        matched_distances = distances.read().join(
            pair_counts, list(COORDINATES), "left_semi"
        )
        speeds = with_speed(
            with_seconds(trips), matched_distances, ["source"], measure_on=pair_counts
        ).select(
            "trip_id",
            "user_id",
            "metres",
            "source",
            in_minutes("seconds").alias("minutes"),
            "kmh",
        )
        speeds = rebuild_table(f"{store_dir}/trip_speeds", speeds)

    source = col("source")
    rider_speeds = speeds.groupBy("user_id").agg(
        count("*").alias("trip_count"),
        count_if(source == ROAD).alias("road_trips"),
        count_if(source == RESOLVED).alias("resolved_trips"),
        count_if(source.isNull()).alias("unknown_trips"),
        *mean_speeds(),
    )
    return rebuild_table(f"{store_dir}/rider_speeds", rider_speeds)


def _filter_by_riders(trips: DataFrame, riders: Riders | None) -> DataFrame:
    if isinstance(riders, DataFrame):
        return join_lookup(
            trips,
            riders.select("user_id").distinct(),
            ["user_id"],
            "left_semi",
            spread_by=["trip_id"],
        )
    return trips if riders is None else trips.filter(col("user_id").isin(list(riders)))


def _with_finite_coordinates(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {name: when(F.abs(name) < math.inf, col(name)) for name in COORDINATES}
    )
