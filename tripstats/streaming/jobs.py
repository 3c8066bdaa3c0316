"""Structured Streaming jobs.

Each call processes the files that have arrived since the last call with the same ``store_dir`` and returns the updated
table, so it can be scheduled at any interval. Trips can arrive months late and must still be counted, so no job uses
a watermark. Streaming state is one row per day, station, route or rider, never per trip, and the session from
``tripstats.session`` stores it in RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from tripstats.functions.aggregates import weighted_harmonic_mean
from tripstats.functions.dates import year_month
from tripstats.functions.durations import contains_hms
from tripstats.operators.columns import FINGERPRINT_COLUMNS, with_fingerprint
from tripstats.operators.joins import bloom_filter_by_keys
from tripstats.operators.merge import insert_new
from tripstats.operators.profile import completeness
from tripstats.operators.trips import (
    COORDINATES,
    ROUTE_KEY,
    clean,
    mean_speeds,
    filter_known_routes,
    filter_one_way_trips,
    repair_stations,
    filter_timed_trips,
    trip_date,
    with_speed,
)
from tripstats.plans.inputs import load_road_distances
from tripstats.plans.slow_trips import count_slow_trips, run_slow_share_tests
from tripstats.sources.tables import RAW_TRIP_COLUMNS, read_table, stream_table
from tripstats.storage.table import StoredTable
from tripstats.storage.workspace import Scratch, materialize, store_path
from tripstats.streaming.sinks import LiveTable, refresh_live_table, process_available

FILES_PER_BATCH = 1000
RIDER_SPEEDS_SCHEMA = "user_id bigint, usable_trips bigint, total_km double, harmonic_kmh double, weighted_kmh double"


def stream_clean_trips(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append cleaned, deduplicated trips to the ``distinct_trips`` table.

    Rows that differ only in ``trip_id`` are duplicates. Each trip is stored with its rider, start time, date, repaired
    station ids and ``minutes``. Duplicates can arrive arbitrarily far apart, so streaming state would be unbounded.
    Instead, each trip is stored with a fingerprint, and a batch is checked against the fingerprints in the monthly
    partitions it touches. Only the few that pass the batch's Bloom filter are shuffled.
    """
    trips = with_fingerprint(
        stream_table(spark, data_dir, "trips", files_per_batch), RAW_TRIP_COLUMNS
    )
    cleaned = clean(trips, read_table(spark, data_dir, "station_fixes")).select(
        "user_id", "start_ts", "trip_date", *ROUTE_KEY, "minutes", *FINGERPRINT_COLUMNS
    )
    table = StoredTable(
        spark,
        store_path(spark, store_dir, "distinct_trips"),
        cleaned.schema,
        year_month("trip_date"),
    )

    def append_new_trips(batch_df: DataFrame, _batch_id: int) -> None:
        insert_new(table, batch_df.distinct(), FINGERPRINT_COLUMNS)

    process_available(cleaned, append_new_trips, f"{table.path}/_checkpoint", "append")
    return table.read().drop(*FINGERPRINT_COLUMNS)


def stream_daily_trip_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ``live_daily_counts`` table for a usage dashboard.

    One row per ``trip_date`` with its ``trip_count``. Late-arriving trips count towards their start date.
    """
    trips = stream_table(spark, data_dir, "trips", files_per_batch)
    daily_counts = trips.groupBy(trip_date()).agg(count("*").alias("trip_count"))
    return refresh_live_table(
        daily_counts, ["trip_date"], store_path(spark, store_dir, "live_daily_counts")
    )


def stream_missing_monitor(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ``live_missing_values`` table for early detection of faulty docks.

    One row per month and raw origin name, with ``trip_count``, the ``missing_id`` and ``missing_duration`` counts,
    and ``duration_completeness``, defined as 1 - (missing durations / present durations).
    """
    trips = stream_table(spark, data_dir, "trips", files_per_batch)
    missing_duration_count = count_if(~contains_hms("duration_text"))
    stats = trips.groupBy(
        year_month("start_ts").alias("trip_month"), "origin_name"
    ).agg(
        count("*").alias("trip_count"),
        count_if(col("origin_id").isNull()).alias("missing_id"),
        missing_duration_count.alias("missing_duration"),
        completeness(missing_duration_count, count("*")).alias("duration_completeness"),
    )
    return refresh_live_table(
        stats,
        ["trip_month", "origin_name"],
        store_path(spark, store_dir, "live_missing_values"),
    )


def stream_route_slow_share(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the counts and p-values of ``route_slow_share_test`` in the ``live_slow_shares`` table.

    One row per route. Only routes updated by a batch are retested.
    """
    trips = filter_timed_trips(
        filter_known_routes(_stream_repaired_trips(spark, data_dir, files_per_batch))
    )
    return refresh_live_table(
        count_slow_trips(trips),
        ROUTE_KEY,
        store_path(spark, store_dir, "live_slow_shares"),
        finish=lambda counts: run_slow_share_tests(counts).drop("ci_low", "ci_high"),
    )


def stream_rider_speed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    distances_dir: str | None = None,
) -> DataFrame:
    """Maintain per-rider totals in the ``live_rider_speeds`` table.

    One row per rider with positive-speed trips: their count, ``total_km``, and both means from ``rider_mean_speed``.
    Speeds use the distances known when the trip arrives. Each batch shuffles only its own riders and routes. Pass the
    table written by ``route_distance_ingest`` as ``distances_dir`` to also skip parsing the routing responses.
    """
    trips = filter_one_way_trips(
        _stream_repaired_trips(spark, data_dir, files_per_batch)
    )
    trips = trips.select("trip_id", "user_id", *COORDINATES, "duration_text")
    path = store_path(spark, store_dir, "live_rider_speeds")
    table = LiveTable(spark, path, ["user_id"], StructType.fromDDL(RIDER_SPEEDS_SCHEMA))
    trip_count, *speed_aggs = mean_speeds()
    merge_aggs = [
        F.sum("usable_trips").alias("usable_trips"),
        F.sum("total_km").alias("total_km"),
        weighted_harmonic_mean("harmonic_kmh", "usable_trips").alias("harmonic_kmh"),
        weighted_harmonic_mean("weighted_kmh", "total_km").alias("weighted_kmh"),
    ]

    # Join per micro-batch, so distances can be pruned to the batch's routes and route skew can be measured.
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch():
            batch_df = materialize(batch_df)
            valid_df = with_speed(
                batch_df, bloom_filter_by_keys(distances, batch_df, COORDINATES)
            ).filter(col("kmh") > 0)
            totals = valid_df.groupBy("user_id").agg(
                trip_count, (F.sum("metres") / 1000).alias("total_km"), *speed_aggs
            )
            table.accumulate(materialize(totals), batch_id, merge_aggs)

    with Scratch():
        distances = load_road_distances(spark, data_dir, distances_dir)
        if not distances_dir:
            distances = materialize(distances)
        process_available(trips, process_batch, f"{path}/_checkpoint", "append")
    return table.read()


def stream_unregistered_riders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ``live_unregistered_riders`` table, used to follow up with riders who never registered.

    One row per unregistered rider, with ``trip_count`` and first and last start times; a registration removes the row.
    Both streams are unioned into one per-rider aggregation, so arrival order doesn't matter and, unlike a
    stream-stream join, no per-trip state is buffered.
    """
    trips = stream_table(spark, data_dir, "trips", files_per_batch).select(
        "user_id", "start_ts"
    )
    signups = stream_table(spark, data_dir, "registrations", files_per_batch).select(
        "user_id", "reg_id"
    )
    riders = (
        trips.unionByName(signups, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            count("start_ts").alias("trip_count"),
            F.min("start_ts").alias("first_start_ts"),
            F.max("start_ts").alias("last_start_ts"),
            (count("reg_id") > 0).alias("registered"),
        )
    )
    path = store_path(spark, store_dir, "live_unregistered_riders")
    return refresh_live_table(
        riders, ["user_id"], path, removed=col("registered")
    ).drop("registered")


def _stream_repaired_trips(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    trips = stream_table(spark, data_dir, "trips", files_per_batch)
    return repair_stations(trips, read_table(spark, data_dir, "station_fixes"))
