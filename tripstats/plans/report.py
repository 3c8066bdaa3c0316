"""Resumable pipeline that runs the full analysis and writes one table per result.

The raw log is read twice: once for cleaning and once for missing value profiling. Other results read the stored clean
trips, or a shared aggregate of them.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tripstats.operators.quantiles import frequency_table
from tripstats.operators.trips import (
    filter_known_routes,
    filter_one_way_trips,
    filter_timed_trips,
    with_rider_age,
    with_speed,
    exclude_holidays,
)
from tripstats.plans import (
    bootstraps,
    demographics,
    durations,
    history,
    inputs,
    quality,
    riders,
    slow_trips,
    speeds,
    stations,
    usage,
)
from tripstats.sources.tables import validate_tables, table_path
from tripstats.storage.files import get_path_fingerprint
from tripstats.storage.table import StoredTable
from tripstats.storage.workspace import Scratch, materialize, new_folder_path

INPUT_TABLES = (
    "trips",
    "registrations",
    "station_fixes",
    "holiday_feeds",
    "route_responses",
)

# Intermediate DataFrames shared by several results. Each is computed lazily, when a pending result first needs it.
SHARED_STAGES: dict[str, Callable[["_Run"], DataFrame]] = {
    "trips": lambda run: run["clean_trips"].withColumn(
        "seconds", F.round(col("minutes") * 60).cast("int")
    ),
    "ages": lambda run: materialize(inputs.load_rider_ages(*run.source)),
    "weekday_durations": lambda run: materialize(
        frequency_table(run["trips"], "seconds", ["weekday"])
    ),
    "durations": lambda run: run["weekday_durations"]
    .groupBy("seconds")
    .agg(F.sum("weight").alias("weight")),
    "route_trips": lambda run: filter_timed_trips(filter_known_routes(run["trips"])),
}
# Result builders by table name. Those with the most steps are submitted first to avoid stragglers.
RESULTS: dict[str, Callable[["_Run"], DataFrame]] = {
    "clean_trips": lambda run: history.build_clean_trips(*run.source),
    "missing_value_profile": lambda run: quality.missing_value_profile(*run.source),
    "rider_age_pyramid": lambda run: riders.rider_age_pyramid(*run.source),
    "route_bootstrap_interval": lambda run: bootstraps.correlation_intervals(
        bootstraps.route_bootstraps(with_rider_age(run["route_trips"], run["ages"]))
    ),
    "trip_summary_numbers": lambda run: quality.summarize_numeric_columns(run["trips"]),
    "age_band_tukey": lambda run: demographics.band_comparisons(
        demographics.band_moments(run["trips"], run["ages"])
    ),
    "rider_mean_speed": lambda run: speeds.compute_rider_speeds(
        with_speed(
            filter_one_way_trips(run["trips"]), inputs.load_road_distances(*run.source)
        )
    ),
    "route_slow_share_test": lambda run: slow_trips.run_slow_share_tests(
        slow_trips.count_slow_trips(run["route_trips"])
    ),
    "daily_trip_counts": lambda run: usage.count_by_day(run["trips"]),
    "station_before_after_test": lambda run: stations.run_before_after_tests(
        stations.count_station_days(run["trips"])
    ),
    "duration_histogram": lambda run: durations.full_range_bins(run["durations"]),
    "gender_duration_test": lambda run: demographics.compare_genders(run["trips"]),
    "route_power_curve": lambda run: slow_trips.compute_power_curves(
        run["route_slow_share_test"]
    ),
    "outlier_histogram": lambda run: durations.outlier_bins(run["durations"]),
    "weekday_duration_boxplot": lambda run: durations.weekday_box_plots(
        run["weekday_durations"]
    ),
    "weekday_usage_intervals": lambda run: usage.with_weekday_sort_position(
        usage.trips_per_weekday(run["daily_trip_counts"])
    ),
    "weekday_usage_intervals_no_holidays": lambda run: usage.trips_per_weekday(
        exclude_holidays(run["daily_trip_counts"], inputs.load_holidays(*run.source))
    ),
    "monthly_trip_counts": lambda run: usage.sum_by_month(run["daily_trip_counts"]),
}


def full_report_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    jobs_at_once: int = 6,
) -> DataFrame:
    """Write every result table under ``store_dir`` and return the row count of each stored table.

    Inputs are validated before anything is written. Each completed table is labelled with a fingerprint of the inputs,
    so a restart computes only incomplete or stale results. A failed result blocks only the results downstream
    of it.
    """
    validate_tables(spark, data_dir, INPUT_TABLES)
    with Scratch(), ThreadPoolExecutor(jobs_at_once) as pool:
        run = _Run(spark, data_dir, store_dir or new_folder_path(spark, "report"))
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run.__getitem__), name)
            for name in RESULTS
        }
    return reduce(
        DataFrame.unionByName,
        (
            future.result().agg(
                lit(name).alias("result_name"), count("*").alias("row_count")
            )
            for name, future in futures.items()
        ),
    )


class _Run:
    """Cache of a run's results and shared stages by name. Each is computed once, by the first thread to request it."""

    def __init__(self, spark: SparkSession, data_dir: str, store_dir: str):
        self.source = (spark, data_dir)
        fingerprints = [
            get_path_fingerprint(spark, table_path(data_dir, name))
            for name in INPUT_TABLES
        ]
        self._label = hashlib.sha256(repr(fingerprints).encode()).hexdigest()[:12]
        self._tables = {
            name: StoredTable(spark, f"{store_dir}/{name}") for name in RESULTS
        }
        self._locks: dict[str, Lock] = defaultdict(Lock)
        self._ready: dict[str, DataFrame] = {}
        self._context = copy_context()

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._ready:
                # Use the run's context so that data staged by any thread is cleaned up when the whole run ends.
                self._ready[name] = self._context.copy().run(self._compute, name)
        return self._ready[name]

    def _compute(self, name: str) -> DataFrame:
        if name in SHARED_STAGES:
            return SHARED_STAGES[name](self)
        table = self._tables[name]
        if table.label() != self._label:
            table.replace(RESULTS[name](self), self._label)
        return table.read()
