"""Jobs that build and maintain persisted copies of the trip log.

The ``trip_history`` table is initialized from the log, with an extra ``delivered_in`` column that records the source
file of each trip merged later. It is partitioned by month, so jobs read and rewrite only the affected partitions.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    row_number,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tripstats.functions.dates import year_month
from tripstats.operators.joins import join_lookup, anti_join_history
from tripstats.operators.keys import first_per_key
from tripstats.operators.merge import insert_new
from tripstats.operators.trips import (
    CORRECTED_ATTRIBUTES,
    clean,
    repair_stations,
    trip_date,
    explode_trip_ends,
)
from tripstats.plans.inputs import load_csv_lines, load_raw_trips
from tripstats.sources.csv_lines import LINE_KEY, read_by_position
from tripstats.sources.tables import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, read_table
from tripstats.storage.table import StoredTable
from tripstats.storage.workspace import Scratch, materialize, store_path

# Columns that must be non-null in an incoming trip, and the natural key used for deduplication.
REQUIRED_COLUMNS = ("user_id", "start_ts", "origin_name", "dest_name")
TRIP_KEY_COLUMNS = ("user_id", "start_ts", "origin_name")
# New ids are assigned independently in this many hash buckets, to avoid numbering all rows in a single task.
ID_BUCKETS = 16_384


def clean_trips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the analyst-facing ``clean_trips`` table from the trip log.

    No trips are dropped. Station corrections are applied by exact name match, ``duration_text`` is reduced to
    ``duration_clock``, and ``trip_date``, ``minutes`` and ``weekday`` are added. Missing durations are not imputed from
    the end time. Duplicate corrections for a station raise a ``ValueError`` before anything is written.
    """
    table = StoredTable(spark, store_path(spark, store_dir, "clean_trips"))
    table.replace(build_clean_trips(spark, data_dir))
    return table.read()


def build_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the DataFrame that ``clean_trips`` writes."""
    return clean(
        load_raw_trips(spark, data_dir), read_table(spark, data_dir, "station_fixes")
    )


def get_or_create_history(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> StoredTable:
    """Return the trip history table, initializing it from the trip log if it doesn't exist."""
    raw_trips = load_raw_trips(spark, data_dir).withColumn(
        "delivered_in", lit(None).cast("string")
    )
    history = StoredTable(
        spark,
        store_path(spark, store_dir, "trip_history"),
        raw_trips.schema,
        year_month("start_ts"),
    )
    if not history.exists():
        history.replace(raw_trips)
    return history


def trip_delivery_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Merge a batch of trips into the history and return daily counts of logged and inserted trips.

    The batch is read from the files under ``csv_dir`` if given, otherwise from ``trip_csv_lines``. Trips whose key
    (rider, start time, origin name) is not in the history are inserted with a new ``trip_id``. Malformed lines and
    trips missing a required value go to ``trip_history_quarantine``. The insert is atomic and idempotent, so it is safe
    to retry a failed run or replay a batch.
    """
    history = get_or_create_history(spark, data_dir, store_dir)
    merge_new_trips(history, load_csv_lines(spark, data_dir, "trip_csv_lines", csv_dir))
    return (
        history.read()
        .groupBy(trip_date())
        .agg(
            count_if(col("delivered_in").isNull()).alias("logged_trips"),
            count("delivered_in").alias("inserted_trips"),
            count("*").alias("total_trips"),
        )
    )


def merge_new_trips(history: StoredTable, lines: DataFrame) -> None:
    """Parse the CSV lines and insert the first record for each trip key not already in the history."""
    accepted, rejected = read_by_position(lines, RAW_TRIP_SCHEMA, REQUIRED_COLUMNS)
    insert_new(
        StoredTable(history.spark, f"{history.path}_quarantine"), rejected, LINE_KEY
    )
    with Scratch():
        _append_new_trips(history, materialize(accepted))


def _append_new_trips(history: StoredTable, incoming: DataFrame) -> None:
    existing = history.read(history.partitions_of(incoming)).withColumn(
        "origin_name", trim("origin_name")
    )
    new_trips = materialize(
        anti_join_history(
            first_per_key(incoming, TRIP_KEY_COLUMNS, LINE_KEY),
            existing,
            TRIP_KEY_COLUMNS,
        )
    )
    if new_trips.isEmpty():
        return

    max_id = history.read().agg(zeroifnull(F.max("trip_id"))).scalar()
    bucket_row_number = (
        row_number().over(Window.partitionBy("lane").orderBy(*LINE_KEY)).cast("long")
    )
    new_trips = new_trips.withColumn(
        "lane", pmod(xxhash64(*LINE_KEY), lit(ID_BUCKETS))
    ).withColumn("turn", bucket_row_number)
    trip_id = max_id + 1 + (col("turn") - 1) * ID_BUCKETS + col("lane")
    history.append(
        new_trips.select(
            trip_id.alias("trip_id"),
            *RAW_TRIP_COLUMNS,
            col("file_name").alias("delivered_in"),
        )
    )


def station_fix_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill station corrections into the trip history and report the impact of each.

    Returns one row per correction, computed against the original log so that reruns give the same counts. Each trip
    endpoint in ``matched_ends`` is *filled* if it had no id, *corrected* if its id, coordinates or address differed,
    and *unchanged* otherwise.
    """
    fixes = read_table(spark, data_dir, "station_fixes")
    backfill(get_or_create_history(spark, data_dir, store_dir), fixes)
    effects = ("filled", "corrected", "unchanged")
    counts = (
        _match_corrected_endpoints(load_raw_trips(spark, data_dir), fixes)
        .groupBy("station_name")
        .agg(
            count("*").alias("matched"),
            *(count_if(col("effect") == effect).alias(effect) for effect in effects),
        )
    )
    return fixes.join(counts, "station_name", "left").select(
        "station_name",
        *(zeroifnull(name).alias(f"{name}_ends") for name in ("matched", *effects)),
    )


def backfill(history: StoredTable, fixes: DataFrame) -> None:
    """Atomically overwrite the monthly partitions that the corrections change. A no-op if already applied."""
    months = history.partitions_of(
        _match_corrected_endpoints(history.read(), fixes).filter(
            col("effect") != "unchanged"
        )
    )
    if months:
        history.replace_partitions(repair_stations(history.read(months), fixes))


def _match_corrected_endpoints(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return ``start_ts``, ``station_name`` and ``effect`` for each trip endpoint that matches a correction."""
    fix_lookup = fixes.select(
        col("station_name").alias("name"),
        struct(*CORRECTED_ATTRIBUTES.values()).alias("fix"),
    )
    endpoints = explode_trip_ends(trips, ["name", *CORRECTED_ATTRIBUTES])
    matched = join_lookup(
        endpoints, fix_lookup, ["name"], "inner", spread_by=["trip_id"]
    )
    is_unchanged = reduce(
        and_,
        (
            col(trip_col).eqNullSafe(col("fix")[fix_col])
            for trip_col, fix_col in CORRECTED_ATTRIBUTES.items()
        ),
    )
    effect = (
        when(col("id").isNull(), "filled")
        .when(is_unchanged, "unchanged")
        .otherwise("corrected")
    )
    return matched.select(
        "start_ts", col("name").alias("station_name"), effect.alias("effect")
    )
