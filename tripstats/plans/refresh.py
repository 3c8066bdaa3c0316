"""Incremental refresh of stored test results from late-arriving trip files.

The tests need only a few moments per route, station day and gender. These aggregates are stored, and each batch merges
in those of its new trips. Aggregates and results are labelled with the history version they were computed from, so an
interrupted run can resume from that version.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    floor,
    inline,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tripstats.operators.joins import join_lookup
from tripstats.operators.moments import moments, pooled_moments
from tripstats.operators.ranking import with_row_number
from tripstats.operators.trips import (
    COMPARED_GENDERS,
    ROUTE_KEY,
    repair_stations,
    trip_date,
    with_seconds,
)
from tripstats.plans.demographics import gender_test_from_moments
from tripstats.plans.history import merge_new_trips, get_or_create_history
from tripstats.plans.inputs import load_csv_lines
from tripstats.plans.slow_trips import SLOW_MINUTES, run_slow_share_tests
from tripstats.plans.stations import run_before_after_tests
from tripstats.sources.tables import read_table
from tripstats.storage.table import StoredTable
from tripstats.storage.workspace import Scratch, materialize, new_folder_path

SIGNIFICANCE_LEVEL = 0.05
# Test name -> (result table, subject key columns, p-value column that determines significance).
TESTS = {
    "route": ("route_slow_share_test", ROUTE_KEY, "p_value"),
    "station": ("station_before_after_test", ("station_id",), "p_greater"),
    "gender": ("gender_duration_test", (), "p_value"),
}
_AGGREGATE_KEY_TYPES = {
    "origin_id": "long",
    "dest_id": "long",
    "station_id": "long",
    "trip_date": "date",
    "gender": "string",
}


def report_refresh_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    csv_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Merge late-arriving trip files into the history, refresh three tests, and report changes in significance.

    Files are merged in ``batches``, ordered by name, as in ``trip_delivery_merge``. Returns one row per route, one per
    station and one for the gender test: the ``added_trips`` used by the test, the p-values without and with the late
    trips, and whether exactly one of the two is significant at the 5% level.
    """
    store_dir = store_dir or new_folder_path(spark, "store")
    history = get_or_create_history(spark, data_dir, store_dir)
    aggregates = StoredTable(spark, f"{store_dir}/test_tallies")
    results = {
        test_name: StoredTable(spark, f"{store_dir}/{table}")
        for test_name, (table, _, _) in TESTS.items()
    }
    fixes = read_table(spark, data_dir, "station_fixes")
    with Scratch():
        _refresh_aggregates(history, fixes, aggregates, results)
        lines = _assign_batches(
            load_csv_lines(spark, data_dir, "trip_csv_lines", csv_dir), batches
        )
        for (batch,) in sorted(lines.select("batch").distinct().collect()):
            merge_new_trips(history, lines.filter(col("batch") == batch).drop("batch"))
            _refresh_aggregates(history, fixes, aggregates, results)

    join_keys = ["test_name", "subject"]
    baseline_aggs = aggregates.read().filter("NOT delivered")
    late_aggs = aggregates.read().filter("delivered")
    p_values_after = _union_p_values_by_subject(
        lambda test_name: results[test_name].read(), "p_after"
    )
    p_values_before = _union_p_values_by_subject(
        lambda test_name: _compute_test_result(baseline_aggs, test_name), "p_before"
    )
    added_counts = late_aggs.groupBy(
        "test_name", _subject_key(*ROUTE_KEY, "station_id")
    ).agg(F.sum("moments.n").alias("added_trips"))
    is_significant = [
        coalesce(col(name) < SIGNIFICANCE_LEVEL, lit(False))
        for name in ("p_before", "p_after")
    ]
    return (
        p_values_after.join(p_values_before, join_keys, "left")
        .join(added_counts, join_keys, "left")
        .select(
            *join_keys,
            zeroifnull("added_trips").alias("added_trips"),
            "p_before",
            "p_after",
            (is_significant[0] != is_significant[1]).alias("verdict_changed"),
        )
    )


def _assign_batches(lines: DataFrame, batches: int) -> DataFrame:
    if batches < 1:
        raise ValueError("there must be at least one batch")
    files = materialize(
        with_row_number(
            lines.select("file_name").distinct(), [], ["file_name"], "file_no"
        )
    )
    batch = floor(col("file_no") * batches / max(files.count(), 1)).alias("batch")
    batched_lines = join_lookup(
        lines,
        files.select("file_name", batch),
        ["file_name"],
        "inner",
        spread_by=["line_no"],
    )
    return materialize(batched_lines, partition_by="batch")


def _refresh_aggregates(
    history: StoredTable,
    fixes: DataFrame,
    aggregates: StoredTable,
    results: dict[str, StoredTable],
) -> None:
    """Merge newly appended trips into the aggregates and refresh stale results.

    Only rewritten trips or changed station fixes require a full recompute.
    """
    fixes_hash = f"{fixes.agg(zeroifnull(bit_xor(xxhash64(*fixes.columns)))).first()[0] % 2**64:x}"
    label = f"{fixes_hash}-{history.version()}"
    if aggregates.label() != label:
        stored_fixes_hash, _, stored_version = aggregates.label().partition("-")
        new_trips = (
            history.appended_since(int(stored_version))
            if stored_fixes_hash == fixes_hash
            else None
        )
        if new_trips is None:
            aggregates.replace(_tally(history.read(), fixes), label)
        else:
            grouped = (
                aggregates.read()
                .unionByName(_tally(new_trips, fixes))
                .groupBy("test_name", *_AGGREGATE_KEY_TYPES, "delivered")
            )
            aggregates.replace(
                grouped.agg(pooled_moments(col("moments")).alias("moments")), label
            )
    for test_name, table in results.items():
        if table.label() != label:
            table.replace(_compute_test_result(aggregates.read(), test_name), label)


def _tally(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """Aggregate the moments for every test in a single scan, separately for original and late-arriving trips."""

    def build_observation(test_name: str, value: Column, **keys: Column) -> Column:
        keys_not_null = reduce(and_, (key.isNotNull() for key in keys.values()))
        key_columns = (
            keys.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in _AGGREGATE_KEY_TYPES.items()
        )
        return struct(
            lit(test_name).alias("test_name"),
            *key_columns,
            when(keys_not_null, value.cast("double")).alias("value"),
        )

    seconds = col("seconds")
    gender = col("gender")
    observations = array(
        build_observation(
            "route",
            seconds > SLOW_MINUTES * 60,
            origin_id=col("origin_id"),
            dest_id=col("dest_id"),
        ),
        build_observation(
            "station", lit(1), station_id=col("origin_id"), trip_date=trip_date()
        ),
        build_observation(
            "station",
            lit(1),
            station_id=nullif("dest_id", "origin_id"),
            trip_date=trip_date(),
        ),
        build_observation(
            "gender", seconds, gender=when(gender.isin(*COMPARED_GENDERS), gender)
        ),
    )
    is_late = col("delivered_in").isNotNull().alias("delivered")
    exploded = (
        with_seconds(repair_stations(trips, fixes))
        .select(is_late, inline(observations))
        .dropna(subset="value")
    )
    return exploded.groupBy("test_name", *_AGGREGATE_KEY_TYPES, "delivered").agg(
        moments("value").alias("moments")
    )


def _compute_test_result(aggregates: DataFrame, test_name: str) -> DataFrame:
    test_aggs = aggregates.filter(col("test_name") == test_name)
    n = F.sum("moments.n")
    if test_name == "route":
        slow_count = F.sum("moments.total").cast("long")
        return run_slow_share_tests(
            test_aggs.groupBy(*ROUTE_KEY).agg(
                n.alias("n"), slow_count.alias("successes")
            )
        )
    if test_name == "station":
        return run_before_after_tests(
            test_aggs.groupBy("station_id", "trip_date").agg(n.alias("trip_count"))
        )
    gender_moments = (
        pooled_moments(when(col("gender") == gender, col("moments")))
        for gender in COMPARED_GENDERS
    )
    return gender_test_from_moments(
        test_aggs.agg(*gender_moments).toDF("x_moments", "y_moments")
    )


def _subject_key(*columns: str) -> Column:
    return coalesce(nullif(concat_ws(">", *columns), lit("")), lit("all")).alias(
        "subject"
    )


def _union_p_values_by_subject(
    get_result: Callable[[str], DataFrame], name: str
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            get_result(test_name).select(
                lit(test_name).alias("test_name"),
                _subject_key(*key_columns),
                col(p_value_column).alias(name),
            )
            for test_name, (_, key_columns, p_value_column) in TESTS.items()
        ),
    )
