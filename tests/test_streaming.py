"""Tests that streaming output is unaffected by arrival order, batch size, failures and replays."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support.awkward import awkward_tables
from tests.support.compare import assert_same_rows, collect_as_dicts
from tests.support.faults import failing_writes
from tests.support.tables import (
    add_parquet_file,
    make_response_body,
    make_registration,
    make_route_response,
    make_station,
    make_trip,
    write_tables,
)
from tests.support.work import count_scanned_rows, count_shuffled_rows
from tripstats.catalog import JOBS
from tripstats.definitions import get_job_sql
from tripstats.storage.table import SORTED_PAGE_ROWS
from tripstats.streaming import sinks
from tripstats.streaming.jobs import stream_daily_trip_counts

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def test_jobs_process_late_arriving_files(spark, tmp_path, sql_on):
    tables = awkward_tables()
    trips = sorted(tables["trips"], key=lambda row: row["start_ts"])
    registrations = tables["registrations"]
    data = write_tables(
        tmp_path / "in",
        **tables | {"trips": trips[300:], "registrations": registrations[:10]},
    )

    def check_job(job):
        assert_same_rows(
            collect_as_dicts(JOBS[job](spark, data, str(tmp_path / "store"), 1)),
            sql_on(data, get_job_sql(job)),
        )

    with ThreadPoolExecutor(len(STREAMING_JOBS)) as pool:
        list(pool.map(check_job, STREAMING_JOBS))
        add_parquet_file(data, "trips", trips[:100], "part-1")
        add_parquet_file(
            data, "trips", [*trips[100:300], trips[-1] | {"trip_id": 99_999}], "part-2"
        )
        add_parquet_file(data, "registrations", registrations[10:], "part-1")
        list(pool.map(check_job, STREAMING_JOBS))


@pytest.mark.parametrize(
    "finished",
    [False, True],
    ids=["before the write counts", "before the batch is confirmed"],
)
def test_restart_after_failure_does_not_lose_or_duplicate_trips(
    spark, tmp_path, sql_on, finished
):
    data = str(tmp_path / "in")
    store = str(tmp_path / "store")
    write_tables(
        data,
        trips=[make_trip(1), make_trip(2, user_id=2)],
        registrations=[make_registration(1, 2, 30)],
        route_responses=[
            make_route_response(
                1, make_station(1), make_station(2), make_response_body(900)
            )
        ],
    )
    add_parquet_file(
        data,
        "trips",
        [make_trip(3), make_trip(4, user_id=3), make_trip(5, seconds=1200)],
        "part-1",
    )

    def run_until_failure(job):
        with pytest.raises(Exception, match="simulated stop"):
            JOBS[job](spark, data, f"{store}/{job}", files_per_batch=1)

    def resume_and_check(job):
        assert_same_rows(
            collect_as_dicts(JOBS[job](spark, data, f"{store}/{job}")),
            sql_on(data, get_job_sql(job)),
        )

    with ThreadPoolExecutor(len(STREAMING_JOBS)) as pool:
        with failing_writes(store, after=1, finished=finished):
            list(pool.map(run_until_failure, STREAMING_JOBS))
        list(pool.map(resume_and_check, STREAMING_JOBS))


def test_missing_input_dir_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="trips.parquet"):
        stream_daily_trip_counts(spark, str(tmp_path / "nowhere"))


def test_small_batch_shuffles_only_matching_keys_of_large_table(
    spark, frame, tmp_path, monkeypatch
):
    table = sinks.LiveTable(spark, str(tmp_path), ["user_id"])
    table.update(
        spark.range(100_000).select(
            col("id").alias("user_id"), lit(1).cast("long").alias("trips")
        ),
        0,
    )
    original_update = table.update
    shuffled_row_counts = []

    def measure_and_update(df, batch_id):
        shuffled_row_counts.append(count_shuffled_rows(df))
        original_update(df, batch_id)

    monkeypatch.setattr(table, "update", measure_and_update)
    batch_df = frame([(7, 2), (99_999, 3), (-1, 4)], "user_id long, trips long")
    for batch_id in (1, 1, 2):
        table.accumulate(batch_df, batch_id, [F.sum("trips").alias("trips")])
    assert 3 <= min(shuffled_row_counts) and max(shuffled_row_counts) <= 20
    assert dict(table.read().filter("trips > 1").collect()) == {7: 5, 99_999: 7, -1: 8}
    assert table.read().count() == 100_001


def test_small_batch_scans_only_matching_parquet_pages_of_large_table(
    spark, frame, tmp_path, monkeypatch
):
    table = sinks.LiveTable(spark, str(tmp_path), ["user_id"])
    num_files = 2
    user_ids = range(0, 1_000_000, 50_000)
    permuted_user_id = (col("id") * 7919 % 1_000_000).alias("user_id")
    table.update(
        spark.range(1_000_000, numPartitions=num_files).select(
            permuted_user_id, lit(1).cast("long").alias("trips")
        ),
        0,
    )
    original_update = table.update
    scanned_row_counts = []

    def measure_and_update(df, batch_id):
        scanned_row_counts.append(count_scanned_rows(df))
        original_update(df, batch_id)

    monkeypatch.setattr(table, "update", measure_and_update)
    batch_df = frame([(user_id, 2) for user_id in user_ids], "user_id long, trips long")
    table.accumulate(batch_df, 1, [F.sum("trips").alias("trips")])
    assert (
        len(user_ids)
        <= sum(scanned_row_counts)
        <= len(user_ids) * num_files * SORTED_PAGE_ROWS
    )
    assert dict(table.read().filter("trips > 1").collect()) == dict.fromkeys(
        user_ids, 3
    )


def test_compaction_keeps_latest_rows_and_drops_deleted_keys(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "WRITES_BEFORE_COMPACTION", 3)
    table = sinks.LiveTable(spark, str(tmp_path), ["k"])
    batches = [[("a", 1), ("b", 1), ("c", 1)], [("a", 2), ("b", -1)], [("c", 0)]]
    for batch_id in (0, 1, 2, 2):
        table.update(
            frame(batches[batch_id], "k string, v int"), batch_id, removed=col("v") < 0
        )
    assert sorted(table.read().collect()) == [("a", 2), ("c", 0)]
    assert table.changes.read().count() == 3


def test_compaction_skips_large_base_write_and_preserves_tombstones(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "WRITES_BEFORE_COMPACTION", 3)
    table = sinks.LiveTable(spark, str(tmp_path), ["id"])
    table.update(spark.range(100_000).withColumn("v", lit(0)), 0)
    (base_write,) = table.changes.live_writes()
    for batch_id, batch in enumerate(
        [[(1, 1), (2, -1), (3, -1)], [(1, 2)], [(3, 3)]], 1
    ):
        table.update(frame(batch, "id long, v int"), batch_id, removed=col("v") < 0)
    oldest_write, compacted_write = table.changes.live_writes()
    assert (
        oldest_write == base_write
        and spark.read.parquet(f"{tmp_path}/{compacted_write}").count() == 3
    )
    assert dict(table.read().filter("id < 5").collect()) == {0: 0, 1: 2, 3: 3, 4: 0}
