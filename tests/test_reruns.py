"""Tests that jobs maintaining tables handle replays, late batches and failures. The malformed lines are synthetic."""

from datetime import datetime

import pytest
from pyspark import TaskContext

from tests.support.awkward import UNKNOWN_STATION_FIELDS
from tests.support.compare import assert_same_rows, collect_as_dicts
from tests.support.faults import stop_while_writing
from tests.support.tables import (
    make_response_body,
    make_station_fix,
    csv_line,
    make_file_lines,
    make_registration,
    make_route_response,
    make_station,
    make_trip,
    write_tables,
)
from tripstats.operators.resolver import resolve_once
from tripstats.plans import history, ingest, riders, speeds
from tripstats.storage.table import StoredTable


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def stored(spark, store):
    """Return a function that reads selected columns of a stored table as sorted tuples."""
    return lambda table, *columns: sorted(
        map(
            tuple,
            StoredTable(spark, f"{store}/{table}").read().select(*columns).collect(),
        )
    )


def test_trip_ingest_is_idempotent_and_quarantines_malformed_lines(
    spark, tmp_path, store, stored
):
    line = csv_line(make_trip(0))
    march_lines = make_file_lines("march.csv", ["header", line, line, "", '1,"cut'])
    ingest.trip_csv_ingest(
        spark,
        write_tables(tmp_path / "first", trip_csv_lines=march_lines + march_lines),
        store,
    )
    combined_data = write_tables(
        tmp_path / "second",
        trip_csv_lines=march_lines + make_file_lines("april.csv", ["header", line]),
    )
    ingest.trip_csv_ingest(spark, combined_data, store)
    assert stored("delivered_trips", "file_name", "line_no") == [
        ("april.csv", 2),
        ("march.csv", 2),
        ("march.csv", 3),
    ]
    assert stored("delivered_trips_quarantine", "*") == [("march.csv", 5, '1,"cut')]


def test_signup_ingest_is_idempotent_and_quarantines_malformed_lines(
    spark, tmp_path, store, stored
):
    data = write_tables(
        tmp_path / "in",
        signup_csv_lines=make_file_lines(
            "signups_2016.csv", ["age,user_id", "30,1", "30,2,3"]
        ),
    )
    for _ in range(2):
        ingest.signup_files_ingest(spark, data, store)
    assert stored("signups", "file_year", "line_no", "user_id", "age") == [
        (2016, 2, 1, 30)
    ]
    assert stored("signups_quarantine", "*") == [("signups_2016.csv", 3, "30,2,3")]


def test_quarantines_invalid_holiday_feeds_and_records(spark, tmp_path, store, stored):
    feeds = [
        {"feed_year": 2018, "body": body}
        for body in ('[{"mes":5,"dia":1},{"mes":2,"dia":30}]', "<html>")
    ]
    assert (
        ingest.holiday_calendar_ingest(
            spark, write_tables(tmp_path / "in", holiday_feeds=feeds), store
        ).count()
        == 1
    )
    assert stored("holidays_quarantine", "reason", "text") == [
        ("undatable record", '{"mes":2,"dia":30}'),
        ("unreadable feed", "<html>"),
    ]


def test_late_or_replayed_responses_do_not_overwrite_newer_distances(
    spark, tmp_path, store, stored
):
    a, b = make_station(1), make_station(2)
    newer_batch = write_tables(
        tmp_path / "newer",
        route_responses=[
            make_route_response(3, a, b, make_response_body(900), 5),
            make_route_response(4, a, b, "busy", 6),
        ],
    )
    older_batch = write_tables(
        tmp_path / "older",
        route_responses=[
            make_route_response(1, a, b, make_response_body(800)),
            make_route_response(2, b, a, make_response_body(700)),
        ],
    )
    for batch in (newer_batch, older_batch, newer_batch):
        ingest.route_distance_ingest(spark, batch, store)
    assert stored("route_distances", "response_id", "metres") == [(2, 700), (3, 900)]
    assert stored("route_distances_quarantine", "response_id", "body") == [(4, "busy")]


def test_rider_upsert_handles_write_failure_and_late_data(
    spark, tmp_path, store, stored
):
    registrations = [
        make_registration(9, 1, 30, 2017),
        make_registration(1, 1, None, 2018),
    ]
    with stop_while_writing(f"{store}/riders", after=1):
        riders.rider_table_upsert(
            spark, write_tables(tmp_path / "years", registrations=registrations), store
        )
    assert stored("riders", "user_id", "age") == [(1, 30)]
    riders.rider_table_upsert(spark, str(tmp_path / "years"), store)
    late_registrations = [
        make_registration(20, 1, 28, 2015),
        make_registration(21, 2, 40, 2015),
    ]
    riders.rider_table_upsert(
        spark, write_tables(tmp_path / "late", registrations=late_registrations), store
    )
    assert stored("riders", "user_id", "age") == [(1, None), (2, 40)]


def test_clean_trips_overwrites_table_unless_fixes_are_ambiguous(
    spark, tmp_path, store, stored
):
    trips = [make_trip(1, origin=make_station(1, **UNKNOWN_STATION_FIELDS))]
    fix = make_station_fix(make_station(1))
    history.clean_trips(spark, write_tables(tmp_path / "unfixed", trips=trips), store)
    history.clean_trips(
        spark, write_tables(tmp_path / "fixed", trips=trips, station_fixes=[fix]), store
    )
    ambiguous_data = write_tables(
        tmp_path / "ambiguous",
        trips=trips,
        station_fixes=[fix, fix | {"station_id": 8}],
    )
    with pytest.raises(ValueError, match="more than one correction for Station 1"):
        history.clean_trips(spark, ambiguous_data, store)
    assert stored("clean_trips", "trip_id", "origin_id") == [(1, 1)]


def test_delivery_merge_is_idempotent_after_failure_and_replay(
    spark, tmp_path, store, stored
):
    existing_trips = [
        make_trip(trip_id, origin=make_station(1, name=" Station 1 "))
        for trip_id in (5, 70)
    ]
    new_trips = [
        make_trip(0, user_id=2),
        make_trip(0, user_id=2, gender="M"),
        make_trip(0, datetime(2019, 1, 1)),
    ]
    lines = [
        "header",
        *map(csv_line, [existing_trips[0], *new_trips, make_trip(0, user_id=None)]),
        "too,few",
    ]
    data = write_tables(
        tmp_path / "in",
        trips=existing_trips,
        trip_csv_lines=make_file_lines("d.csv", lines),
    )
    with stop_while_writing(f"{store}/trip_history", after=1):
        history.trip_delivery_merge(spark, data, store)
    assert history.get_or_create_history(spark, data, store).read().count() == 2
    for _ in range(2):
        assert [
            row[1:]
            for row in sorted(history.trip_delivery_merge(spark, data, store).collect())
        ] == [(2, 1, 3), (0, 1, 1)]

    merged_df = history.get_or_create_history(spark, data, store).read()
    assert merged_df.select("trip_id").distinct().count() == 4
    assert_same_rows(
        collect_as_dicts(merged_df.filter("delivered_in IS NULL").drop("delivered_in")),
        existing_trips,
    )
    assert stored("trip_history_quarantine", "line_no") == [(6,), (7,)]


def test_backfill_rewrites_only_affected_partitions_and_resumes_after_failure(
    spark, tmp_path, store
):
    unaffected_trips = [
        make_trip(2, origin=make_station(3)),
        make_trip(3, datetime(2018, 7, 1)),
    ]
    trips = [make_trip(1, origin=make_station(1, id=44)), *unaffected_trips]
    data = write_tables(
        tmp_path / "in", trips=trips, station_fixes=[make_station_fix(make_station(1))]
    )
    with stop_while_writing(f"{store}/trip_history", after=1):
        history.station_fix_backfill(spark, data, store)
    table = history.get_or_create_history(spark, data, store)
    assert_same_rows(collect_as_dicts(table.read().drop("delivered_in")), trips)

    july_files = table.read({"2018-07"}).inputFiles()
    for _ in range(2):
        assert history.station_fix_backfill(spark, data, store).collect() == [
            ("Station 1", 2, 0, 1, 1)
        ]
    assert_same_rows(
        collect_as_dicts(table.read().drop("delivered_in")),
        [make_trip(1), *unaffected_trips],
    )
    assert table.read({"2018-07"}).inputFiles() == july_files
    assert len(table.live_writes()) == 2


def test_resolved_distances_are_cached_per_pair_across_runs(spark, tmp_path, store):
    call_log = tmp_path / "calls"

    def fake_distance(pairs):
        with call_log.open("a") as log_file:
            log_file.writelines(f"{dest}\n" for dest in pairs.dest_id)
        return pairs.dest_id.filter(pairs.dest_id != 4) * 100.0

    def run(name, destinations):
        data = write_tables(
            tmp_path / name,
            trips=[
                make_trip(i, dest=make_station(d)) for i, d in enumerate(destinations)
            ],
        )
        return sorted(
            speeds.resolve_route_distances(spark, data, store, fake_distance)
            .select("dest_id", "trip_count", "metres")
            .collect()
        )

    assert run("first", [2, 2, 2, 4]) == [(2, 3, 200), (4, 1, None)]
    assert run("second", [2, 3, 3, 4]) == [(2, 1, 200), (3, 2, 300), (4, 1, None)]
    assert sorted(call_log.read_text().split()) == ["2", "3", "4", "4"]


def test_resolver_recovers_from_task_failures_and_keeps_committed_batches(spark, store):
    def flaky_resolver(keys):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")
        return keys.id * 1.0

    with stop_while_writing(f"{store}/answers", after=1):
        resolve_once(
            spark.range(40),
            flaky_resolver,
            "answer",
            f"{store}/answers",
            keys_per_write=20,
        )
    resolved = dict(
        resolve_once(
            spark.range(40), lambda keys: -keys.id - 1, "answer", f"{store}/answers"
        ).collect()
    )
    cached_keys = [key for key, value in resolved.items() if value == key]
    assert (
        0
        < len(cached_keys)
        < 40
        == len(resolved)
        == StoredTable(spark, f"{store}/answers").read().count()
    )
