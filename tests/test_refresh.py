"""Tests that incremental refresh matches a full recompute on the merged trip history, using synthetic deliveries."""

from datetime import datetime, timedelta
from unittest.mock import patch

from pytest import approx

from tests.support.compare import assert_same_rows, collect_as_dicts
from tests.support.faults import stop_while_writing
from tests.support.tables import (
    make_station_fix,
    csv_line,
    make_file_lines,
    make_station,
    make_trip,
    write_tables,
)
from tripstats.catalog import JOBS
from tripstats.plans import refresh
from tripstats.storage.table import StoredTable


def test_incremental_refresh_matches_full_recompute_after_failure_and_replay(
    spark, tmp_path
):
    def day(offset):
        return datetime(2018, 5, 14, 8) + timedelta(days=offset)

    existing_trips = [
        make_trip(n, day(n % 6), 300 + 10 * n, user_id=n, gender="MF"[n % 2])
        for n in range(16)
    ]
    slow_trips = [
        make_trip(100 + n, day(3 + n % 4), 2000 + n, user_id=100 + n, gender="M")
        for n in range(6)
    ]
    null_origin_trip = make_trip(
        200,
        day(0),
        origin=make_station(3, id=None),
        dest=make_station(3),
        user_id=200,
        gender="N",
    )
    lines = [
        *make_file_lines(
            "a.csv",
            ["header", *map(csv_line, [existing_trips[0], *slow_trips[:3]]), "cut,off"],
        ),
        *make_file_lines(
            "b.csv",
            [
                "header",
                *map(
                    csv_line,
                    [
                        slow_trips[0] | {"gender": "F"},
                        *slow_trips[3:],
                        null_origin_trip,
                    ],
                ),
            ],
        ),
    ]
    fixes = [make_station_fix(make_station(3))]
    data = write_tables(
        tmp_path / "in", trips=existing_trips, trip_csv_lines=lines, station_fixes=fixes
    )
    merged_data = write_tables(
        tmp_path / "merged",
        trips=[*existing_trips, *slow_trips, null_origin_trip],
        station_fixes=fixes,
    )
    store = f"{tmp_path}/store"

    with stop_while_writing(f"{store}/test_tallies", after=1):
        refresh.report_refresh_run(spark, data, store, batches=2)
    with patch.object(refresh, "_tally", wraps=refresh._tally) as tally_spy:
        changes = refresh.report_refresh_run(spark, data, store, batches=1).collect()
    assert [call.args[0].count() for call in tally_spy.call_args_list] == [3, 4]

    for name, _, _ in refresh.TESTS.values():
        assert_same_rows(
            collect_as_dicts(StoredTable(spark, f"{store}/{name}").read()),
            collect_as_dicts(JOBS[name](spark, merged_data)),
        )
    changes = {(row.test_name, row.subject): tuple(row[2:]) for row in changes}
    assert {key: metrics[0] for key, metrics in changes.items()} == {
        ("route", "1>2"): 6,
        ("route", "3>3"): 1,
        ("station", "1"): 6,
        ("station", "2"): 6,
        ("station", "3"): 1,
        ("gender", "all"): 6,
    }
    assert changes["route", "1>2"][1::2] == (approx(0.8**16), True)
    assert changes["route", "3>3"][1:] == (None, approx(0.8), False)
    assert changes["gender", "all"][1] == approx(
        JOBS["gender_duration_test"](spark, data).first().p_value
    )
    assert StoredTable(spark, f"{store}/trip_history_quarantine").read().collect() == [
        ("a.csv", 6, "cut,off")
    ]
