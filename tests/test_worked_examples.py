"""Job tests on small inputs with hand-calculated results. All rows, including malformed ones, are synthetic."""

from datetime import date, datetime

import pytest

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
from tripstats.catalog import JOBS
from tripstats.storage.table import StoredTable


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects its rows as a set of tuples."""

    def run_job(job_name, tables, **options):
        rows = JOBS[job_name](
            spark, write_tables(tmp_path / "in", **tables), **options
        ).collect()
        assert len(set(rows)) == len(rows)
        return set(map(tuple, rows))

    return run_job


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def stored(spark, store):
    return lambda table_name: StoredTable(spark, f"{store}/{table_name}").read()


def test_distance_ingest_requires_valid_json_with_integer_at_expected_path(
    run, store, stored
):
    element = '{"distance":{"value":5}}'
    expected_by_body = {
        make_response_body(0): 0,
        '{"rows":[{"elements":[%s]},7]}' % element: 5,
        '{"rows":[{"elements":[%s,"odd"]}],"note":"a \\"b\\" \\\\"}\n' % element: 5,
        '{"status":1,"status":2,"rows":[{"elements":[%s]}]}' % element: 5,
        '{"rows":[{"elements":[{"distance":{"value":4,"value":6}}]}]}': 6,
        '{"rows":[{"elements":[%s]}]},"x":1' % element: None,
        '{"rows":[{"elements":[%s]}]},"complete":true}' % element: None,
        '{"rows":[{"elements":[%s]}]},1' % element: None,
        '{"rows":[{"elements":["{\\"distance\\":{\\"value\\":5}}"]}]}': None,
        '{"rows":[{"elements":["{\\u0022distance\\u0022:{\\u0022value\\u0022:5}}"]}]}': None,
        """{"rows":[{"elements":["{'distance':{'value':5}}"]}]}""": None,
        '{"rows":[[{"elements":[%s]}]]}' % element: None,
        '{"rows":[{"elements":[[%s]]}]}' % element: None,
        '{"rows":{"elements":[%s]}}' % element: None,
        make_response_body(5)[:-1]: None,
        make_response_body("5.0"): None,
        make_response_body('"5"'): None,
    }
    responses = [
        make_route_response(n, make_station(n), make_station(99), body)
        for n, body in enumerate(expected_by_body)
    ]
    rows = run("route_distance_ingest", {"route_responses": responses}, store_dir=store)
    quarantined = {
        row.body: None for row in stored("route_distances_quarantine").collect()
    }
    assert {
        responses[row[5]]["body"]: row[4] for row in rows
    } | quarantined == expected_by_body


def test_holiday_ingest_requires_objects_in_valid_json_array(run, store, stored):
    bodies = [
        '[{"mes":1,"dia":2}],"x":1',
        '["{\\"mes\\":1,\\"dia\\":2}"]',
        '[7,{"mes":5,"dia":1,"title":"\\"May\\"","title":"twice"},{"mes":"6","dia":1},'
        '{"moved_from":{"mes":7,"dia":1}}]',
    ]
    feeds = [{"feed_year": 2018, "body": body} for body in bodies]
    assert run(
        "holiday_calendar_ingest", {"holiday_feeds": feeds}, store_dir=store
    ) == {(date(2018, 5, 1), 3)}
    assert {row.text for row in stored("holidays_quarantine").collect()} == {
        bodies[0],
        '{"mes":1,"dia":2}',
        "7",
        '{"mes":"6","dia":1}',
        '{"moved_from":{"mes":7,"dia":1}}',
    }


def test_csv_problems_reports_each_invalid_value_and_malformed_line_once(run):
    invalid_line = csv_line(
        make_trip(
            0,
            user_id=" 1.5 ",
            origin_lat="1e3",
            end_ts="2018-02-30 00:00:00",
            dest_id=None,
        )
    )
    lines = make_file_lines(
        "a.csv", ["header", csv_line(make_trip(0)), invalid_line, "  ", None, '1,"cut']
    )
    assert run("trip_csv_problems", {"trip_csv_lines": lines + lines}) == {
        ("a.csv", 3, "user_id", "1.5"),
        ("a.csv", 3, "origin_lat", "1e3"),
        ("a.csv", 3, "end_ts", "2018-02-30 00:00:00"),
        ("a.csv", 6, "*", '1,"cut'),
    }


def test_single_mismatched_value_widens_inferred_column_type(run):
    lines = [
        '﻿a,"b",c,d,e,f',
        "1,1,2018-01-02,2018-01-02,NA,2018-02-30",
        ' -2 ,2.5,,2018-01-02 03:04:05,"",1',
        "x,x",
    ]
    assert {
        row[2:]
        for row in run(
            "csv_column_types", {"signup_csv_lines": make_file_lines("s.csv", lines)}
        )
    } == {
        ("a", 2, "bigint"),
        ("b", 2, "double"),
        ("c", 1, "date"),
        ("d", 2, "timestamp"),
        ("e", 0, "empty"),
        ("f", 2, "string"),
    }


def test_inferred_ingest_unions_files_by_layout_and_infers_types_by_threshold(
    run, store, stored
):
    first_file = make_file_lines(
        "1.csv", ["n, day ,x", *["7,2018-01-02,-5.0E-4"] * 98, "1,2"]
    )
    second_file = make_file_lines(
        "2.csv", ["﻿x,n,day", "oops,seven,2018-11-04", "no,-3,NA"]
    )
    tables = {
        "trip_csv_lines": [
            *first_file,
            *first_file,
            *make_file_lines("3.csv", ["a,a", "1,2"]),
            *make_file_lines("4.csv", ["b,B"]),
        ],
        "signup_csv_lines": second_file + make_file_lines("1.csv", ["a,", "1,2"]),
    }
    for _ in range(2):
        assert run("csv_inferred_ingest", tables, store_dir=store) == {
            (
                "day,n,x",
                "day",
                "date",
                100,
                99,
                0,
                None,
                None,
                datetime(2018, 1, 2),
                datetime(2018, 11, 4),
            ),
            ("day,n,x", "n", "bigint", 100, 99, 1, -3, 7, None, None),
            ("day,n,x", "x", "string", 100, 100, 0, None, None, None, None),
            *(("B,b", name, "empty", 0, 0, 0, None, None, None, None) for name in "Bb"),
        }
    assert [row[1:] for row in stored("csv_misfits").collect()] == [
        ("signup_csv_lines/2.csv", 2, "n", "seven")
    ]
    assert sorted(row.line_text for row in stored("csv_quarantine").collect()) == [
        "1,2",
        "1,2",
        "1,2",
        "a,",
        "a,a",
    ]
    lenient_rows = run(
        "csv_inferred_ingest", tables, store_dir=store, required_share=0.98
    )
    assert (
        "day,n,x",
        "x",
        "double",
        100,
        98,
        2,
        -0.0005,
        -0.0005,
        None,
        None,
    ) in lenient_rows
    table_name = stored("csv_layouts").filter("layout = 'day,n,x'").first().table_name
    assert stored(table_name).dtypes == [
        ("day", "date"),
        ("n", "bigint"),
        ("x", "double"),
    ]


def test_station_name_variants_resolve_to_same_id(run, store, stored):
    hub = make_station(9, name="Hub")
    origins = [
        ("Peñón", 1),
        ("Peñón", 1),
        (" PEÑÓN", None),
        ("Penon", None),
        ("Sur", 2),
        ("SUR", 3),
        ("Mole", 4),
    ]
    trips = [
        make_trip(n, origin=make_station(0, name=name, id=station_id), dest=hub)
        for n, (name, station_id) in enumerate(origins)
    ]
    tables = {
        "trips": [*trips, make_trip(9, origin=hub, dest=hub)],
        "station_fixes": [make_station_fix(make_station(5, name="MOLE "))],
    }
    assert run("station_name_reconciliation", tables, store_dir=store) == {
        ("Hub", "Hub", "log", 9, 9, 0, 0),
        ("Peñón", "Peñón", "log", 1, 2, 0, 0),
        (" PEÑÓN", "Peñón", "log", 1, 1, 1, 0),
        ("Penon", "Penon", "unknown", None, 1, 0, 0),
        ("Sur", "SUR", "ambiguous", None, 1, 0, 0),
        ("SUR", "SUR", "ambiguous", None, 1, 0, 0),
        ("Mole", "Mole", "fix", 5, 1, 0, 1),
    }
    assert (
        stored("station_names").count(),
        stored("station_names_to_review").count(),
    ) == (4, 3)


def test_station_directory_uses_latest_record_per_station(run):
    old = make_station(1, name="Old", lat=1.0, lon=2.0)
    new = make_station(1, name="New", lat=None, lon=2.0, address=None)
    trips = [
        make_trip(1, datetime(2018, 6, 1), origin=old, dest=new),
        make_trip(2, origin=old, dest=make_station(2, id=None)),
    ]
    assert run("station_directory", {"trips": trips}) == {
        (1, "New", None, 2.0, None, 3, 2, 1)
    }


def test_consistency_audit_has_one_second_tolerance_and_counts_duplicates_after_first(
    run,
):
    start = datetime(2018, 3, 5, 8)
    trips = [
        make_trip(1),
        make_trip(2),
        make_trip(3),
        make_trip(4, end_ts=start.replace(minute=10, second=1)),
        make_trip(5, end_ts=start.replace(minute=10, second=2)),
        make_trip(6, duration_text=None, end_ts=None),
        make_trip(7, duration_text="", end_ts=start.replace(hour=7)),
    ]
    assert run("trip_consistency_audit", {"trips": trips}) == {
        ("2018-03", 7, 2, 1, 1, 1, 1, 1)
    }


def test_duration_equal_to_upper_fence_is_not_an_outlier(run):
    short_trips = [
        make_trip(n, seconds=60 * minutes) for n, minutes in enumerate([1, 2, 3, 4, 7])
    ]
    long_trips = [
        make_trip(10 + n, seconds=60 * minutes, dest=make_station(3))
        for n, minutes in enumerate([2, 2, 2, 2, 8])
    ]
    assert run("route_outlier_rates", {"trips": short_trips + long_trips}) == {
        (1, 2, 5, 7.0, 0, 0.0, 1),
        (1, 3, 5, 2.0, 1, 0.2, 1),
    }


def test_time_quartiles_are_interpolated_and_rounded_down(run):
    def ts(second):
        return datetime(2018, 11, 4, 0, 0, second)

    trips = [
        make_trip(n, ts(second), end_ts=None) for n, second in enumerate([0, 3, 10])
    ]
    rows = run("trip_summary_times", {"trips": trips})
    assert {
        ("start_ts", 3, 0, ts(0), ts(1), ts(3), ts(4), ts(6), ts(10)),
        ("end_ts", 0, 3, *[None] * 6),
    } < rows


def test_pending_requests_exclude_round_trips_null_coordinates_and_resolved_routes(run):
    a = make_station(1, lat=1.0, lon=2.0)
    b = make_station(2, lat=3.0, lon=-4.5)
    missing_lat = make_station(3, lat=None)
    routes = [(a, b), (b, a), (b, a), (a, a), (a, missing_lat)]
    tables = {
        "trips": [
            make_trip(n, origin=origin, dest=dest)
            for n, (origin, dest) in enumerate(routes)
        ],
        "route_responses": [
            make_route_response(1, a, b, make_response_body(0)),
            make_route_response(2, a, b, "busy", 2),
            make_route_response(3, b, a, '{"rows": []}'),
        ],
    }
    assert run("pending_route_requests", tables) == {
        ("origins=3.000000,-4.500000&destinations=1.000000,2.000000", 2)
    }


def test_daily_counts_include_all_rows_and_monthly_counts_aggregate_across_years(run):
    start_times = [datetime(2018, 11, 4, 0, 30)] * 2 + [
        datetime(2017, 11, 6),
        datetime(2018, 3, 31, 23, 59, 59),
    ]
    tables = {
        "trips": [
            make_trip(n, start, duration_text=None)
            for n, start in enumerate(start_times)
        ]
    }
    assert run("daily_trip_counts", tables) == {
        (date(2017, 11, 6), 2, "Monday", 1),
        (date(2018, 3, 31), 7, "Saturday", 1),
        (date(2018, 11, 4), 1, "Sunday", 2),
    }
    assert run("monthly_trip_counts", tables) == {(3, "March", 1), (11, "November", 3)}


def test_holiday_filter_matches_start_date_in_feed_year_only(run):
    start_times = [
        datetime(2018, 5, 1),
        datetime(2018, 4, 30, 23, 55),
        datetime(2017, 5, 1),
    ]
    tables = {
        "trips": [make_trip(n, start) for n, start in enumerate(start_times)],
        "holiday_feeds": [
            {"feed_year": 2018, "body": '[{"mes":5,"dia":1},{"mes":4,"dia":31}]'}
        ]
        * 2,
    }
    assert run("non_holiday_trips", tables) == {
        (n, 1, start_times[n], start_times[n].date()) for n in (1, 2)
    }


def test_null_age_conflicts_only_with_non_null_age(run):
    user_ages = [
        (1, 30),
        (1, None),
        (2, None),
        (2, None),
        (3, 30),
        (3, 30),
        (4, 1),
        (4, 200),
        (4, 30),
        (4, 30),
    ]
    tables = {
        "registrations": [
            make_registration(n, user_id, age)
            for n, (user_id, age) in enumerate(user_ages)
        ]
    }
    assert run("conflicting_rider_ages", tables) == {(1, 2), (4, 3)}


def test_signup_dates_require_full_match_and_parse_day_first(run):
    signups = [(1, " 03/04/2018 "), (1, "2018-04-30"), (2, "2018-04-01 00:00:00")]
    signups += [(3, "04/27/2018"), (3, None), (4, ""), (5, "2018-04-01 noon")]
    tables = {
        "registrations": [
            make_registration(n, user_id, 30, signup_text=text)
            for n, (user_id, text) in enumerate(signups)
        ]
    }
    assert run("monthly_signups", tables) == {("2018-04", 3, 2), ("unknown", 4, 3)}


def test_age_pyramid_counts_registrations_in_right_closed_bands(run):
    riders = [
        ("F", 15),
        ("F", 16),
        ("F", 20),
        ("F", 21),
        ("M", 100),
        ("M", 101),
        ("m", 30),
        ("M ", 30),
        ("F", None),
    ]
    tables = {
        "registrations": [
            make_registration(n, 1, age, sex=sex) for n, (sex, age) in enumerate(riders)
        ]
    }
    assert run("rider_age_pyramid", tables) == {
        ("F", "(15,20]", 2),
        ("F", "(20,25]", 1),
        ("M", "(95,100]", -1),
    }


def test_latest_registration_is_used_even_with_null_age(run):
    registrations = [
        make_registration(9, 1, 50, 2017, "M"),
        make_registration(1, 1, 30),
        make_registration(2, 2, 26),
    ]
    registrations += [make_registration(3, 3, 30), make_registration(4, 3, None)]
    trips = [
        make_trip(n, user_id=user_id) for n, user_id in enumerate([1, 1, 1, 3, 4, 4])
    ]
    tables = {"trips": trips, "registrations": registrations}
    assert run("rider_table_upsert", tables) == {
        (1, 30, "F", 2018, 1),
        (2, 26, "F", 2018, 2),
        (3, None, "F", 2018, 4),
    }
    assert run("usage_per_registered_rider", tables) == {("F", "(25,30]", 2, 1, 3, 1.5)}
    assert run("unregistered_rider_audit", tables) == {(3, 1, 6, 2)}


def test_top_destinations_break_ties_by_id_and_shares_include_unranked_destinations(
    run,
):
    destinations = [
        make_station(5),
        make_station(5, id=None),
        make_station(4),
        make_station(3),
        make_station(2),
        make_station(1),
        make_station(6, id=None),
    ]
    tables = {
        "trips": [make_trip(n, dest=dest) for n, dest in enumerate(destinations)],
        "station_fixes": [make_station_fix(make_station(5))],
    }
    assert run("station_top_destinations", tables) == {
        (1, 1, 5, 2, 0.4),
        (1, 2, 2, 1, 0.2),
        (1, 3, 3, 1, 0.2),
    }


def test_station_usage_counts_trip_once_per_known_station(run):
    day_before = datetime(2018, 5, 16, 23, 59)
    opening_day = datetime(2018, 5, 17)
    trips = [
        make_trip(1, day_before),
        make_trip(2, opening_day, dest=make_station(1)),
        make_trip(3, opening_day, dest=make_station(3, id=None)),
    ]
    assert run("station_daily_usage", {"trips": trips}) == {
        (1, day_before.date(), 1, 0),
        (2, day_before.date(), 1, 0),
        (1, opening_day.date(), 2, 1),
    }


def test_station_fix_requires_exact_name_match(run):
    exact = make_station(4, id=None, name="Mole")
    padded = make_station(4, id=None, name="Mole ")
    trips = [
        make_trip(1, origin=exact, dest=padded),
        make_trip(2, origin=exact),
        make_trip(3),
    ]
    tables = {
        "trips": trips,
        "station_fixes": [make_station_fix(make_station(4, name="Mole"))],
    }
    assert run("unidentified_station_names", tables) == {
        ("origin", "Mole", 2, True),
        ("dest", "Mole ", 1, False),
    }


def test_outliers_exceed_upper_fence_and_histogram_includes_empty_bins(run):
    # The quartiles are 1 and 2 minutes, so the upper Tukey fence is 3.5.
    seconds = [60] * 6 + [120] * 4 + [210, 270, 810]
    tables = {
        "trips": [
            *(make_trip(n, seconds=value) for n, value in enumerate(seconds)),
            make_trip(99, duration_text="lost"),
        ]
    }
    start = datetime(2018, 3, 5, 8)
    assert run("duration_outliers", tables) == {
        (11, 1, start, 4.5, 3.5),
        (12, 1, start, 13.5, 3.5),
    }
    assert run("outlier_histogram", tables) == {
        (2, 4.5, 7.5, 1),
        (3, 7.5, 10.5, 0),
        (4, 10.5, 13.5, 1),
    }
    assert run("weekday_duration_boxplot", tables) == {
        (2, 13, 1.0, 1.0, 2.0, 2.0, 3.5, 2)
    }


def test_deciles_interpolate_between_two_trips_and_are_constant_for_single_trip(run):
    trips = [
        make_trip(1, seconds=0),
        make_trip(2, seconds=1200),
        make_trip(3, seconds=90, dest=make_station(1)),
    ]
    actual = {
        row[:4]: row[4] for row in run("route_duration_deciles", {"trips": trips})
    }
    expected = {(1, 2, decile, 2): 2.0 * decile for decile in range(11)}
    assert actual == pytest.approx(
        expected | {(1, 1, decile, 1): 1.5 for decile in range(11)}
    )


def test_speeds_use_latest_valid_distance_per_directed_route(run):
    a = make_station(1)
    b = make_station(2)
    c = make_station(3)
    trips = [
        make_trip(1, seconds=900),
        make_trip(2, seconds=1800, dest=c),
        make_trip(3, seconds=0),
    ]
    trips += [make_trip(4, origin=b, dest=a), make_trip(5, dest=a)]
    responses = [
        make_route_response(1, a, b, make_response_body(1000), 2),
        make_route_response(2, a, b, make_response_body(7)),
        make_route_response(3, a, b, "busy", 3),
    ]
    tables = {
        "trips": trips,
        "route_responses": [
            *responses,
            make_route_response(4, a, c, make_response_body(6000)),
        ],
    }
    assert run("trip_speeds", tables) == {
        (1, 1, 1000, 15.0, 4.0),
        (2, 1, 6000, 30.0, 12.0),
        (3, 1, 1000, 0.0, None),
        (4, 1, None, 10.0, None),
    }
    assert list(run("rider_mean_speed", tables)) == [
        pytest.approx((1, 4, 2, 6.0, 7 / 0.75))
    ]
    tables["registrations"] = [make_registration(1, 1, 20)]
    [(gender, band, *metrics)] = run("speed_by_gender_and_age", tables)
    assert (gender, band, metrics) == (
        "F",
        "(15,20]",
        pytest.approx([2, 6.0, 7 / 0.75, 8.0]),
    )


def test_duration_on_bin_edge_falls_in_lower_bin(run):
    trips = [
        make_trip(n, seconds=value) for n, value in enumerate([0, 30, 31, 79 * 60])
    ]
    counts = {0: 2, 1: 1, 79: 1}
    assert run("duration_histogram", {"trips": trips}) == {
        (k, k - 0.5, k + 0.5, counts.get(k, 0)) for k in range(80)
    }


def test_nan_and_unparseable_durations_count_as_missing_but_empty_strings_do_not(run):
    trips = [
        make_trip(1, gender=""),
        make_trip(2, duration_text="lost"),
        make_trip(3, duration_text=None, dest_lat=float("nan")),
    ]
    tables = {"trips": trips, "station_fixes": [make_station_fix(make_station(2))]}
    assert sorted(run("missing_value_profile", tables), key=lambda row: row[-1])[
        :5
    ] == [
        ("duration_text", 2, -1.0, 1 / 3, 1),
        ("minutes", 2, -1.0, 1 / 3, 2),
        ("dest_lat", 1, 0.5, 2 / 3, 3),
        ("user_id", 0, 1.0, 1.0, 4),
        ("gender", 0, 1.0, 1.0, 5),
    ]
    assert run("missing_patterns_around_repair", tables) == {
        ("before", "duration_text", 1, 2),
        ("before", "duration_text,dest_lat", 1, 2),
        ("after", "duration_text", 2, 1),
    }


def test_summaries_interpolate_quartiles_and_order_levels_by_code_point(run):
    trips = [
        make_trip(n, seconds=60 * n, gender=gender)
        for n, gender in [(1, "f"), (2, "M"), (3, ""), (10, "M")]
    ]
    tables = {"trips": [*trips, make_trip(11, duration_text=None, gender=None)]}
    assert ("minutes", 4, 1, 1.0, 1.75, 2.5, 4.0, 4.75, 10.0) in run(
        "trip_summary_numbers", tables
    )
    assert run("trip_summary_levels", tables) == {
        ("gender", 0, None, 1),
        ("gender", 1, "", 1),
        ("gender", 2, "M", 2),
        ("gender", 3, "f", 1),
        ("weekday", 2, "Monday", 5),
    }


def test_preview_orders_by_id_and_keeps_incomplete_trips(run):
    trips = [make_trip(n, duration_text=None) for n in (70, 3, 50, 8, 60, 1)]
    assert run("trip_log_preview", {"trips": trips}) == {
        (position, n, datetime(2018, 3, 5, 8), None)
        for position, n in enumerate((1, 3, 8, 50, 60), start=1)
    }


def test_age_band_edges_are_truncated_deciles_and_minimum_age_has_null_band(run):
    # The deciles of 20, 21 and 23, truncated and deduplicated, are 20, 21, 22 and 23.
    registrations = [
        make_registration(user_id, user_id, age)
        for user_id, age in enumerate([20, 21, 23, 101, None])
    ]
    tables = {
        "trips": [make_trip(user_id, user_id=user_id) for user_id in range(6)],
        "registrations": registrations,
    }
    assert run("trips_with_age_band", tables) == {
        (0, 0, 20, None, None),
        (1, 1, 21, 1, "(20,21]"),
        (2, 2, 23, 3, "(22,23]"),
    }


def test_backfill_counts_filled_corrected_and_unchanged_endpoints(run):
    trips = [
        make_trip(1, dest=make_station(1)),
        make_trip(2, origin_id=None),
        make_trip(3, origin_address=None),
        make_trip(4, origin_id=7),
    ]
    tables = {
        "trips": trips,
        "station_fixes": [
            make_station_fix(make_station(1)),
            make_station_fix(make_station(9)),
        ],
    }
    assert run("station_fix_backfill", tables) == {
        ("Station 1", 5, 1, 2, 2),
        ("Station 9", 0, 0, 0, 0),
    }


def test_clean_trips_extracts_first_hms_and_applies_station_fix(run):
    raw_trip = make_trip(
        1,
        duration_text="2 days 00:75:30.9 or 00:01:00",
        origin=make_station(7, name="Station 1"),
    )
    tables = {"trips": [raw_trip], "station_fixes": [make_station_fix(make_station(1))]}
    assert run("clean_trips", tables) == {
        (*make_trip(1, duration_text="00:75:30").values(), date(2018, 3, 5), 75.5, 2)
    }


def test_route_can_lose_significance_after_multiple_testing_correction(run):
    fast_trips = [
        make_trip(n, seconds=900, dest=make_station(2 if n < 20 else 3))
        for n in range(34)
    ]
    rows = sorted(
        run(
            "route_slow_share_discoveries",
            {"trips": [*fast_trips, make_trip(99, seconds=901, dest=make_station(4))]},
        )
    )
    assert rows == [
        pytest.approx((1, 2, 20, 0, 0.8**20, 3 * 0.8**20, True)),
        pytest.approx((1, 3, 14, 0, 0.8**14, 1.5 * 0.8**14, False)),
        pytest.approx((1, 4, 1, 1, 1.0, 1.0, False)),
    ]


def test_each_signup_file_is_parsed_with_its_own_header(run):
    lines = make_file_lines(
        "s_2016_o3.csv",
        ['age,"user_id",note,signup', ' 31 ,7,"a, ""b""",03/04/2016', "1,2"],
    )
    lines += make_file_lines(
        "s_2017.csv", ["user_id,sex,age", "8,f,30.5", "", "NA,NA,40"]
    )
    assert run("signup_files_ingest", {"signup_csv_lines": lines + lines}) == {
        ("s_2016_o3.csv", 2, 2016, 7, None, 31, datetime(2016, 4, 3)),
        ("s_2017.csv", 2, 2017, 8, "f", None, None),
        ("s_2017.csv", 4, 2017, None, None, 40, None),
    }


def test_csv_ingest_nulls_unparseable_values_and_excludes_malformed_lines(run):
    raw_trip = make_trip(0, origin_lat="1,5", dest_address='Gate "B", north')
    lines = make_file_lines(
        "a.csv", ["header", csv_line(raw_trip), csv_line(raw_trip) + ",extra", ""]
    )
    _, *values = (raw_trip | {"origin_lat": None}).values()
    assert run("trip_csv_ingest", {"trip_csv_lines": lines + lines}) == {
        ("a.csv", *values)
    }


MONDAY = datetime(2018, 3, 5, 8)
LATE = datetime(2018, 2, 28, 23, 55)
# Trip 2 duplicates trip 1. Trip 3 arrives late and is the only slow one. Trip 4, by a registered rider, is incomplete.
STREAM_INPUTS = {
    "trips": [
        make_trip(1),
        make_trip(2),
        make_trip(3, LATE, 1200),
        make_trip(4, user_id=2, duration_text=None, origin_id=None),
    ],
    "registrations": [make_registration(1, 2, 30)],
    "route_responses": [
        make_route_response(
            1, make_station(1), make_station(2), make_response_body(2000)
        )
    ],
}
STREAM_RESULTS = {
    "stream_clean_trips": [
        (1, LATE, LATE.date(), 1, 2, 20.0),
        (1, MONDAY, MONDAY.date(), 1, 2, 10.0),
        (2, MONDAY, MONDAY.date(), None, 2, None),
    ],
    "stream_daily_trip_counts": [(LATE.date(), 1), (MONDAY.date(), 3)],
    "stream_missing_monitor": [
        ("2018-02", "Station 1", 1, 0, 0, 1.0),
        ("2018-03", "Station 1", 3, 1, 1, 0.5),
    ],
    "stream_route_slow_share": [
        pytest.approx((1, 2, 3, 1, 1 / 3, 0.8**3 + 3 * 0.2 * 0.8**2))
    ],
    "stream_rider_speed": [pytest.approx((1, 3, 6.0, 9.0, 9.0))],
    "stream_unregistered_riders": [(1, 3, LATE, MONDAY)],
}


@pytest.mark.parametrize("stream", STREAM_RESULTS)
def test_stream_handles_duplicate_late_and_incomplete_trips(run, stream):
    assert sorted(run(stream, STREAM_INPUTS)) == STREAM_RESULTS[stream]


def test_route_distances_exclude_round_trips_and_null_coordinates(run):
    # One degree of latitude is 6,371 km * pi / 180.
    south = make_station(1, lat=10.0, lon=20.0)
    north = make_station(2, lat=11.0, lon=20.0)
    routes = [
        (south, north),
        (south, north),
        (south, south),
        (south, make_station(3, lat=None)),
    ]
    trips = [
        make_trip(n, origin=origin, dest=dest)
        for n, (origin, dest) in enumerate(routes)
    ]
    assert list(run("resolve_route_distances", {"trips": trips})) == [
        pytest.approx((1, 10.0, 20.0, 2, 11.0, 20.0, 2, 111_194.93))
    ]
