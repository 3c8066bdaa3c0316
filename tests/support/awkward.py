"""A small edge-case dataset. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta

from tests.support.tables import (
    make_response_body,
    make_station_fix,
    csv_line,
    make_file_lines,
    make_registration,
    make_route_response,
    make_station,
    make_trip,
)
from tripstats.sources.tables import RAW_TRIP_COLUMNS

NAN = float("nan")
UNKNOWN_STATION_FIELDS = {"id": None, "lon": None, "lat": None, "address": None}
NON_NULLABLE_COLUMNS = {
    "trip_id",
    "user_id",
    "start_ts",
    "origin_name",
    "dest_name",
    "reg_id",
    "file_year",
    "response_id",
    "fetched_at",
    "file_name",
    "line_no",
    "feed_year",
}


def awkward_tables():
    """Return edge-case rows for every input table, keyed by table name."""
    trips = _build_trips()
    return {
        "trips": trips,
        "registrations": _build_registrations(),
        "route_responses": _build_responses(),
        "station_fixes": [
            make_station_fix(make_station(4, name='Café, "Sur"')),
            make_station_fix(make_station(5)),
            make_station_fix(make_station(99)),
        ],
        "holiday_feeds": _build_holiday_feeds(),
        "trip_csv_lines": _build_trip_lines(trips),
        "signup_csv_lines": _build_signup_lines(),
    }


def with_one_trip():
    """Return the edge-case tables with a single trip, which starts on a holiday."""
    return awkward_tables() | {"trips": [make_trip(1, datetime(2018, 5, 1, 3))]}


def with_equal_durations():
    """Return the edge-case tables with every trip duration set to the same value, on a histogram bin edge."""
    tables = awkward_tables()
    return tables | {
        "trips": [row | {"duration_text": "00:10:03"} for row in tables["trips"]]
    }


def with_only_nulls():
    """Return the edge-case tables with every nullable column set to null, leaving ``station_fixes`` unchanged."""
    tables = awkward_tables()
    nulled_tables = {
        name: [
            {
                column: value
                for column, value in row.items()
                if column in NON_NULLABLE_COLUMNS
            }
            for row in rows
        ]
        for name, rows in tables.items()
    }
    return nulled_tables | {"station_fixes": tables["station_fixes"]}


def _build_trips():
    rng = random.Random(7)
    stations = [
        *[make_station(1)] * 5,
        make_station(2),
        make_station(2),
        make_station(3),
        make_station(4, name='Café, "Sur"', **UNKNOWN_STATION_FIELDS),
        make_station(4, name='Café, "Sur"', **UNKNOWN_STATION_FIELDS),
        make_station(2, name="Station 5"),
        make_station(5),
        make_station(3, name=" Station 3 ", lat=NAN, address=None),
    ]
    rows = []

    def add_trip(*args, **kwargs):
        rows.append(make_trip(len(rows) * 3 + 10, *args, **kwargs))

    # Skewed keys: one rider accounts for a third of the trips, and one origin station for more than a third.
    for _ in range(500):
        start = datetime(2018, 4, 20) + timedelta(seconds=rng.randrange(50 * 86400))
        add_trip(
            start,
            240 + int(rng.expovariate(1 / 700)),
            rng.choice(stations),
            rng.choice(stations),
            user_id=1 if rng.random() < 1 / 3 else rng.randrange(2, 40),
            gender=rng.choice("MMMFF"),
        )
    duration_texts = [
        None,
        "",
        "unknown",
        "0 days 7:41",
        "00:75:00",
        "3 days 00:19:53",
        "00:00:00",
        "00:15:00",
        "99:99:99",
    ]
    duration_texts += ["fault " * 2000 + "at 00:09:30 (was 00:41:05)", "١٢:٣٤:٥٦"]
    for text, gender in zip(
        duration_texts, [None, "", "m", "F ", "N", "M", "F", "M", "N", "😀", "～"]
    ):
        add_trip(datetime(2018, 5, 17), duration_text=text, gender=gender, user_id=3)
    # Timestamps in and across the test session's daylight-saving gap, with fractional seconds, and before the Unix epoch.
    add_trip(datetime(2018, 11, 4, 0, 30))
    add_trip(datetime(2018, 11, 3, 23, 50), 2400)
    add_trip(
        datetime(2018, 5, 16, 23, 59, 59, 999999),
        end_ts=datetime(2018, 5, 17, 0, 10, 1, 1),
    )
    add_trip(datetime(2018, 5, 1, 12), end_ts=datetime(2018, 5, 1, 12, 10, 1))
    add_trip(datetime(1969, 12, 31, 23, 59, 58, 500000), end_ts=None)
    add_trip(datetime(2017, 5, 1, 9), end_ts=datetime(2017, 5, 1, 8))
    # Routes with a single trip, with identical durations, and with outliers that are only removed one per iteration.
    add_trip(origin=make_station(6), dest=make_station(7))
    for day, gender in enumerate("MMFFMF"):
        add_trip(
            datetime(2018, 5, 14 + day),
            420,
            make_station(8),
            make_station(9),
            gender=gender,
            user_id=5 + day,
        )
    for seconds in (600, 601, 602, 603, 604, 605, 606, 607, 613, 616, 640, 1000):
        add_trip(
            seconds=seconds,
            origin=make_station(7),
            dest=make_station(6),
            user_id=20 + seconds % 2,
        )
    for index in (0, 0, 1, 500):
        rows.append(rows[index] | {"trip_id": len(rows) * 3 + 10})
    rows.append(rows[2] | {"trip_id": 1, "origin_address": "Elsewhere"})
    rng.shuffle(rows)
    return rows


def _build_registrations():
    dates = [
        "2016-03-04",
        "03/04/2016",
        "2018-11-04 00:30:00",
        " 2016-03-04 ",
        "04/27/2016",
        "2015-02-29",
        "2015-00-00",
        "2016-3-4",
        "2016-03-04T10:00:00",
        "2016-03-04 25:00:00",
        "2016-03-04\n",
        "spring 2016",
        "",
        None,
    ]
    rows = [
        make_registration(
            1000 - user_id,
            user_id,
            14 + user_id * 7 % 45,
            2016,
            ["M", "F", "M", "F", "f", None][user_id % 6],
            dates[user_id % 14],
        )
        for user_id in (*range(1, 34), 70, 71)
    ]
    renewals = [
        (2, None, 2018),
        (3, 101, 2015),
        (4, 100, 2017),
        (11, 101, 2017),
        (12, 0, 2018),
        (13, 15, 2018),
    ]
    renewals += [
        (14, 20, 2016),
        (71, None, 2017),
        (72, None, 2017),
        (72, None, 2018),
        (1, 21, 2018),
        (1, 21, 2018),
    ]
    return rows + [
        make_registration(reg_id, *renewal) for reg_id, renewal in enumerate(renewals)
    ]


def _build_responses():
    station_pairs = [
        (a, b) for a in range(1, 6) for b in range(1, 6) if a != b and (a, b) != (3, 1)
    ]
    rows = [
        make_route_response(
            i,
            make_station(a),
            make_station(b),
            make_response_body(500 + 400 * abs(a - b) + 50 * a),
        )
        for i, (a, b) in enumerate(station_pairs)
    ]
    invalid_bodies = [
        None,
        "",
        "<html>busy</html>",
        '{"rows": []}',
        '{"rows": [{"elements": [{"status": "NONE"}]}]}',
        make_response_body(7)[:-8],
        make_response_body(7) + " and more",
        make_response_body('"7"'),
        make_response_body(7.5),
        f"[{make_response_body(7)}]",
        make_response_body(7).replace('"', "'"),
    ]
    for index, body in enumerate(invalid_bodies):
        rows.append(
            make_route_response(
                100 + index, make_station(1), make_station(2), body, day=9
            )
        )
        rows.append(
            make_route_response(
                200 + index, make_station(3), make_station(1), body, day=9
            )
        )
    return rows + [
        rows[0],
        rows[-1],
        make_route_response(
            301, make_station(1), make_station(3), make_response_body(1111), day=5
        ),
        make_route_response(
            300, make_station(1), make_station(3), make_response_body(2222), day=5
        ),
        make_route_response(
            302, make_station(2), make_station(3), make_response_body(0), day=5
        ),
        make_route_response(
            303,
            make_station(2),
            make_station(4),
            '{"rows": [\n{"elements": [{"distance": {"value": 901}}, 3]}]}',
            day=5,
        ),
        make_route_response(
            304, make_station(1, lat=None), make_station(2), make_response_body(5)
        ),
    ]


def _build_holiday_feeds():
    bodies = [
        '[{"mes": 5, "dia": 1}, {"mes": 2, "dia": 30}, {"mes": 5}, 7, null, '
        '{"mes": "5", "dia": 2}, {"dia": 25, "mes": 5}]',
        '[\n {"mes": 4, "dia": 30, "moved_from": {"mes": 5, "dia": 3}},\n {"mes": 5, "dia": 1}, {"mes": 13, "dia": 1}]',
        '[{"mes": 5, "dia": 8}, {"mes": 5',
        '{"mes": 5, "dia": 9}',
        '[{"mes": 5, "dia": 10}] and more',
        "<html>",
        "[]",
        None,
    ]
    feeds = [{"feed_year": 2018, "body": body} for body in (*bodies, bodies[0])]
    return feeds + [
        {"feed_year": 2016, "body": '[{"mes": 2, "dia": 29}, {"mes": 5, "dia": 11}]'}
    ]


def _build_trip_lines(trips):
    header = ",".join(RAW_TRIP_COLUMNS)
    new_trip = make_trip(
        0, datetime(2018, 11, 4, 0, 15), origin=make_station(4, name='Café, "Sur"')
    )
    valid_line = csv_line(make_trip(0, datetime(2018, 6, 1)))
    overrides = [
        {"user_id": "guest"},
        {"user_id": " 12 "},
        {"user_id": "1.0"},
        {"user_id": "9" * 25},
        {"origin_name": "NA"},
        {"origin_lat": "10,5", "dest_lon": "NaN", "dest_lat": "1d"},
        {"start_ts": "2018-02-30 10:00:00"},
        {"end_ts": "2018-06-01"},
        {"gender": "na", "origin_address": ""},
        {"dest_address": '""x"" ' * 3000},
    ]
    first_file_lines = [
        header,
        *(csv_line(row) for row in trips[:30]),
        csv_line(new_trip),
        csv_line(new_trip),
        None,
        "",
        "   ",
        *(csv_line(new_trip | override) for override in overrides),
        valid_line + ",extra",
        valid_line.rsplit(",", 1)[0],
        valid_line.replace("Street 2", '"Street 2'),
        valid_line.replace("Street 2", 'St"reet'),
        ",".join(f'"{field}"' for field in valid_line.split(",")),
        "," * 14,
    ]
    lines = make_file_lines("trips_2018-05.csv", first_file_lines) + make_file_lines(
        "trips_2018-11.csv", [header, csv_line(new_trip), valid_line]
    )
    return lines + lines[:3] + lines[-8:]


def _build_signup_lines():
    lines = [
        *make_file_lines(
            "signups_2015_o1.csv",
            [
                "user_id,age,signup",
                "1,30,2015-02-03",
                "2,NA,2015-02-28",
                "3,4",
                '4,"5',
                " ",
            ],
        ),
        *make_file_lines(
            "signups_2016_o1.csv",
            [
                '\ufeff"signup","user_id","age","sex","remarks, long",deposit,unused',
                '03/04/2016,"5"," 41 ",m,"said ""hi"", left",1,',
                "04/27/2016,6.5,30.5,F ,,2.50,NA",
                ",7,99999999999,,x,-3,",
                '03/04/2016,"5"," 41 ",m,"said ""hi"", left",1,',
                None,
            ],
        ),
        *make_file_lines(
            "signups_2018_o1.csv",
            [
                "sex,signup,user_id",
                "F,2018-11-04 00:30:00,8",
                "M,2018-11-05," + "1" * 19,
            ],
        ),
        *make_file_lines("signups_2017_o1.csv", ["user_id,age"]),
        *make_file_lines("signups_2017_o2.csv", [None, "9,33"]),
        *make_file_lines("undated.csv", ["user_id,Age", "10,33"]),
    ]
    return lines + lines[:2] + lines[3:8]
