"""Test density curves against a reference KDE, and summaries against hand-computed results."""

import statistics

import numpy as np
import pytest

from tests.support.tables import (
    csv_line,
    make_file_lines,
    make_registration,
    make_station,
    make_trip,
    write_tables,
)
from tests.support.textbook import group_values, quantile
from tripstats.catalog import JOBS
from tripstats.operators.density import continuous_density


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: sorted(
        JOBS[job](spark, write_tables(tmp_path, **tables)).collect()
    )


def make_trips_with_durations(**seconds_by_gender):
    rides = [
        (gender, seconds)
        for gender, durations in seconds_by_gender.items()
        for seconds in durations
    ]
    return [
        make_trip(trip_id, seconds=seconds, gender=gender)
        for trip_id, (gender, seconds) in enumerate(rides)
    ]


def assert_matches_reference_kde(rows, values_by_gender):
    """Assert that the rows match a brute-force Gaussian KDE with Silverman's bandwidth."""
    non_constant = {
        gender: values
        for gender, values in values_by_gender.items()
        if len(set(values)) > 1
    }
    assert [row[:2] for row in rows] == [
        (gender, point) for gender in sorted(non_constant) for point in range(1, 513)
    ]
    for gender, values in non_constant.items():
        stddev = statistics.stdev(values)
        iqr = float(quantile(values, 0.75) - quantile(values, 0.25))
        bandwidth = 0.9 * min(stddev, iqr / 1.34 or stddev) * len(values) ** -0.2
        x = np.linspace(min(values), max(values), 512)
        density = (
            np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        expected = np.column_stack(
            [x, np.full(512, bandwidth), np.where(density < 1e-12, 0, density)]
        )
        np.testing.assert_allclose(
            [row[2:] for row in rows if row[0] == gender], expected, rtol=1e-8
        )


@pytest.mark.parametrize("job", ["duration_density_by_gender"])
def test_duration_density_matches_reference_kde(job, result, sql):
    trips = sql(
        "SELECT gender, minutes FROM parsed_trips WHERE gender IN ('M', 'F') AND minutes IS NOT NULL"
    )
    minutes = {
        gender: values
        for (gender,), values in group_values(
            trips, ["gender"], lambda row: row["minutes"]
        ).items()
    }
    assert_matches_reference_kde(sorted(tuple(row.values()) for row in result), minutes)


@pytest.mark.parametrize(
    "seconds",
    [
        {"F": [600] * 9 + [60, 3600], "M": [900] * 3},
        {"F": [600], "M": [0, 1]},
        {"F": [600, 610, 620, 630, 86_399], "M": [60, 60, 60, 900, 900, 900]},
    ],
    ids=[
        "equal quartiles and one value",
        "one trip and two",
        "a far outlier and two peaks",
    ],
)
def test_duration_density_edge_cases(run, seconds):
    trips = [
        *make_trips_with_durations(**seconds, N=[1, 2], f=[3, 4]),
        make_trip(99, duration_text="lost"),
    ]
    minutes = {
        gender: [value / 60 for value in values] for gender, values in seconds.items()
    }
    assert_matches_reference_kde(
        run("duration_density_by_gender", trips=trips), minutes
    )


def test_continuous_density_matches_reference_kde(frame):
    rng = np.random.default_rng(0)
    speeds = {
        "F": rng.lognormal(2, 0.5, 3000).tolist(),
        "M": [5.0] * 9 + [1.0, 60.0],
        "N": [7.0] * 2,
    }
    large_values = (1e5 + rng.standard_normal(50)).tolist()
    rows = [
        (gender, kmh)
        for gender, values in (speeds | {None: large_values}).items()
        for kmh in values
    ]
    rides_df = frame(
        [*rows, ("F", None), ("F", np.nan), ("M", np.inf), ("X", -np.inf)],
        "gender string, kmh double",
    )
    density_df = continuous_density(rides_df, "kmh", ["gender"])
    assert_matches_reference_kde(
        sorted(density_df.fillna("unknown").collect()),
        speeds | {"unknown": large_values},
    )
    ungrouped_df = continuous_density(
        rides_df.filter("gender = 'F'"), "kmh"
    ).selectExpr("'F'", "*")
    assert_matches_reference_kde(sorted(ungrouped_df.collect()), {"F": speeds["F"]})
    assert continuous_density(rides_df.limit(0), "kmh").isEmpty()


def test_histogram_is_right_closed_keeps_empty_bins_and_has_unit_area(run):
    # The bin centred on three minutes spans 90 to 270 seconds. The first bin also includes its lower edge.
    trips = [
        *make_trips_with_durations(F=[90, 270, 271, 720], M=[600], N=[600]),
        make_trip(99, duration_text=None),
    ]
    assert run("duration_histogram_by_gender", trips=trips) == [
        pytest.approx(row)
        for row in [
            ("F", 1, 1.5, 4.5, 2, 1 / 6),
            ("F", 2, 4.5, 7.5, 1, 1 / 12),
            ("F", 3, 7.5, 10.5, 0, 0),
            ("F", 4, 10.5, 13.5, 1, 1 / 12),
            ("M", 3, 7.5, 10.5, 1, 1 / 3),
        ]
    ]


def test_summary_distinguishes_null_empty_and_padded_strings(run):
    # The address is two code points long, and tabs do not count as padding.
    genders = [None, "", " ", " F", "M  ", "\tM", "F"]
    trips = [
        make_trip(n, gender=gender, origin_address=None, dest_address="é🚲")
        for n, gender in enumerate(genders)
    ]
    assert run("trip_summary_texts", trips=trips) == [
        ("dest_address", 7, 0, 0, 0, 2, 2),
        ("dest_name", 7, 0, 0, 0, 9, 9),
        ("duration_text", 7, 0, 0, 0, 25, 25),
        ("gender", 6, 1, 1, 3, 0, 3),
        ("origin_address", 0, 7, 0, 0, None, None),
        ("origin_name", 7, 0, 0, 0, 9, 9),
    ]


def test_counts_each_input_line_once(run):
    # The malformed lines are synthetic. The first three lines are duplicated in the input.
    valid_line = csv_line(make_trip(0))
    lines = make_file_lines(
        "a.csv",
        [
            "header",
            valid_line,
            "cut,off",
            valid_line,
            "",
            None,
            "  ",
            f'"{valid_line}',
            f"{valid_line},extra",
        ],
    )
    assert run(
        "trip_csv_line_counts",
        trip_csv_lines=lines + lines[:3] + make_file_lines("b.csv", [valid_line]),
    ) == [("a.csv", 12, 3, 4, 3, 2), ("b.csv", 1, 0, 1, 0, 0)]


def test_correlation_requires_plausible_ages_and_nonzero_variance(run):
    # On the route to station 2, mean-centred ages are -10, 0, 10 and minutes are -1, 1, 0: r = 10 / sqrt(200 * 2).
    riders = [
        make_registration(rider, rider, age)
        for rider, age in enumerate([20, 30, 40, 101, None])
    ]
    rides = [
        (0, 2, 1),
        (1, 2, 3),
        (2, 2, 2),
        (3, 2, 50),
        (4, 2, 50),
        (9, 2, 50),
        (0, 3, 5),
        (1, 3, 5),
        (0, 4, 5),
    ]
    trips = [
        make_trip(n, seconds=60 * minutes, dest=make_station(dest_id), user_id=rider)
        for n, (rider, dest_id, minutes) in enumerate(rides)
    ]
    assert run(
        "route_age_correlation",
        trips=[*trips, make_trip(99, duration_text=None)],
        registrations=riders,
    ) == [pytest.approx((1, 2, 3, 0.5)), (1, 3, 2, None), (1, 4, 1, None)]
