"""Test column expressions on hand-picked values. Malformed inputs are synthetic."""

from datetime import date, datetime
from statistics import NormalDist

import pytest
from pyspark.sql.functions import array, lit
from pyspark.sql.types import DoubleType, IntegerType
from pytest import approx

from tests.support import textbook
from tripstats.functions import (
    aggregates,
    dates,
    distributions,
    durations,
    routing,
    text,
)


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates an expression over a column ``v`` and collects the results."""

    def evaluate_expression(expression, values, data_type="string"):
        return [
            row[0]
            for row in frame([(value,) for value in values], f"v {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_parse_duration_uses_first_hh_mm_ss_match(evaluate):
    inputs = [
        "0 days 00:19:53.000000000",
        "1 days 00:19:53",
        "00:75:00",
        "x 00:09:30 (was 00:41:05)",
        "7:41",
        "",
        None,
    ]
    assert evaluate(durations.parse_duration_seconds("v"), inputs) == [
        1193,
        1193,
        4500,
        570,
        None,
        None,
        None,
    ]
    assert evaluate(durations.parse_duration_seconds("v", include_days=True), inputs)[
        :5
    ] == [1193, 87593, 4500, 570, None]


def test_ambiguous_date_uses_first_matching_format(evaluate):
    inputs = ["03/04/2018", "04/27/2018", "3/4/2018", "03/04/0000"]
    day_first, month_first = (
        evaluate(dates.parse_timestamp("v", formats), inputs)
        for formats in (
            ["dd/MM/yyyy", "MM/dd/yyyy"],
            ["MM/dd/yyyy", "dd/MM/yyyy"],
        )
    )
    assert day_first == [datetime(2018, 4, 3), datetime(2018, 4, 27), None, None]
    assert month_first == [datetime(2018, 3, 4), datetime(2018, 4, 27), None, None]
    with pytest.raises(ValueError, match="must hold yyyy"):
        dates.parse_timestamp("v", ["HH:mm"])


def test_epoch_conversion_ignores_session_timezone_dst_gap(evaluate):
    timestamps = [
        datetime(2018, 11, 4, 0, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    assert evaluate(dates.to_epoch_seconds("v"), timestamps, "timestamp_ntz") == [
        1541291400,
        -0.5,
    ]
    assert (
        evaluate(
            dates.from_epoch_seconds(dates.to_epoch_seconds("v")),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )


def test_invalid_dates_return_null_instead_of_rolling_over(evaluate):
    leap_day = dates.date_from_parts("v", lit(2), lit(29))
    assert evaluate(leap_day, [2016, 2018, 0, None], "int") == [
        date(2016, 2, 29),
        None,
        None,
        None,
    ]


def test_weekday_name_supports_localized_names(evaluate):
    assert evaluate(
        dates.weekday_name("v", "So Mo Di Mi Do Fr Sa".split()), [1, 7, None], "int"
    ) == ["So", "Sa", None]


def test_parse_csv_unquotes_fields_and_rejects_malformed_lines(evaluate):
    lines = [
        'a,"b,c","d ""e"""',
        ",,",
        '"",x',
        '"open,x',
        'a"b,c',
        '"a"b,c',
        '"' + '""' * 50_000 + '"',
    ]
    expected = [
        ["a", "b,c", 'd "e"'],
        ["", "", ""],
        ["", "x"],
        None,
        None,
        None,
        ['"' * 50_000],
    ]
    assert evaluate(text.parse_csv_fields("v"), lines) == expected


def test_strict_cast_requires_entire_string_to_match_type(evaluate):
    inputs = ["12", "-3.5", "1d", "NaN", "1,5", "12\n", "99999999999"]
    assert evaluate(text.strict_cast("v", IntegerType()), inputs) == [
        12,
        None,
        None,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(text.strict_cast("v", DoubleType()), inputs) == [
        12,
        -3.5,
        None,
        None,
        None,
        None,
        99999999999,
    ]


def test_parse_json_returns_null_for_invalid_input(evaluate):
    bodies = ["[1,\n 2]", "[1, 2", "[1] x", "[1]]", "{'a': 1}", '{"a": 1}', "", None]
    assert evaluate(text.parse_json("v", "array<int>"), bodies) == [[1, 2], *[None] * 7]


def test_speed_is_null_for_zero_duration_and_zero_for_zero_distance(frame):
    rides_df = frame(
        [(1500, 9), (1500, 0), (0, 1), (None, 1)], "metres long, minutes int"
    )
    assert [
        row[0]
        for row in rides_df.select(routing.speed_kmh("metres", "minutes")).collect()
    ] == [approx(10), None, 0, None]


def test_aggregates_with_nulls_zeros_and_constants(frame):
    rows = [
        ("gap", 10.0, 1.0),
        ("gap", 30.0, 3.0),
        ("gap", None, 9.0),
        ("zero", 0.0, 2.0),
        ("zero", 5.0, 2.0),
    ]
    aggregated_df = (
        frame(rows, "k string, v double, w double")
        .groupBy("k")
        .agg(
            aggregates.harmonic_mean("v"),
            aggregates.harmonic_mean("v", skip_nulls=False),
            aggregates.weighted_harmonic_mean("v", "w"),
            aggregates.correlation("v", "w"),
            aggregates.correlation("v", "w", skip_nulls=False),
        )
    )
    assert [tuple(row) for row in sorted(aggregated_df.collect())] == [
        ("gap", approx(15), None, approx(20), approx(1), None),
        ("zero", 0, 0, 0, None, None),
    ]


def test_normal_cdf(evaluate):
    points = [step / 8 for step in range(-80, 81)] + [-1e6, 1e6]
    assert evaluate(distributions.normal_cdf("v"), points, "double") == approx(
        list(map(NormalDist().cdf, points)), abs=1e-15
    )


def test_t_distribution_from_one_to_trillions_of_degrees_of_freedom(evaluate):
    dofs = [1.0, 1.37, 4.0, 355.78, 1224267.0]
    quantile = distributions.t_quantile(0.975, "v")
    *results, large_dof_result, null_dof_result = evaluate(
        array(quantile, distributions.t_tail(quantile, "v")),
        [*dofs, 4e12, None],
        "double",
    )
    assert results == [
        approx([textbook.t_quantile(0.975, dof), 0.025], rel=1e-9) for dof in dofs
    ]
    assert large_dof_result == approx([NormalDist().inv_cdf(0.975), 0.025], rel=1e-9)
    assert null_dof_result == [None, None]
