"""Tests for per-type column summaries of arbitrary schemas, checked against hand-computed results."""

from datetime import date, datetime

import pytest

from tripstats.operators.summary import describe_columns, summarise_table

SCHEMA = "a double, b date, c string, d boolean, e int, f array<int>"
COLUMN_NAMES = ["km.h", "`day`", "_0", "value", "Value", "_0"]
ROWS = [
    (1.0, date(2018, 11, 3), "", True, 7, [1]),
    (2.0, date(2018, 11, 5), " x", False, 7, None),
    (6.0, None, None, True, 3, []),
    (float("nan"), None, "abc", None, 7, None),
]


def test_summarises_columns_by_type_regardless_of_name(frame):
    summary = summarise_table(
        frame(ROWS, SCHEMA).toDF(*COLUMN_NAMES), categories=["Value"]
    )
    assert summary.numbers.collect() == [("km.h", 3, 1, 1, 1.5, 2, 3, 4, 6)]
    expected_times = [
        datetime(2018, 11, day, hour)
        for day, hour in [(3, 0), (3, 12), (4, 0), (4, 0), (4, 12), (5, 0)]
    ]
    assert summary.times.collect() == [("`day`", 2, 2, *expected_times)]
    assert summary.texts.collect() == [("_0", 3, 1, 1, 1, 0, 3)]
    assert sorted(summary.levels.collect()) == [
        ("Value", 1, "3", 1),
        ("Value", 2, "7", 3),
        ("value", 0, None, 1),
        ("value", 1, "false", 1),
        ("value", 2, "true", 2),
    ]
    missing_df = summary.missing.orderBy("sort_position").select(
        "column_name", "missing"
    )
    assert missing_df.collect() == [
        ("`day`", 2),
        ("_0", 2),
        ("km.h", 1),
        ("_0", 1),
        ("value", 1),
        ("Value", 0),
    ]


def test_empty_table_summary_keeps_columns_and_omits_absent_types(frame):
    summary = summarise_table(frame([], "a long, c string"))
    assert summary.numbers.collect() == [("a", 0, 0, *[None] * 6)]
    assert summary.texts.collect() == [("c", 0, 0, 0, 0, None, None)]
    assert summary.times is None and summary.levels is None


def test_rejects_unknown_categorical_column(frame):
    with pytest.raises(ValueError, match="no column gender"):
        summarise_table(frame([], "a long"), categories=["gender"])


def test_describe_columns_returns_one_row_of_type_specific_stats_per_column(frame):
    rows = [
        (1, "b", True, " x", [1]),
        (2, "a", False, "", None),
        (6, None, False, None, None),
    ]
    df = frame(rows, "n int, c string, b boolean, t string, l array<int>").toDF(
        "2", "a.b", "2", "missing", "1"
    )
    column_stats = describe_columns(df, ["a.b"]).orderBy("column_no").collect()
    assert [[value for value in row if value is not None] for row in column_stats] == [
        [1, "2", "int", 0, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0],
        [2, "a.b", "string", 1, 2, "a", 1],
        [3, "2", "boolean", 0, 2, "false", 2],
        [4, "missing", "string", 1, 1, 1, 0, 2],
        [5, "1", "array<int>", 2],
    ]
