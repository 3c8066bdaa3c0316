"""Helpers for order-independent comparison of result rows represented as dicts."""

import math


def collect_as_dicts(df):
    """Collect a DataFrame's rows as a list of dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows in any order, comparing floats with a relative tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatched_columns = [
            column
            for column in actual_row
            if not _values_match(
                column, actual_row[column], expected_row[column], tolerance
            )
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n   got {actual_row}\nwanted {expected_row}"


def _values_match(column, actual, expected, tolerance):
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    # Even tiny p-values and q-values must match; other near-zero values are floating-point rounding error.
    abs_tolerance = 0 if column.startswith(("p_", "q_")) else 1e-11
    return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=abs_tolerance) or (
        math.isnan(actual) and math.isnan(expected)
    )


def _row_sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.9g}" for value in row.values() if isinstance(value, float)
    ]
