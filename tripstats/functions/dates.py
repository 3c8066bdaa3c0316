"""Expressions for timezone-naive dates and timestamps, independent of the session time zone and locale."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofweek,
    expr,
    get,
    lit,
    regexp_replace,
    try_make_timestamp_ntz,
    when,
)

from tripstats.functions import ColumnOrName, as_column

# Weekday names in the order of Spark's dayofweek, and month names in calendar order.
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

ISO_DATE = "yyyy-MM-dd"
ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"

_LAYOUT_FIELD = re.compile("yyyy|MM|dd|HH|mm|ss")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def weekday_name(weekday: ColumnOrName, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Return the name for a weekday number, from 1 (Sunday) to 7 (Saturday)."""
    return get(lit(list(names)), as_column(weekday) - 1)


def month_name(month: ColumnOrName, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return the name for a month number, from 1 to 12."""
    return get(lit(list(names)), as_column(month) - 1)


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Return whether a date or timestamp falls on a Saturday or Sunday."""
    return dayofweek(timestamp).isin(1, 7)


def year_month(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return as_column(timestamp).cast("date").cast("string").substr(1, 7)


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since 1970-01-01 00:00:00 as an exact decimal, treating every day as 24 hours.

    Subtraction is used because ``timestampdiff`` and ``unix_timestamp`` apply the session time zone, which
    shifts timestamps inside a daylight-saving gap by an hour.
    """
    return (as_column(timestamp).cast("timestamp_ntz") - expr(_EPOCH)).cast(
        "decimal(18,6)"
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert seconds since 1970-01-01 00:00:00 to a timezone-naive timestamp."""
    return expr(_EPOCH) + expr("INTERVAL '1' SECOND") * as_column(seconds)


def date_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Build a date from its parts. Return null if the date is invalid or the year is outside 1 to 9999."""
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(as_column(year).between(1, 9999), midnight.cast("date"))


def parse_timestamp(
    text: ColumnOrName, layouts: Sequence[str] = (ISO_TIMESTAMP,)
) -> Column:
    """Parse a string with the first layout that fully matches. Return null if none matches or the date is invalid.

    A layout is a format with the fixed-width fields ``yyyy``, ``MM``, ``dd`` and optionally ``HH``, ``mm``, ``ss``.
    The string is rewritten in ISO format and cast, since ``try_to_timestamp`` would parse it in the session time zone.
    """
    return coalesce(
        *(_parse_with_layout(as_column(text), layout) for layout in layouts)
    )


def _parse_with_layout(text: Column, layout: str) -> Column:
    fields = _LAYOUT_FIELD.findall(layout)
    if not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(f"layout {layout!r} must hold yyyy, MM and dd")
    pattern = _LAYOUT_FIELD.sub(
        lambda match: "((?!0000)[0-9]{4})" if match[0] == "yyyy" else "([0-9]{2})",
        rf"\A{re.escape(layout)}\z",
    )
    iso_replacement = _LAYOUT_FIELD.sub(
        lambda match: f"${fields.index(match[0]) + 1}" if match[0] in fields else "00",
        ISO_TIMESTAMP,
    )
    iso_text = (
        text
        if layout in (ISO_DATE, ISO_TIMESTAMP)
        else regexp_replace(text, pattern, iso_replacement)
    )
    return when(text.rlike(pattern), iso_text.try_cast("timestamp_ntz"))
