"""Expressions for parsing duration strings such as ``0 days 00:23:41.000000000``.

Jobs compute in integer seconds and convert to minutes last. Quartiles, outlier fences and bin edges of integers are
exact in floating point, so rounding never misclassifies a trip. ``HH:MM:SS`` also encodes at most 362,440 distinct
durations (00:00:00 to 99:99:99), which bounds the size of every duration frequency table regardless of input size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_substr,
    substring,
)

from tripstats.functions import ColumnOrName, as_column

# Patterns for an HH:MM:SS value anywhere in the string and the optional day count before it.
HMS_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
DAYS_PATTERN = "([0-9]+) days?"


def contains_hms(text: ColumnOrName) -> Column:
    """Return whether the string contains an ``HH:MM:SS`` value. Null input returns false."""
    return coalesce(as_column(text).rlike(HMS_PATTERN), lit(False))


def extract_hms(text: ColumnOrName) -> Column:
    """Return the first ``HH:MM:SS`` value in the string, or null if there is none."""
    return regexp_substr(text, lit(HMS_PATTERN))


def parse_duration_seconds(text: ColumnOrName, include_days: bool = False) -> Column:
    """Parse the first ``HH:MM:SS`` as seconds, or null if absent. Fields aren't range-checked, so 00:75:00 is 4,500.

    A day count usually indicates a bicycle that was never docked properly, so it is added only with ``include_days``.
    """
    hms = extract_hms(text)
    hours, minutes, seconds = (
        substring(hms, start, 2).cast("int") for start in (1, 4, 7)
    )
    total_seconds = hours * 3600 + minutes * 60 + seconds
    if not include_days:
        return total_seconds
    days = coalesce(regexp_extract(text, DAYS_PATTERN, 1).try_cast("int"), lit(0))
    return total_seconds + days.cast("long") * 86400


def in_minutes(seconds: ColumnOrName) -> Column:
    """Convert seconds to fractional minutes. A column passed by name keeps that name."""
    minutes = as_column(seconds) / 60
    return minutes.alias(seconds) if isinstance(seconds, str) else minutes
