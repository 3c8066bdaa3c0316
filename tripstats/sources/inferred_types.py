"""Type inference for string columns, based on all of their values."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, map_from_arrays, when

from tripstats.functions.dates import ISO_DATE, ISO_TIMESTAMP, parse_timestamp

# Ordered narrowest first. A column that matches none is inferred as "string", and one with no values as "empty".
CANDIDATE_TYPES = ("bigint", "double", "date", "timestamp")
_NUMBER_PATTERNS = {
    "bigint": r"\A-?[0-9]{1,18}\z",
    "double": r"\A-?[0-9]{1,18}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z",
}


def cast_to_inferred_type(text: Column, type_name: str) -> Column:
    """Cast a string to an inferred type, or to null on a mismatch. Dates are valid timestamps, at midnight."""
    if type_name in _NUMBER_PATTERNS:
        return when(text.rlike(_NUMBER_PATTERNS[type_name]), text.try_cast(type_name))
    if type_name == "date":
        return parse_timestamp(text, [ISO_DATE]).cast("date")
    if type_name == "timestamp":
        return parse_timestamp(text, [ISO_TIMESTAMP, ISO_DATE])
    return text


def is_type_mismatch(text: Column, type_name: Column) -> Column:
    """Return whether a string is non-null and cannot be cast to the type given by the ``type_name`` column."""
    mismatches = (
        when(type_name == name, cast_to_inferred_type(text, name).isNull())
        for name in CANDIDATE_TYPES
    )
    return text.isNotNull() & coalesce(*mismatches, lit(False))


def count_type_matches(text: Column) -> Column:
    """Aggregate a column into a map of type name to match count. Every non-null value matches ``string``."""
    names = [*CANDIDATE_TYPES, "string"]
    return map_from_arrays(
        lit(names),
        array(*(F.count(cast_to_inferred_type(text, name)) for name in names)),
    )


def choose_type(match_counts: Column, min_share: float = 1.0) -> Column:
    """Return the narrowest type matching at least ``min_share`` of the values counted by ``count_type_matches``."""
    if not 0 < min_share <= 1:
        raise ValueError(
            f"the share of values that must fit lies above 0 and at most at 1, not at {min_share}"
        )
    numerator, denominator = (
        Fraction(str(min_share)).limit_denominator(10**18).as_integer_ratio()
    )
    counts = {
        name: match_counts[name].cast("decimal(18,0)")
        for name in (*CANDIDATE_TYPES, "string")
    }
    candidates = (
        when(count * denominator >= counts["string"] * numerator, name)
        for name, count in counts.items()
    )
    return when(counts["string"] > 0, coalesce(*candidates)).otherwise("empty")
