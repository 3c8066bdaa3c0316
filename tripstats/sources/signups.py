"""Parsing of the sign-up offices' yearly rider files, whose columns and date formats vary by year."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trim
from pyspark.sql.types import IntegerType, LongType

from tripstats.functions import ColumnOrName
from tripstats.functions.dates import parse_timestamp
from tripstats.functions.text import strict_cast, extract_file_year
from tripstats.sources.csv_lines import LINE_KEY, ParsedLines, read_by_header

# Supported sign-up date formats. The first match is used, so 03/04/2018 parses as 3 April.
SIGNUP_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy")
# Maps each output column to its header name in the source files.
SIGNUP_HEADERS = {
    "user_id": "user_id",
    "sex": "sex",
    "age": "age",
    "signup_text": "signup",
}


def parse_signup_time(
    text: ColumnOrName, formats: Sequence[str] = SIGNUP_TIME_FORMATS
) -> Column:
    """Parse a sign-up timestamp. Date-only values default to midnight, and unparseable values become null."""
    return parse_timestamp(trim(text), formats)


def read_signups(
    lines: DataFrame, headers: Mapping[str, str] = SIGNUP_HEADERS
) -> ParsedLines:
    """Parse all files into ``LINE_KEY``, ``file_year``, ``user_id``, ``sex``, ``age`` and ``signup_text``."""
    accepted, rejected = read_by_header(lines, headers)
    signups = accepted.select(
        *LINE_KEY,
        extract_file_year("file_name").alias("file_year"),
        strict_cast("user_id", LongType()).alias("user_id"),
        "sex",
        strict_cast("age", IntegerType()).alias("age"),
        "signup_text",
    )
    return ParsedLines(signups, rejected)
