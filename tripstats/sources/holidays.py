"""Holiday feed parsing. Each feed is one fetch of a year's holidays, as a JSON array of records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, lit, when

from tripstats.functions.dates import date_from_parts
from tripstats.functions.text import parse_json_struct, parse_json, parse_json_parts
from tripstats.operators.columns import with_column_evaluated_once

# Each record's month and day are parsed separately, so one malformed record doesn't invalidate the whole feed.
FEED_SCHEMA = "array<string>"
RECORD_SCHEMA = "struct<mes: int, dia: int>"
NO_YEAR_REASON = "no year in the file name"


def parse_holiday_dates(feeds: DataFrame) -> DataFrame:
    """Return the distinct ``holiday_date`` values of records that form a valid date in their feed's year."""
    return _parse_feed_records(feeds).select("holiday_date").dropna().distinct()


def find_rejected_holidays(feeds: DataFrame) -> DataFrame:
    """Return the ``feed_year``, rejection ``reason`` and ``text`` of feeds and records that yield no date."""
    is_malformed = parse_json("body", FEED_SCHEMA).isNull()
    reason = when(col("feed_year").isNull(), NO_YEAR_REASON).when(
        is_malformed, "unreadable feed"
    )
    invalid_records = _parse_feed_records(feeds.dropna(subset="feed_year")).filter(
        col("holiday_date").isNull()
    )
    return (
        feeds.select("feed_year", reason.alias("reason"), col("body").alias("text"))
        .dropna(subset="reason")
        .unionByName(
            invalid_records.select(
                "feed_year", lit("undatable record").alias("reason"), "text"
            )
        )
        .distinct()
    )


def _parse_feed_records(feeds: DataFrame) -> DataFrame:
    zipped_records = arrays_zip(
        parse_json("body", FEED_SCHEMA), parse_json_parts("body", FEED_SCHEMA)
    )
    records = feeds.select("feed_year", inline(zipped_records).alias("text", "part"))
    day = parse_json_struct(col("part"), RECORD_SCHEMA)
    return with_column_evaluated_once(
        records, "holiday_date", date_from_parts("feed_year", day["mes"], day["dia"])
    )
