"""Jobs that ingest CSV and JSON data into stored tables.

Rejected records go to ``<table>_quarantine``. Jobs are idempotent: a rerun adds no rows to either table. Each job
reads its source table from the input directory, or the raw files under ``csv_dir`` or ``json_dir`` if given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofweek

from tripstats.operators.merge import insert_new
from tripstats.plans.distance_table import DistanceTable
from tripstats.plans.inputs import load_csv_lines
from tripstats.sources.csv_lines import (
    LINE_KEY,
    ParsedLines,
    count_lines,
    find_parse_errors,
    infer_column_types,
    read_by_position,
)
from tripstats.sources.holidays import parse_holiday_dates, find_rejected_holidays
from tripstats.sources.raw_files import read_yearly_documents
from tripstats.sources.signups import read_signups, parse_signup_time
from tripstats.sources.tables import RAW_TRIP_SCHEMA, read_table
from tripstats.storage.table import StoredTable
from tripstats.storage.workspace import store_path


def trip_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest the depots' trip CSV files into the typed ``delivered_trips`` table.

    Each line with 15 well-formed fields becomes a row, with unparseable ids, coordinates and timestamps set to null.
    Other non-blank lines are quarantined with their file name, line number and text, so a malformed line never fails
    the batch. Returns each stored trip with its ``file_name``.
    """
    lines = read_by_position(
        load_csv_lines(spark, data_dir, "trip_csv_lines", csv_dir), RAW_TRIP_SCHEMA
    )
    return _store_lines(
        spark, lines, store_path(spark, store_dir, "delivered_trips")
    ).drop("line_no")


def trip_csv_problems(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Report parse errors in the trip files in enough detail for a depot to correct them.

    Returns one row per error: ``file_name``, ``line_no``, ``column_name`` and the trimmed ``raw_value`` that failed to
    parse. A line that can't be split into the expected fields is reported once, in full, under the column ``*``.
    """
    return find_parse_errors(
        load_csv_lines(spark, data_dir, "trip_csv_lines", csv_dir), RAW_TRIP_SCHEMA
    )


def trip_csv_line_counts(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Count trip file lines by outcome, to reconcile a load against its source files.

    Returns one row per file. ``delivered`` is the sum of ``repeated`` (duplicate lines), ``skipped`` (header and blank
    lines), and the lines ``quarantined`` and ``accepted`` by ``trip_csv_ingest``.
    """
    return count_lines(
        load_csv_lines(spark, data_dir, "trip_csv_lines", csv_dir), RAW_TRIP_SCHEMA
    )


def signup_files_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest the yearly sign-up files into the ``signups`` table, allowing for schema drift.

    Each file is parsed using its own header, and missing columns are null. Returns one row per well-formed line, with
    its file name, line number, ``file_year`` from the file name, and ``signup_ts`` parsed from mixed date formats.
    """
    accepted, rejected = read_signups(
        load_csv_lines(spark, data_dir, "signup_csv_lines", csv_dir)
    )
    signups = accepted.withColumn("signup_ts", parse_signup_time("signup_text")).drop(
        "signup_text"
    )
    return _store_lines(
        spark, ParsedLines(signups, rejected), store_path(spark, store_dir, "signups")
    )


def csv_column_types(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Infer each sign-up file's column types, to detect schema drift before the files are unioned.

    Returns one row per file and column: its name, the number of ``filled`` values, and the narrowest type matching all
    of them. All lines are scanned, since a sample could miss a rare value that breaks a load.
    """
    return infer_column_types(
        load_csv_lines(spark, data_dir, "signup_csv_lines", csv_dir)
    )


def holiday_calendar_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    json_dir: str | None = None,
) -> DataFrame:
    """Rebuild the ``holidays`` calendar table from stored holiday service responses.

    Returns one row per distinct valid ``holiday_date``, with its ``weekday``. Feeds for the same year are combined.
    Malformed feeds and records without a valid date are quarantined and don't affect the others.
    """
    feeds = (
        read_yearly_documents(spark, json_dir)
        if json_dir
        else read_table(spark, data_dir, "holiday_feeds")
    )
    calendar = StoredTable(spark, store_path(spark, store_dir, "holidays"))
    StoredTable(spark, f"{calendar.path}_quarantine").replace(
        find_rejected_holidays(feeds)
    )
    calendar.replace(
        parse_holiday_dates(feeds).withColumn("weekday", dayofweek("holiday_date"))
    )
    return calendar.read()


def route_distance_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of routing responses into the ``route_distances`` lookup table.

    Returns one row per directed pair of exact coordinates, with the ``metres``, ``response_id`` and ``fetched_at`` of
    its latest valid response. Error responses and malformed bodies are quarantined and never overwrite a distance.
    Batches may arrive out of order or be replayed. Jobs that need distances accept this table as ``distances_dir``.
    """
    distances = DistanceTable(spark, store_path(spark, store_dir, "route_distances"))
    distances.load(read_table(spark, data_dir, "route_responses"))
    return distances.read_roads()


def _store_lines(spark: SparkSession, lines: ParsedLines, path: str) -> DataFrame:
    table = StoredTable(spark, path)
    insert_new(StoredTable(spark, f"{path}_quarantine"), lines.broken, LINE_KEY)
    insert_new(table, lines.accepted, LINE_KEY)
    return table.read()
