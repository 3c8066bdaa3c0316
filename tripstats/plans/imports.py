"""Build an input directory from the raw files published by a bike-share operator."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tripstats.operators.joins import join_lookup
from tripstats.operators.ranking import with_row_number
from tripstats.plans.history import REQUIRED_COLUMNS
from tripstats.sources.csv_lines import LINE_KEY, read_by_position
from tripstats.sources.holidays import NO_YEAR_REASON
from tripstats.sources.raw_files import (
    read_csv,
    read_lines,
    read_records,
    read_yearly_documents,
)
from tripstats.sources.signups import SIGNUP_HEADERS, read_signups
from tripstats.sources.tables import RAW_TRIP_SCHEMA, SCHEMAS, read_table, table_path
from tripstats.storage.files import list_names
from tripstats.storage.table import empty_table
from tripstats.storage.workspace import new_folder_path

# Row id = file number * IDS_PER_FILE + line number, with files numbered in name order.
IDS_PER_FILE = 10**11


def import_files(
    spark: SparkSession,
    raw_dir: str,
    store_dir: str | None = None,
    signup_headers: Mapping[str, str] = SIGNUP_HEADERS,
    multiline: bool = False,
) -> DataFrame:
    """Import raw files into a new input directory at ``store_dir`` and return each table's row count.

    ``raw_dir`` may contain ``trips`` and ``station_fixes`` (CSV, columns in schema order), ``signups`` (CSV, read by
    header) and ``holidays`` (JSON arrays), both with a year in each file name, and ``route_responses`` (JSON Lines).
    A missing folder produces an empty table. ``trip_csv_lines`` and ``signup_csv_lines`` retain all raw lines,
    including those rejected as trips or registrations. Rejected lines and files without a year are written to
    ``quarantine.parquet`` with the rejection reason. With ``multiline``, quoted values in trips and sign-ups may
    contain line breaks, and each multiline record is stored as one row.
    """
    data_dir = store_dir or new_folder_path(spark, "input")
    existing_folders = list_names(spark, raw_dir)
    line_reader = read_records if multiline else read_lines
    readers = {
        "trip_csv_lines": ("trips", line_reader),
        "signup_csv_lines": ("signups", line_reader),
        "holiday_feeds": ("holidays", read_yearly_documents),
        "station_fixes": (
            "station_fixes",
            lambda _, path: read_csv(
                spark, path, SCHEMAS["station_fixes"], by_position=True
            ),
        ),
        "route_responses": (
            "route_responses",
            lambda _, path: spark.read.json(
                path, SCHEMAS["route_responses"], mode="FAILFAST"
            ),
        ),
    }
    if not any(folder in existing_folders for folder, _ in readers.values()):
        raise ValueError(
            f"{raw_dir} holds none of the folders {', '.join(folder for folder, _ in readers.values())}"
        )

    def write_table(name: str, df: DataFrame) -> None:
        df.select(*SCHEMAS[name].names).write.parquet(table_path(data_dir, name))

    def build_quarantine_rows(
        df: DataFrame, folder: str, reason: Column, text: Column
    ) -> DataFrame:
        key_cols = [name for name in LINE_KEY if name in df.columns]
        return df.select(
            lit(folder).alias("folder"),
            *key_cols,
            reason.alias("reason"),
            text.alias("text"),
        )

    rejects = []
    for name, (folder, reader) in readers.items():
        df = (
            reader(spark, f"{raw_dir}/{folder}")
            if folder in existing_folders
            else empty_table(spark, SCHEMAS[name])
        )
        if name == "holiday_feeds" and folder in existing_folders:
            rejects.append(
                build_quarantine_rows(
                    df.filter("feed_year IS NULL"),
                    folder,
                    lit(NO_YEAR_REASON),
                    col("body"),
                )
            )
            df = df.dropna(subset="feed_year")
        write_table(name, df)

    trip_lines, signup_lines = (
        read_table(spark, data_dir, name)
        for name in ("trip_csv_lines", "signup_csv_lines")
    )
    trips = read_by_position(trip_lines, RAW_TRIP_SCHEMA, REQUIRED_COLUMNS)
    signups = read_signups(signup_lines, signup_headers)
    reject_reason = when(col("file_year").isNull(), NO_YEAR_REASON).when(
        col("user_id").isNull(), "no rider id"
    )
    write_table("trips", _with_row_id(trips.accepted, "trip_id", trip_lines))
    write_table(
        "registrations",
        _with_row_id(
            signups.accepted.filter(reject_reason.isNull()), "reg_id", signup_lines
        ),
    )
    invalid_signups = signups.accepted.filter(reject_reason.isNotNull()).join(
        signup_lines, list(LINE_KEY)
    )
    rejects[:0] = [
        build_quarantine_rows(
            trips.broken, "trips", lit("broken line"), col("line_text")
        ),
        build_quarantine_rows(
            signups.broken, "signups", lit("broken line"), col("line_text")
        ),
        build_quarantine_rows(
            invalid_signups, "signups", reject_reason, col("line_text")
        ),
    ]
    quarantine = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), rejects
    )
    quarantine.write.parquet(table_path(data_dir, "quarantine"))

    counts = (
        read_table(spark, data_dir, name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in SCHEMAS
    )
    return reduce(DataFrame.unionByName, counts)


def _with_row_id(df: DataFrame, id_col: str, lines: DataFrame) -> DataFrame:
    """Add a surrogate key ordered by file name, then line number."""
    file_numbers = with_row_number(
        lines.filter(col("line_no") == 1).select("file_name"),
        [],
        ["file_name"],
        "file_no",
    )
    joined = join_lookup(
        df, file_numbers, ["file_name"], "inner", spread_by=["line_no"]
    )
    return joined.withColumn(id_col, col("file_no") * IDS_PER_FILE + col("line_no"))
