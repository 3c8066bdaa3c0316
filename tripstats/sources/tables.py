"""Input table schemas and readers. Each table is a file or folder named ``<name>.parquet`` in the input folder."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripstats.storage.files import list_names

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Trip fields recorded by the docks, in the column order of the source files.
RAW_TRIP_SCHEMA = _build_schema(
    user_id=_LONG,
    gender=_TEXT,
    start_ts=_TIME,
    origin_id=_LONG,
    origin_name=_TEXT,
    origin_lon=_DOUBLE,
    origin_lat=_DOUBLE,
    origin_address=_TEXT,
    duration_text=_TEXT,
    end_ts=_TIME,
    dest_id=_LONG,
    dest_name=_TEXT,
    dest_lon=_DOUBLE,
    dest_lat=_DOUBLE,
    dest_address=_TEXT,
)
RAW_TRIP_COLUMNS = tuple(RAW_TRIP_SCHEMA.names)

_FILE_LINES_SCHEMA = _build_schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT)

SCHEMAS = {
    "trips": StructType([StructField("trip_id", _LONG), *RAW_TRIP_SCHEMA]),
    "registrations": _build_schema(
        reg_id=_LONG,
        file_year=_INT,
        user_id=_LONG,
        sex=_TEXT,
        age=_INT,
        signup_text=_TEXT,
    ),
    "route_responses": _build_schema(
        response_id=_LONG,
        fetched_at=_TIME,
        origin_lat=_DOUBLE,
        origin_lon=_DOUBLE,
        dest_lat=_DOUBLE,
        dest_lon=_DOUBLE,
        body=_TEXT,
    ),
    "station_fixes": _build_schema(
        station_name=_TEXT, station_id=_LONG, lat=_DOUBLE, lon=_DOUBLE, address=_TEXT
    ),
    "holiday_feeds": _build_schema(feed_year=_INT, body=_TEXT),
    "trip_csv_lines": _FILE_LINES_SCHEMA,
    "signup_csv_lines": _FILE_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in an input folder."""
    return f"{data_dir}/{name}.parquet"


def list_input_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the input tables present in a folder."""
    entries = list_names(spark, data_dir)
    return [name for name in SCHEMAS if f"{name}.parquet" in entries]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, so no file is opened until a job runs.

    Columns missing from the files are read as null. Use ``validate_tables`` to detect them.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream an input table's existing and new files, using its declared schema."""
    if name not in list_input_tables(spark, data_dir):
        raise FileNotFoundError(f"no table at {table_path(data_dir, name)}")
    # A streaming source rejects a single file path, but accepts a glob that matches either a file or a folder.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def validate_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any missing tables, missing columns and column type mismatches."""
    errors = []
    for name in names:
        try:
            actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        except AnalysisException:
            errors.append(f"table {name} is missing")
            continue
        for field in SCHEMAS[name]:
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                errors.append(f"{name}.{field.name} is missing")
            elif actual_types[field.name] != expected_type:
                errors.append(
                    f"{name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
                )
    if errors:
        raise ValueError(f"unusable input in {data_dir}: {'; '.join(errors)}")
