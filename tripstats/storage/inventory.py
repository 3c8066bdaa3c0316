"""Column statistics for many stored tables with different schemas, computed in a single query plan."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    expr,
    inline,
    input_file_name,
    lit,
    regexp_extract,
    struct,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripstats.storage.table import StoredTable, empty_table

_COLUMN_STATS_SCHEMA = (
    "table_name string, row_count bigint, stored_name string, filled bigint, "
    "min_number double, max_number double, min_ts timestamp_ntz, max_ts timestamp_ntz"
)
# Limit the total number of columns in a shared scan, since every row is aggregated across all of them.
_COLUMNS_PER_SCAN = 128


class _ScanGroup(NamedTuple):
    """Folders readable with one schema. Fields are keyed by lowercase name, as Spark matches case-insensitively."""

    fields: dict[str, StructField]
    folders: list[str]


def compute_column_stats(
    spark: SparkSession, tables: Iterable[StoredTable]
) -> DataFrame:
    """Compute ``row_count``, the non-null count (``filled``) and numeric or timestamp min/max per table and column.

    Tables must be unpartitioned and have a known schema. They are named after their folders, and empty tables are
    omitted. Tables with compatible schemas share a scan, in which columns missing from a file are null. A table may
    therefore also be listed with other tables' columns, for which ``filled`` is 0.
    """
    scans: list[_ScanGroup] = []
    for table in tables:
        fields = {field.name.lower(): field for field in table.schema.toNullable()}
        scan = next((scan for scan in scans if _can_share_scan(fields, scan)), None)
        if scan is None:
            scans.append(scan := _ScanGroup({}, []))
        scan.fields.update(fields)
        scan.folders.extend(table.folders())
    empty_df = empty_table(spark, StructType.fromDDL(_COLUMN_STATS_SCHEMA))
    return reduce(
        DataFrame.union, (_compute_scan_stats(spark, scan) for scan in scans), empty_df
    )


def _can_share_scan(fields: dict[str, StructField], scan: _ScanGroup) -> bool:
    is_compatible = all(
        scan.fields.get(key, field) == field for key, field in fields.items()
    )
    return is_compatible and len(scan.fields | fields) <= _COLUMNS_PER_SCAN


def _compute_scan_stats(spark: SparkSession, scan: _ScanGroup) -> DataFrame:
    schema = StructType(list(scan.fields.values()))
    table_name = regexp_extract(input_file_name(), "([^/]+)/[^/]+/[^/]+$", 1)
    value_cols = [f"value_{index}" for index in range(len(schema))]
    df = (
        spark.read.schema(schema)
        .parquet(*scan.folders)
        .select(table_name, "*")
        .toDF("table_name", *value_cols)
    )
    column_stats = []
    for value_col, field in zip(value_cols, schema):
        numeric_expr = value_col if isinstance(field.dataType, NumericType) else "NULL"
        timestamp_expr = (
            value_col
            if isinstance(field.dataType, (DateType, TimestampNTZType))
            else "NULL"
        )
        min_max_exprs = (
            expr(f"CAST({agg_func}({source}) AS {sql_type})")
            for source, sql_type in (
                (numeric_expr, "double"),
                (timestamp_expr, "timestamp_ntz"),
            )
            for agg_func in ("min", "max")
        )
        column_stats.append(struct(lit(field.name), count(value_col), *min_max_exprs))
    stats_df = df.groupBy("table_name").agg(
        count("*").alias("row_count"), array(*column_stats).alias("entries")
    )
    return stats_df.select("table_name", "row_count", inline("entries"))
