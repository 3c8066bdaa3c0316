"""Readers for folders of CSV and JSON files. Files are identified by their path relative to the folder."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType

from tripstats.functions.text import normalize_field, strict_cast, extract_file_year
from tripstats.operators.joins import join_lookup
from tripstats.sources.csv_records import (
    merge_multiline_records,
    merge_records_within_splits,
)
from tripstats.sources.inferred_types import (
    cast_to_inferred_type,
    choose_type,
    count_type_matches,
)
from tripstats.storage.files import qualified_uri
from tripstats.storage.workspace import materialize

# Raw lines don't benefit from Parquet's column encodings, so they are materialized with a stronger codec.
TEXT_CODEC = "zstd"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    by_position: bool = False,
) -> DataFrame:
    """Read UTF-8 CSV files with a header row and a common layout into typed columns, without a shuffle.

    Schema columns are matched by header name, or by field order if ``by_position`` is set.
    Without a schema, an initial scan infers the narrowest type that matches all values of each column.

    Values are trimmed; empty, ``NA`` and unparseable values become null. Use this only for well-formed files:
    a missing column, a mismatched header, or a line with the wrong number of fields fails the job. Use
    ``read_lines`` for files that may be malformed or differ in layout.
    """
    options = {
        "header": True,
        "escape": '"',
        "mode": "FAILFAST",
        "enforceSchema": by_position,
    }
    raw_schema = (
        StructType([StructField(name, StringType()) for name in schema.names])
        if by_position
        else None
    )
    raw_df = spark.read.csv(path, raw_schema, **options)
    cols = {
        name.strip(" "): normalize_field(f"_{index}")
        for index, name in enumerate(raw_df.columns)
    }
    raw_df = raw_df.toDF(*(f"_{index}" for index in range(len(raw_df.columns))))
    if schema is None:
        types = raw_df.agg(
            *(choose_type(count_type_matches(col)) for col in cols.values())
        ).first()
        return raw_df.select(
            *(
                cast_to_inferred_type(cols[name], dtype).alias(name)
                for name, dtype in zip(cols, types)
            )
        )
    if missing := [name for name in schema.names if name not in cols]:
        raise ValueError(f"the header in {path} lacks {', '.join(missing)}")
    return raw_df.select(
        *(
            strict_cast(cols[field.name], field.dataType, exponents=True).alias(
                field.name
            )
            for field in schema
        )
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's text files as ``file_name``, 1-based ``line_no`` and ``line_text``.

    Large files are read in parallel splits. Lines are numbered within each split, so the cumulative sum for a file
    only runs over the line counts of its splits.
    """
    return _with_line_no(
        materialize(_scan_lines(spark, folder), compression=TEXT_CODEC), lit(1)
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_lines``, but return one row per CSV record, even if its quoted values contain line breaks.

    Equivalent to applying ``merge_multiline_records`` to all lines, but records are merged in the task that reads
    them, so only lines near split and batch boundaries are shuffled.
    """
    staged_df = materialize(
        merge_records_within_splits(_scan_lines(spark, folder)), compression=TEXT_CODEC
    )
    numbered_df = _with_line_no(staged_df, F.col("lines"))
    boundary_records = merge_multiline_records(
        materialize(numbered_df.filter("pending"), compression=TEXT_CODEC)
    )
    return (
        numbered_df.filter("NOT pending")
        .select(*boundary_records.columns)
        .union(boundary_records)
    )


def read_yearly_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read one row per file: ``file_name``, ``feed_year`` (from the name, or null) and ``body``."""
    documents = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    file_name = _file_name(spark, folder)
    return documents.select(
        file_name,
        extract_file_year(file_name).alias("feed_year"),
        F.col("value").alias("body"),
    )


def _scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw lines, with a ``serial`` that is consecutive within each file ``split``."""
    return spark.read.text(folder, recursiveFileLookup=True).select(
        _file_name(spark, folder),
        F.col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )


def _with_line_no(staged_df: DataFrame, line_count: Column) -> DataFrame:
    """Replace ``split`` and ``serial`` with ``line_no``, given that each row spans ``line_count`` lines."""
    splits = staged_df.groupBy("file_name", "split").agg(
        F.sum(line_count).alias("lines"), F.min("serial").alias("first_serial")
    )
    first_line = (
        F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
        - F.col("lines")
        + 1
    )
    offsets = splits.select(
        "file_name", "split", (first_line - F.col("first_serial")).alias("shift")
    )
    df = join_lookup(
        staged_df, offsets, ["file_name", "split"], "inner", spread_by=["serial"]
    )
    df = df.withColumn("serial", F.col("serial") + F.col("shift"))
    return df.withColumnRenamed("serial", "line_no").drop("split", "shift")


def _file_name(spark: SparkSession, folder: str) -> Column:
    # Paths are percent-encoded but plus signs are literal, so escape them before decoding.
    relative_path = substr(
        "_metadata.file_path", lit(len(qualified_uri(spark, folder)) + 2)
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name")
