"""CSV ingestion with schema inference.

Inferred types, type mismatches and column statistics are each computed in one plan across all layouts. Only the typed
tables need separate jobs, since a write has a single schema. These run concurrently, each reading only its own layout.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from tripstats.operators.joins import join_lookup
from tripstats.sources.csv_lines import LINE_KEY, read_by_layout
from tripstats.sources.csv_records import merge_multiline_records
from tripstats.sources.inferred_types import (
    cast_to_inferred_type,
    choose_type,
    count_type_matches,
    is_type_mismatch,
)
from tripstats.sources.raw_files import read_lines, read_records
from tripstats.sources.tables import read_table
from tripstats.storage.inventory import compute_column_stats
from tripstats.storage.table import StoredTable, rebuild_table
from tripstats.storage.workspace import Scratch, materialize, new_folder_path

LINE_TABLES = ("trip_csv_lines", "signup_csv_lines")
_COLUMN_KEY = ["table_name", "index"]
_STORED_NAMES_SCHEMA = pa.schema(
    [("table_name", pa.string()), ("index", pa.int32()), ("stored_name", pa.string())]
)
_PROFILE_COLUMNS = (
    "layout",
    "column_name",
    "inferred_type",
    "row_count",
    "filled",
    "misfits",
    "min_number",
    "max_number",
    "min_ts",
    "max_ts",
)


def csv_inferred_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    csv_dir: str | None = None,
    required_share: float = 0.99,
    writes_at_once: int = 8,
    multiline: bool = False,
) -> DataFrame:
    """Rebuild one typed table per layout (set of column names) in the input files and profile its columns.

    Each column gets the narrowest type matching at least ``required_share`` of its values. Mismatches are stored as
    null and listed in ``csv_misfits``. Malformed lines and files without a valid header go to ``csv_quarantine``.
    ``csv_layouts`` maps each layout to its table. Input is read from ``csv_dir`` if given, otherwise from both line
    tables, with files named ``<table>/<file>``. With ``multiline``, quoted values may contain line breaks.

    Returns one row per ``layout`` and ``column_name``, read back from storage: the type, counts, and numeric or
    timestamp range.
    """
    store_dir = store_dir or new_folder_path(spark, "store")
    inferred_type = choose_type(col("fits"), required_share)
    table_name = concat(lit("csv_"), "layout_id").alias("table_name")
    with Scratch():
        layouts, lines = read_by_layout(
            _load_csv_input(spark, data_dir, csv_dir, multiline)
        )
        rebuild_table(f"{store_dir}/csv_quarantine", lines.broken)
        rows = materialize(
            lines.accepted.select(*LINE_KEY, "values", table_name),
            partition_by="table_name",
        )
        cells = rows.select(
            "table_name", *LINE_KEY, posexplode("values").alias("index", "raw_value")
        )

        match_counts = cells.groupBy(*_COLUMN_KEY).agg(
            count_type_matches(col("raw_value")).alias("fits")
        )
        header_cols = array_join("names", ",").alias("layout"), posexplode(
            "names"
        ).alias("index", "column_name")
        column_info = layouts.select(table_name, *header_cols).join(
            match_counts, _COLUMN_KEY, "left"
        )
        column_info = column_info.withColumn("inferred_type", inferred_type)
        mismatch_count = zeroifnull(expr("fits['string'] - fits[inferred_type]"))
        column_info = materialize(
            column_info.withColumn("misfits", mismatch_count).drop("fits")
        )

        rebuild_table(
            f"{store_dir}/csv_misfits", _find_type_mismatches(cells, column_info)
        )
        tables = _write_typed_tables(rows, column_info, store_dir, writes_at_once)
        return rebuild_table(
            f"{store_dir}/csv_layouts", _build_column_profile(column_info, tables)
        ).select(*_PROFILE_COLUMNS)


def _load_csv_input(
    spark: SparkSession, data_dir: str, csv_dir: str | None, multiline: bool
) -> DataFrame:
    if csv_dir:
        return read_records(spark, csv_dir) if multiline else read_lines(spark, csv_dir)
    lines = _union_line_tables(spark, data_dir)
    return merge_multiline_records(lines) if multiline else lines


def _union_line_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            read_table(spark, data_dir, name).withColumn(
                "file_name", concat(lit(f"{name}/"), "file_name")
            )
            for name in LINE_TABLES
        ),
    )


def _find_type_mismatches(cells: DataFrame, column_info: DataFrame) -> DataFrame:
    """Return values that don't match their column's inferred type, re-parsing only columns with known mismatches."""
    mismatched_columns = column_info.filter("misfits > 0").select(
        *_COLUMN_KEY, "column_name", "inferred_type"
    )
    candidates = join_lookup(
        cells.dropna(subset="raw_value"),
        mismatched_columns,
        _COLUMN_KEY,
        "inner",
        spread_by=LINE_KEY,
    )
    mismatches = candidates.filter(
        is_type_mismatch(col("raw_value"), col("inferred_type"))
    )
    return mismatches.select("table_name", *LINE_KEY, "column_name", "raw_value")


def _write_typed_tables(
    rows: DataFrame, column_info: DataFrame, store_dir: str, writes_at_once: int
) -> dict[str, StoredTable]:
    """Write each layout's rows with its inferred schema. Only the schemas are collected to the driver."""
    spark = rows.sparkSession

    @inheritable_thread_target(spark)
    def write_table(layout: Row) -> tuple[str, StoredTable]:
        typed_cols = [
            cast_to_inferred_type(col("values")[index], type_name)
            for index, _, type_name in layout.columns
        ]
        names = _disambiguate_names([column.column_name for column in layout.columns])
        table = StoredTable(spark, f"{store_dir}/{layout.table_name}")
        table.replace(
            rows.filter(col("table_name") == layout.table_name)
            .select(*typed_cols)
            .toDF(*names)
        )
        return layout.table_name, table

    sorted_columns = sort_array(
        collect_list(struct("index", "column_name", "inferred_type"))
    ).alias("columns")
    with ThreadPoolExecutor(writes_at_once) as pool:
        return dict(
            pool.map(
                write_table,
                column_info.groupBy("table_name").agg(sorted_columns).collect(),
            )
        )


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    """Append underscores to duplicate column names, comparing case-insensitively as Spark does."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def _build_column_profile(
    column_info: DataFrame, tables: dict[str, StoredTable]
) -> DataFrame:
    spark = column_info.sparkSession
    stored_names = [
        dict(zip(_STORED_NAMES_SCHEMA.names, (table_name, *column)))
        for table_name, table in tables.items()
        for column in enumerate(table.schema.names)
    ]
    stored_columns = column_info.join(
        spark.createDataFrame(pa.Table.from_pylist(stored_names, _STORED_NAMES_SCHEMA)),
        _COLUMN_KEY,
    )
    profile = stored_columns.join(
        compute_column_stats(spark, tables.values()),
        ["table_name", "stored_name"],
        "left",
    )
    return profile.fillna(0, ["row_count", "filled"]).select(
        "table_name", "stored_name", *_PROFILE_COLUMNS
    )
