"""Column profiling: missing value counts, missingness patterns and summary statistics by column type."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    asc_nulls_last,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    nanvl,
    nvl2,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tripstats.functions.dates import to_epoch_seconds, from_epoch_seconds
from tripstats.operators.columns import is_missing
from tripstats.operators.quantiles import approximate_quantiles, exact_quantiles
from tripstats.session import get_target_parallelism
from tripstats.operators.ranking import with_row_number
from tripstats.storage.workspace import materialize

_MICROS_PER_SECOND = 1_000_000


def completeness(missing_count: Column, row_count: Column) -> Column:
    """Return ``1 - missing / present``: 1 if no values are missing, 0 if half are, negative if more, null if all."""
    return 1 - try_divide(missing_count, row_count - missing_count)


def missing_profile(df: DataFrame) -> DataFrame:
    """Compute each column's ``missing`` count, ``completeness`` and ``present_fraction`` in one scan.

    ``sort_position`` ranks the least complete column first; ties keep the table's column order.
    """
    entries = [
        struct(
            count_if(~is_missing(df, name)).alias("present"),
            lit(index),
            lit(name).alias("column_name"),
        )
        for index, name in enumerate(df.columns)
    ]
    counts_df = df.agg(
        count("*").alias("rows"), sort_array(array(*entries)).alias("entries")
    )
    row_count = col("rows")
    present_count = col("entry.present")
    return counts_df.select(
        row_count, posexplode("entries").alias("index", "entry")
    ).select(
        "entry.column_name",
        (row_count - present_count).alias("missing"),
        completeness(row_count - present_count, row_count).alias("completeness"),
        try_divide(present_count, row_count).alias("present_fraction"),
        (col("index") + 1).alias("sort_position"),
    )


def missing_pattern(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of a row's missing columns, or an empty string for a complete row."""
    return concat_ws(",", *(when(is_missing(df, name), name) for name in columns))


def count_patterns(
    patterns_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's incomplete rows by ``pattern``, the output of ``missing_pattern`` for ``columns``.

    Returns each pattern's ``count`` and ``columns_with_missing``, the number of columns that appear in any of the
    group's patterns.
    """
    counts_df = patterns_df.filter(col("pattern") != "").groupBy(*by, "pattern").count()
    missing_cols = split("pattern", ",")
    window = Window.partitionBy(*by)
    missing_col_count = sum(
        F.max(array_contains(missing_cols, name).cast("int")).over(window)
        for name in columns
    )
    return counts_df.withColumn("columns_with_missing", missing_col_count)


def summarise_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each numeric column's ``n``, ``missing`` and exact min, max, quartiles and mean in one scan."""
    mean = try_divide(F.sum(col("value") * col("weight")), F.sum("present"))
    summary_df = _summarise(
        _column_frequencies(_as_doubles(df, columns)), columns, mean
    )
    return summary_df.withColumnsRenamed({"min": "min_value", "max": "max_value"})


def summarise_times(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise date and timestamp columns like ``summarise_numbers``, flooring the exact results to the second."""
    freq_df = _column_frequencies(
        df.select(*(col(name).cast("timestamp_ntz") for name in columns))
    )
    micros_df = freq_df.withColumn(
        "value", (to_epoch_seconds("value") * _MICROS_PER_SECOND).cast("long")
    )
    mean = _floor_divide(
        F.sum(col("value").cast("decimal(18,0)") * col("weight")), F.sum("present")
    )
    timestamp_cols = [
        from_epoch_seconds(_floor_divide(floor(name), lit(_MICROS_PER_SECOND))).alias(
            f"{name}_ts"
        )
        for name in ("min", "q1", "median", "mean", "q3", "max")
    ]
    return _summarise(micros_df, columns, mean).select(
        "column_name", "n", "missing", *timestamp_cols
    )


def sketch_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute the exact ``n`` and an ``estimate`` of each ``quartile`` (1 to 3) per numeric column in one scan."""
    # A single task merges all partial sketches, so coalesce to get one sketch per core rather than per input split.
    sketches_df = _aggregate_per_column(
        _as_doubles(df, columns).coalesce(get_target_parallelism(df.sparkSession)),
        lambda name: [
            count(name).alias("n"),
            approximate_quantiles(name, rank_error).alias("quantiles"),
        ],
    )
    return sketches_df.withColumn("quartile", explode(lit([1, 2, 3]))).select(
        "column_name",
        "quartile",
        "n",
        get("quantiles", col("quartile") - 1).alias("estimate"),
    )


def summarise_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each string column's ``n``, ``missing``, ``empty`` and space-``padded`` counts, and min/max length."""

    def build_aggregates(name: str) -> list[Column]:
        value = col(name)
        return [
            count(value).alias("n"),
            count_if(value.isNull()).alias("missing"),
            count_if(value == "").alias("empty"),
            count_if(value.startswith(" ") | value.endswith(" ")).alias("padded"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
        ]

    return _aggregate_per_column(df.select(*columns), build_aggregates)


def summarise_levels(
    df: DataFrame,
    columns: Sequence[str],
    orders: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return ``level_no``, ``level_name`` and ``count`` for each observed level of each categorical column.

    Levels are numbered from 1 in code point order, or by position in the column's list in ``orders``. Null gets 0.
    """
    levels = df.select(*(col(name).cast("string") for name in columns))
    counts = (
        levels.unpivot([], list(columns), "column_name", "level_name")
        .groupBy("column_name", "level_name")
        .count()
    )
    counts = with_row_number(
        materialize(counts), ["column_name"], [asc_nulls_last("level_name")], "rank"
    )
    level_no = nvl2("level_name", col("rank") + 1, lit(0))
    for name, order in (orders or {}).items():
        position = zeroifnull(array_position(lit(list(order)), col("level_name")))
        level_no = when(col("column_name") == name, position).otherwise(level_no)
    return counts.select(
        "column_name", level_no.cast("int").alias("level_no"), "level_name", "count"
    )


def _aggregate_per_column(
    df: DataFrame, build_aggregates: Callable[[str], Sequence[Column]]
) -> DataFrame:
    """Return one row of aggregates per column, keyed by ``column_name``, even if the table is empty."""
    entries = [
        struct(lit(name).alias("column_name"), *build_aggregates(name))
        for name in df.columns
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def _as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        *(nanvl(col(name).cast("double"), lit(None)).alias(name) for name in columns)
    )


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    dividend = dividend.cast("decimal(31,0)")
    return ((dividend - pmod(dividend, divisor)) / divisor).cast("long")


def _column_frequencies(df: DataFrame) -> DataFrame:
    """Count rows as ``weight`` by column index (``place``) and ``value``, including nulls."""
    values_df = df.select(posexplode(array(*df.columns)).alias("place", "value"))
    return values_df.groupBy("place", "value").agg(count("*").alias("weight"))


def _summarise(freq_df: DataFrame, columns: Sequence[str], mean: Column) -> DataFrame:
    freq_df = materialize(freq_df)
    quartiles_df = exact_quantiles(freq_df.dropna(), "value", by=["place"])
    totals_df = (
        freq_df.withColumn("present", nvl2("value", "weight", lit(0)))
        .groupBy("place")
        .agg(
            F.sum("present").alias("n"),
            F.sum(col("weight") - col("present")).alias("missing"),
            F.min("value").alias("min"),
            mean.alias("mean"),
            F.max("value").alias("max"),
        )
    )
    names_df = freq_df.sparkSession.range(1).select(
        posexplode(lit(list(columns))).alias("place", "column_name")
    )
    summary_df = (
        names_df.join(totals_df, "place", "left")
        .join(quartiles_df, "place", "left")
        .fillna(0, ["n", "missing"])
    )
    q1, median, q3 = (
        col("quantiles")[index].alias(name)
        for index, name in enumerate(("q1", "median", "q3"))
    )
    return summary_df.select(
        "column_name", "n", "missing", "min", q1, median, "mean", q3, "max"
    )
