"""Profile a table with an arbitrary schema, such as a newly loaded one, using statistics suited to each column type."""

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, lit, min_by, struct
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripstats.operators.profile import (
    missing_profile,
    summarise_levels,
    summarise_numbers,
    summarise_texts,
    summarise_times,
)
from tripstats.storage.table import conform_to_schema

_SUMMARY_SCHEMA = (
    "column_name string, missing bigint, "
    "min_value double, q1 double, median double, mean double, q3 double, max_value double, "
    "min_ts timestamp_ntz, q1_ts timestamp_ntz, median_ts timestamp_ntz, "
    "mean_ts timestamp_ntz, q3_ts timestamp_ntz, max_ts timestamp_ntz, "
    "empty bigint, padded bigint, min_length int, max_length int, levels bigint, top_level string, top_count bigint"
)


class TableSummary(NamedTuple):
    """Results of ``operators.profile``, keyed by ``column_name``. A field is None if no column has that type."""

    missing: DataFrame | None
    numbers: DataFrame | None
    times: DataFrame | None
    texts: DataFrame | None
    levels: DataFrame | None


def summarise_table(df: DataFrame, categories: Collection[str] = ()) -> TableSummary:
    """Compute exact numeric and temporal ranges, quartiles and means, plus string lengths and category counts.

    Boolean columns and those in ``categories`` are treated as categorical. Unsupported types, such as arrays, appear
    only in ``missing``, which covers every column. Column names may be duplicated or contain any character. Zoned
    timestamps are reported in the session time zone. Each summary scans only its own columns, in a single pass.
    """
    _check_categories(df, categories)
    fields = list(enumerate(df.schema.fields))
    categorical_indices = [
        i
        for i, field in fields
        if field.name in categories or field.dataType == BooleanType()
    ]

    def find_indices(*types: type) -> list[int]:
        return [
            i
            for i, field in fields
            if isinstance(field.dataType, types) and i not in categorical_indices
        ]

    return TableSummary(
        missing=_summarise_by_position(
            df, range(len(fields)), lambda subset_df, _: missing_profile(subset_df)
        ),
        numbers=_summarise_by_position(
            df, find_indices(NumericType), summarise_numbers
        ),
        times=_summarise_by_position(
            df, find_indices(DateType, TimestampType, TimestampNTZType), summarise_times
        ),
        texts=_summarise_by_position(df, find_indices(StringType), summarise_texts),
        levels=_summarise_by_position(df, categorical_indices, summarise_levels),
    )


def describe_columns(df: DataFrame, categories: Collection[str] = ()) -> DataFrame:
    """Flatten ``summarise_table`` into a fixed schema with one row per 1-based ``column_no``.

    Statistics that don't apply to a column's type are null. Non-null categorical levels, if any, are reduced to their
    distinct count and the most frequent ``top_level`` with its ``top_count``. Ties go to the first in code point order.
    """
    _check_categories(df, categories)
    ordinals = [str(i) for i in range(1, len(df.columns) + 1)]
    summary = summarise_table(
        df.toDF(*ordinals),
        [i for i, name in zip(ordinals, df.columns) if name in categories],
    )
    profiles = [summary.missing, summary.numbers, summary.times, summary.texts]
    if summary.levels is not None:
        profiles.append(_top_levels(summary.levels))
    schema = StructType.fromDDL(_SUMMARY_SCHEMA)
    dfs = (
        conform_to_schema(profile, schema).select(*schema.names)
        for profile in profiles
        if profile is not None
    )
    column_no = col("column_name").cast("int").alias("column_no")
    merged = (
        reduce(DataFrame.union, dfs)
        .groupBy(column_no)
        .agg(*(F.max(name).alias(name) for name in schema.names[1:]))
    )
    return merged.select(
        "column_no",
        element_at(lit(df.columns), col("column_no")).alias("column_name"),
        element_at(lit([dtype for _, dtype in df.dtypes]), col("column_no")).alias(
            "data_type"
        ),
        *schema.names[1:],
    )


def _check_categories(df: DataFrame, categories: Collection[str]) -> None:
    if unknown_columns := sorted(set(categories) - set(df.columns)):
        raise ValueError(f"the table has no column {', '.join(unknown_columns)}")


def _top_levels(level_counts: DataFrame) -> DataFrame:
    return (
        level_counts.dropna(subset="level_name")
        .groupBy("column_name")
        .agg(
            count("*").alias("levels"),
            min_by("level_name", struct(-col("count"), "level_no")).alias("top_level"),
            F.max("count").alias("top_count"),
        )
    )


def _summarise_by_position(
    df: DataFrame,
    indices: Sequence[int],
    summarise: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame | None:
    """Summarise the columns at ``indices``, aliased so Spark can't treat their names as nested paths or ambiguous."""
    if not indices:
        return None
    aliases = [f"_{i}" for i in range(len(df.columns))]
    selected_aliases = [aliases[i] for i in indices]
    summary = summarise(df.toDF(*aliases).select(*selected_aliases), selected_aliases)
    return summary.replace(dict(zip(aliases, df.columns)), subset="column_name")
