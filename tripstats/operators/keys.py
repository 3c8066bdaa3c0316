"""Key validation, deduplication and aggregation helpers for use before and after joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in ``order_by`` order, including nulls. The remaining columns break ties.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return _extreme_per_key(df, keys, order_by, F.max)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. See ``last_per_key`` for details."""
    return _extreme_per_key(df, keys, order_by, F.min)


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_chosen")
    )
    return deduplicated_df.select(*keys, "_chosen.*").select(*df.columns)


def find_conflicting_keys(
    df: DataFrame, keys: Sequence[str], attribute: str
) -> DataFrame:
    """Return keys with multiple distinct ``attribute`` values, including null, with their count as ``variants``."""
    distinct_counts = (
        df.select(*keys, attribute)
        .distinct()
        .groupBy(*keys)
        .agg(count("*").alias("variants"))
    )
    return distinct_counts.filter(col("variants") > 1)


def audit_unmatched_keys(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Report what an inner join would drop as one row: ``keys``, ``unmatched_keys``, ``rows`` and ``unmatched_rows``.

    Both sides are reduced to one row per key before the join, which is null-safe.
    """
    key_counts = facts.groupBy(key).agg(count("*").alias("_rows"))
    lookup_keys = (
        lookup.select(col(key).alias("_known_key"))
        .distinct()
        .withColumn("_known", lit(True))
    )
    is_unmatched = col("_known").isNull()
    return key_counts.join(
        lookup_keys, col(key).eqNullSafe(col("_known_key")), "left"
    ).agg(
        count("*").alias("keys"),
        count_if(is_unmatched).alias("unmatched_keys"),
        zeroifnull(F.sum("_rows")).alias("rows"),
        zeroifnull(F.sum(when(is_unmatched, col("_rows")))).alias("unmatched_rows"),
    )


def top_values(df: DataFrame, value: str, by: Sequence[str], top_n: int) -> DataFrame:
    """Return each group's ``top_n`` most frequent values with their ``rank``, ``count`` and ``share`` of the group.

    Ties go to the smaller value. The rank limit is also applied map-side, so no task holds all of a group's values.
    """
    counts = df.groupBy(*by, value).count()
    rank = row_number().over(Window.partitionBy(*by).orderBy(desc("count"), value))
    top_df = counts.withColumn("rank", rank).filter(col("rank") <= top_n)
    totals = counts.groupBy(struct(*by).alias("_group")).agg(
        F.sum("count").alias("_total")
    )
    return top_df.join(totals, struct(*by) == col("_group")).select(
        *by, "rank", value, "count", (col("count") / col("_total")).alias("share")
    )


def slice_rows(
    df: DataFrame, order_by: Sequence[Column], rows: int, skip: int = 0
) -> DataFrame:
    """Return a small page of rows in ascending ``order_by`` order, with each row's 1-based global ``position``."""
    keyed_df = df.select(struct(*order_by).alias("key"), struct("*").alias("row"))
    page = (
        keyed_df.orderBy("key")
        .offset(skip)
        .limit(rows)
        .agg(sort_array(collect_list(struct("*"))).alias("page"))
    )
    indexed_df = page.select(posexplode("page.row").alias("index", "row"))
    return indexed_df.select((col("index") + skip + 1).alias("position"), "row.*")
