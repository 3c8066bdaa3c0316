"""Bootstrap operators that recompute a statistic on resamples of each group, drawn with replacement.

Every operator returns one row per group: the row count ``n``, the point ``estimate`` on the original data, and the
``replicates`` array, with null where the statistic is undefined. ``tripstats.operators.replicates`` converts this
output into intervals, histograms and curves.

Sampling depends only on the seed and a group's contents, not on partitioning, task sizes, other groups or task retries.
Each random stream is tied to a fixed block of a group's values or resamples, regardless of which task computes it.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tripstats.functions.numpy_calls import call_per_group
from tripstats.numerics.resampling import (
    correlations,
    draw_counts,
    count_distinct_pairs,
    random_stream,
    resampled_sums,
)
from tripstats.operators.columns import with_column_evaluated_once
from tripstats.operators.joins import join_lookup
from tripstats.session import get_target_parallelism
from tripstats.storage.workspace import materialize

RESAMPLES = 1000
# Block size per random stream: distinct pairs (approximate) for correlations, and resamples for NumPy statistics.
ENTRIES_PER_SHARD = 4096
RESAMPLES_PER_STREAM = 10

_DOUBLE_ARRAY_TYPE = "array<double>"


def bootstrap_correlation(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    resamples: int = RESAMPLES,
    seed: int = 0,
    varying_only: bool = False,
    rows_per_task: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Bootstrap Pearson's correlation for groups of any size, ignoring rows where ``x`` or ``y`` is missing.

    Duplicate rows are aggregated into weighted pairs before sampling, so cost scales with the number of distinct pairs.
    A group with at most ``min(rows_per_task, ENTRIES_PER_SHARD)`` rows is processed by a single task after one shuffle.
    Larger groups are split into shards that are resampled separately, and Spark aggregates the partial sums. Both paths
    produce the same draws. With ``varying_only``, groups with a constant variable are dropped instead of getting nulls.
    """
    rows = materialize(_select_complete_rows(df, {"x": x, "y": y}, by))
    large_groups = (
        rows.groupBy(*by)
        .count()
        .filter(col("count") > min(rows_per_task, ENTRIES_PER_SHARD))
    )
    if large_groups.isEmpty():
        results = _correlate_whole_groups(rows, by, seed, resamples, varying_only)
    elif not by:
        results = _correlate_large_groups(rows, by, seed, resamples, varying_only)
    else:
        keyed_rows = rows.withColumn("_group", _group(by, seed))
        large_groups = materialize(large_groups.select(_group(by, seed)).toDF("_group"))
        small_group_rows, large_group_rows = (
            join_lookup(keyed_rows, large_groups, ["_group"], how)
            for how in ("left_anti", "left_semi")
        )
        results = _correlate_whole_groups(
            small_group_rows, by, seed, resamples, varying_only
        )
        results = results.unionByName(
            _correlate_large_groups(large_group_rows, by, seed, resamples, varying_only)
        )
    return _format_results(results, by, resamples)


def _correlate_large_groups(
    rows: DataFrame, by: Sequence[str], seed: int, resamples: int, varying_only: bool
) -> DataFrame:
    entries = materialize(_count_distinct_rows(rows, ["x", "y"], by, seed))
    # Every shard receives the sizes of all shards, so cap the shard count at the number of entries per shard.
    num_shards = least(ceil(F.count("*") / ENTRIES_PER_SHARD), ceil(sqrt(F.count("*"))))
    group_stats = entries.groupBy("group").agg(
        num_shards.alias("shards"),
        *(
            greatest(F.min(name), least(F.max(name), lit(0.0))).alias(f"{name}0")
            for name in ("x", "y")
        ),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
    )
    selected_groups = materialize(
        group_stats.filter("varies") if varying_only else group_stats
    )
    return _correlate_in_shards(
        join_lookup(entries, selected_groups, ["group"], "inner"), resamples
    )


def _correlate_whole_groups(
    rows: DataFrame, by: Sequence[str], seed: int, resamples: int, varying_only: bool
) -> DataFrame:
    # As in the sharded path, shift values by the point in their group's range that is closest to zero, which
    # keeps the sums of squares well conditioned.
    def resample_group(key: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        x, y, weights = count_distinct_pairs(x, y)
        x, y = (values - np.clip(0, values.min(), values.max()) for values in (x, y))
        return correlations(resampled_sums(key, resamples, x, y, weights))

    groups = _repartition_fixed(
        rows.select(_group(by, seed), "_x", "_y"), ["group"]
    ).groupBy("group")
    groups = groups.agg(
        F.count("*").alias("n"), collect_list(struct("_x", "_y")).alias("rows")
    )
    if varying_only:
        for array_col in ("rows._x", "rows._y"):
            groups = groups.filter(array_min(array_col) < array_max(array_col))
    statistics = call_per_group(
        resample_group, _DOUBLE_ARRAY_TYPE, "group._key", "rows._x", "rows._y"
    )
    return groups.select("group", "n", statistics.alias("statistics"))


def _correlate_in_shards(entries: DataFrame, resamples: int) -> DataFrame:
    entries = entries.select(
        "group",
        pmod(xxhash64("x", "y"), col("shards")).alias("shard"),
        (col("x") - col("x0")).alias("x"),
        (col("y") - col("y0")).alias("y"),
        "weight",
    )
    shard_sizes = entries.groupBy("group", "shard").agg(F.sum("weight").alias("n"))
    layouts = shard_sizes.groupBy("group").agg(
        sort_array(collect_list(struct("shard", "n"))).alias("layout")
    )
    shards = join_lookup(
        _collect_entries(entries, ["group", "shard"]),
        layouts,
        ["group"],
        "inner",
        spread_by=["shard"],
    )
    shard_index = array_position("layout.shard", col("shard")) - 1
    shard_args = ("entries.x", "entries.y", "entries.weight", shard_index, "layout.n")
    partial_sums = call_per_group(
        resampled_sums, _DOUBLE_ARRAY_TYPE, "group._key", lit(resamples), *shard_args
    )
    statistics = call_per_group(correlations, _DOUBLE_ARRAY_TYPE, "sums")
    return (
        shards.select("group", posexplode(partial_sums).alias("index", "value"))
        .groupBy("group", "index")
        .agg(F.sum("value").alias("value"))
        .groupBy("group")
        .agg(_collect_ordered("index", "value").alias("sums"))
        .select(
            "group",
            col("sums")[0].cast("long").alias("n"),
            statistics.alias("statistics"),
        )
    )


def bootstrap_statistic(
    df: DataFrame,
    value: str,
    statistic: Callable[[np.ndarray, np.ndarray], np.ndarray],
    by: Sequence[str] = (),
    resamples: int = RESAMPLES,
    seed: int = 0,
    entries_per_task: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Bootstrap a NumPy statistic of a column with bounded cardinality, such as an age or a duration.

    ``statistic(values, counts)`` receives a group's distinct values in ascending order and a matrix with one row of
    counts per resample, and returns one number per row. A group may have any number of rows; if it has many distinct
    values, its resamples are split across tasks. Each task holds all those values in memory, so use
    ``bootstrap_aggregate`` for columns with unbounded cardinality.
    """
    entries = _count_distinct_rows(
        _select_complete_rows(df, {"value": value}, by), ["value"], by, seed
    )
    num_streams = math.ceil(resamples / RESAMPLES_PER_STREAM)

    def resample_split(
        key: int,
        values: np.ndarray,
        weights: np.ndarray,
        split_id: int,
        num_splits: int,
    ) -> np.ndarray:
        results = [statistic(values, weights[None, :])] if split_id == 0 else []
        for stream in range(
            split_id * num_streams // num_splits,
            (split_id + 1) * num_streams // num_splits,
        ):
            sizes = np.full(
                min(RESAMPLES_PER_STREAM, resamples - stream * RESAMPLES_PER_STREAM),
                weights.sum(),
            )
            results += [
                statistic(values, counts)
                for counts in draw_counts(random_stream(key, stream), weights, sizes)
            ]
        return np.concatenate(results, dtype=float)

    num_splits = least(ceil(size("entries") / entries_per_task), lit(num_streams))
    splits = _collect_entries(entries, ["group"]).withColumn("shares", num_splits)
    splits = _repartition_fixed(
        splits.withColumn("share", explode(sequence(lit(0), col("shares") - 1))),
        ["group", "share"],
    )
    split_args = ("group._key", "entries.value", "entries.weight", "share", "shares")
    partials = splits.withColumn(
        "part", call_per_group(resample_split, _DOUBLE_ARRAY_TYPE, *split_args)
    )
    results = partials.groupBy("group", "n").agg(
        flatten(_collect_ordered("share", "part")).alias("statistics")
    )
    return _format_results(results, by, resamples)


def bootstrap_aggregate(
    df: DataFrame,
    statistic: Callable[[Column], Column],
    key: Sequence[str],
    by: Sequence[str] = (),
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap any Spark aggregate entirely in the JVM, for groups of any size and columns of any type.

    ``statistic(weight)`` returns the aggregate expression using ``weight`` as each row's frequency weight, for example
    ``lambda weight: F.sum(weight * F.col("km")) / F.sum(weight)``. Weights are Poisson(1) draws from a hash of the
    row's unique ``key`` (Hanley and MacGibbon 2006), so the resample size matches the group size on average rather
    than exactly. This matters only for groups with very few rows.
    """
    resample_index = col("_index")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *key, resample_index), 11) / 2.0**53
    )
    poisson_cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(16)
    )
    poisson_weight = sum(
        (col("_uniform") >= threshold).cast("int") for threshold in poisson_cdf
    )
    statistics = (
        _repartition_fixed(df, key)
        .withColumn("_index", explode(sequence(lit(0), lit(resamples))))
        .withColumn("_uniform", uniform)
        .filter((resample_index == 0) | (col("_uniform") >= math.exp(-1)))
        .withColumn("_weight", when(resample_index == 0, 1).otherwise(poisson_weight))
        .groupBy(*by, "_index")
        .agg(
            F.count("*").alias("_rows"),
            statistic(col("_weight")).cast("double").alias("_value"),
        )
    )
    # A group's empty resamples produce no rows, so pad the end of its array with nulls.
    null_padding = array_repeat(
        lit(None).cast("double"), (resamples + 1 - F.count("*")).cast("int")
    )
    results = statistics.groupBy(_group(by, seed)).agg(
        F.max("_rows").alias("n"),
        concat(_collect_ordered("_index", "_value"), null_padding).alias("statistics"),
    )
    return _format_results(results, by, resamples)


def _group(by: Sequence[str], seed: int) -> Column:
    """Return a struct of the grouping columns and the ``_key`` that seeds the group's random stream."""
    return struct(*by, xxhash64(lit(seed), *by).alias("_key")).alias("group")


def _select_complete_rows(
    df: DataFrame, columns: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    value_cols = [
        col(source).cast("double").alias(f"_{name}") for name, source in columns.items()
    ]
    return df.select(*by, *value_cols).dropna(subset=[f"_{name}" for name in columns])


def _count_distinct_rows(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str], seed: int
) -> DataFrame:
    names = [f"_{name}" for name in columns]
    return (
        rows.groupBy(*by, *names)
        .count()
        .select(_group(by, seed), *names, "count")
        .toDF("group", *columns, "weight")
    )


def _repartition_fixed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to a fixed count so Spark does not coalesce these small but compute-heavy partitions."""
    return df.repartition(get_target_parallelism(df.sparkSession), *keys)


def _collect_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with its total weight ``n`` and its ``entries``, sorted for deterministic sampling."""
    entry = struct(*(name for name in entries.columns if name not in keys))
    sorted_entries = sort_array(collect_list(entry))
    return (
        _repartition_fixed(entries, keys)
        .groupBy(*keys)
        .agg(F.sum("weight").alias("n"), sorted_entries.alias("entries"))
    )


def _collect_ordered(order_by: str, value: str) -> Column:
    return sort_array(collect_list(struct(order_by, value)))[value]


def _format_results(results: DataFrame, by: Sequence[str], resamples: int) -> DataFrame:
    """Flatten the ``group`` struct and split ``statistics`` into the estimate (first element) and the replicates."""
    return with_column_evaluated_once(results, "statistics", col("statistics")).select(
        *(col("group")[name].alias(name) for name in by),
        "n",
        col("statistics")[0].alias("estimate"),
        F.slice("statistics", 2, resamples).alias("replicates"),
    )
