"""Call an expensive function, such as a rate-limited service, once per distinct key and cache the results."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from tripstats.operators.merge import filter_new_rows
from tripstats.storage.table import StoredTable, conform_to_schema
from tripstats.storage.workspace import Scratch, materialize

Resolver = Callable[[pd.DataFrame], Sequence[float]]
KEYS_PER_WRITE = 100_000


def resolve_once(
    keys_df: DataFrame,
    resolver: Resolver,
    result_col: str,
    cache_dir: str,
    keys_per_write: int = KEYS_PER_WRITE,
) -> DataFrame:
    """Call ``resolver`` on the distinct uncached keys in ``keys_df``, and return all cached results.

    The resolver runs on the executors. It takes a pandas DataFrame of keys and returns one number per row; NaN marks
    an unresolved key, which is retried on the next run. Task retries repeat calls, so the resolver must be idempotent.
    Results are written in batches of about ``keys_per_write``, so an interrupted run keeps its completed batches.
    Keys containing a null or NaN are skipped.
    """
    table = StoredTable(
        keys_df.sparkSession,
        cache_dir,
        _build_result_schema(keys_df.schema, result_col),
    )
    resolve_into(table, keys_df, resolver, result_col, keys_per_write)
    return table.read()


def resolve_into(
    table: StoredTable,
    keys_df: DataFrame,
    resolver: Resolver,
    result_col: str,
    keys_per_write: int = KEYS_PER_WRITE,
    extra_cols: Mapping[str, Column] | None = None,
) -> None:
    """Like ``resolve_once``, for a table with multiple sources. Other columns come from ``extra_cols`` or are null."""
    key_cols = keys_df.columns
    result_schema = _build_result_schema(keys_df.schema, result_col)

    def resolve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                **{result_col: np.asarray(resolver(batch), dtype=float)}
            ).dropna(subset=[result_col])

    num_partitions = keys_df.sparkSession.sparkContext.defaultParallelism
    with Scratch():
        pending_df = materialize(
            filter_new_rows(table, keys_df.dropna().distinct(), key_cols)
        )
        num_batches = math.ceil(pending_df.count() / keys_per_write)
        pending_df = pending_df.withColumn(
            "instalment_no", pmod(xxhash64(*key_cols), lit(num_batches))
        )
        if num_batches > 1:
            pending_df = materialize(
                pending_df.repartition("instalment_no"), partition_by="instalment_no"
            )
        for batch_id in range(num_batches):
            batch_df = pending_df.filter(col("instalment_no") == batch_id).select(
                *key_cols
            )
            results_df = batch_df.repartition(num_partitions, *key_cols).mapInPandas(
                resolve_partition, result_schema
            )
            table.append(
                conform_to_schema(
                    results_df.withColumns(dict(extra_cols or {})), table.schema
                )
            )
    table.compact()


def _build_result_schema(key_schema: StructType, result_col: str) -> StructType:
    return StructType([*key_schema, StructField(result_col, DoubleType())])
