"""Check that page skipping via predicate pushdown on a sorted table never drops rows for the requested keys."""

import pytest
from pyspark.sql.functions import expr

from tripstats.operators.joins import MAX_PUSHDOWN_KEYS, pushdown_filter_by_keys
from tripstats.storage.table import StoredTable

KEY_EXPRESSIONS = {
    "whole numbers": "nullif(id, 0) - 5000",
    "text": "concat('rider ', nullif(id, 0))",
    "broken text": "concat(string(X'FF'), nullif(id, 0))",
    "fractions": "nullif(id, 0) / 8",
}


@pytest.mark.parametrize("key", KEY_EXPRESSIONS.values(), ids=KEY_EXPRESSIONS)
def test_key_pushdown_returns_all_matching_rows_for_any_batch_size(
    spark, tmp_path, key
):
    table = StoredTable(
        spark, str(tmp_path), partition_by=expr("string(id % 2)"), sort_by="k"
    )
    df = spark.range(10_000).withColumn("k", expr(key))
    table.append(df.union(df))
    for batch_size in (0, 3, MAX_PUSHDOWN_KEYS, MAX_PUSHDOWN_KEYS + 1):
        batch_df = spark.range(0, 37 * batch_size, 37).select(expr(key).alias("k"))
        matched_df = pushdown_filter_by_keys(table.read(), batch_df, ["k"]).select("id")
        assert sorted(row.id for row in matched_df.collect()) == sorted(
            [*range(0, 37 * batch_size, 37)] * 2
        )
