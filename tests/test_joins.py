"""Check that broadcast and salted lookup joins return the same rows, and that salting distributes a hot key."""

import pytest
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from tests.support.compare import assert_same_rows, collect_as_dicts
from tripstats.operators.joins import (
    check_broadcast_size,
    join_lookup,
    bloom_filter_by_keys,
    anti_join_history,
)
from tripstats.operators.keys import (
    find_conflicting_keys,
    last_per_key,
    slice_rows,
    audit_unmatched_keys,
)
from tripstats.operators.patches import MAX_INLINE_PATCHES, Patches


@pytest.fixture
def never_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def make_skewed_tables(session):
    """Build a fact table with half its rows on one key and some null keys, and a lookup with a narrower key type."""
    fact_df = session.range(6000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 101 > 0 THEN id % 900 END AS k"
    )
    lookup_df = session.range(600).selectExpr(
        "CAST(nullif(id, 0) AS INT) AS key", "id * 10 AS attribute"
    )
    return fact_df, lookup_df


@pytest.mark.parametrize(
    ("how", "null_safe"), [("left", False), ("inner", True), ("left_anti", False)]
)
def test_salted_and_broadcast_joins_match_plain_join(
    spark, never_broadcasts, how, null_safe
):
    fact_df, lookup_df = make_skewed_tables(spark)
    expected = collect_as_dicts(
        fact_df.join(
            lookup_df, expr("k <=> key" if null_safe else "k = key"), how
        ).drop("key")
    )
    for session in (spark, never_broadcasts):
        assert_same_rows(
            collect_as_dicts(
                join_lookup(*make_skewed_tables(session), {"k": "key"}, how, null_safe)
            ),
            expected,
        )


def test_salting_distributes_hot_key_across_partitions(never_broadcasts):
    joined_df = join_lookup(
        *make_skewed_tables(never_broadcasts), {"k": "key"}, spread_by=["id"]
    )
    counts_df = (
        joined_df.select(spark_partition_id().alias("task"), "attribute")
        .groupBy("task")
        .agg(count("attribute"))
    )
    assert max(row[1] for row in counts_df.collect()) < 2000


def test_lookup_small_on_disk_but_large_in_memory_is_not_broadcast(spark):
    assert not check_broadcast_size(spark.range(2_000_000).select(lit(0)))[1]
    assert check_broadcast_size(spark.range(2_000_000).filter("id < 10"))[1]


def test_anti_join_prefilters_large_history_with_semi_join_for_small_batch(spark):
    history_df = spark.range(2_000_000).selectExpr("id % 1000000 AS id")
    new_rows_df = anti_join_history(spark.range(999_998, 1_000_002), history_df, ["id"])
    assert "LeftSemi" in new_rows_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(new_rows_df.collect()) == [(1_000_000,), (1_000_001,)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(never_broadcasts):
    batch_df = never_broadcasts.range(0, 2_000_000, 10).selectExpr("int(id) AS id")
    counts_df = (
        bloom_filter_by_keys(never_broadcasts.range(2_000_000), batch_df, ["id"])
        .groupBy(col("id") % 10 == 0)
        .count()
    )
    counts = dict(counts_df.collect())
    assert counts[True] == 200_000 and counts.get(False, 0) < 500


def test_natural_join_uses_all_shared_columns(frame):
    fact_df = frame([(1, 1), (1, 2)], "a int, b int")
    lookup_df = frame([(1, 2, "x")], "a int, b int, c string")
    assert sorted(join_lookup(fact_df, lookup_df).collect()) == [
        (1, 1, None),
        (1, 2, "x"),
    ]
    with pytest.raises(ValueError, match="at least one key"):
        join_lookup(fact_df, lookup_df.select("c"))


@pytest.mark.parametrize(
    "unused", [0, MAX_INLINE_PATCHES], ids=["as constants", "by a join"]
)
def test_patches_overwrite_existing_values_and_reject_duplicate_keys(frame, unused):
    df = frame(
        [("a", 1), ("b", 2), ("c", None), ("A", 4), (None, 5)], "name string, v int"
    )
    corrections = [(f"other {n}", n) for n in range(unused)] + [
        ("a", 9),
        ("b", None),
        ("c", 7),
    ]
    patched_df = Patches(frame(corrections, "key string, new int"), "key").apply(
        df, "name", {"v": "new"}
    )
    assert dict(patched_df.collect()) == {"a": 9, "b": None, "c": 7, "A": 4, None: 5}
    with pytest.raises(ValueError, match="more than one correction for a"):
        Patches(frame([*corrections, ("a", 9)], "key string, new int"), "key")


def test_key_checks_treat_null_as_a_value(frame):
    df = frame(
        [(1, 1, 30), (1, 2, None), (2, 1, None), (2, 2, None), (None, 1, 5)],
        "k int, turn int, age int",
    )
    assert set(last_per_key(df, ["k"], ["turn"]).collect()) == {
        (1, 2, None),
        (2, 2, None),
        (None, 1, 5),
    }
    assert find_conflicting_keys(df, ["k"], "age").collect() == [(1, 2)]
    assert audit_unmatched_keys(df, df.filter("k = 1"), "k").collect() == [(3, 2, 5, 3)]


def test_slice_rows_preserves_global_row_numbers(spark):
    assert slice_rows(
        spark.range(0, 100, 10, 3), [-col("id")], rows=2, skip=3
    ).collect() == [(4, 60), (5, 50)]
