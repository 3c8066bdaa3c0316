"""Joins between a large fact table and a lookup table that handle any lookup size and skewed join keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from tripstats.session import get_target_parallelism
from tripstats.storage.workspace import materialize

# Safety factor for Spark's size estimates, which are based on compressed file sizes.
COMPRESSION_ALLOWANCE = 16
# Minimum assumed row size, regardless of compression. The default broadcast threshold allows about a million rows.
MIN_BYTES_PER_ROW = 10
# Keys are hashed into this many buckets for skew detection, which bounds the size of the statistics.
SKEW_BUCKETS = 65_536
# Maximum number of 64-bit words in a batch's Bloom filter. The false positive rate is 1 in 18 at ten million keys.
BLOOM_WORDS = 2**20
# Maximum number of keys to push down as a scan filter. More would touch most pages of a file anyway.
MAX_PUSHDOWN_KEYS = 256


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Mapping[str, str] | None = None,
    how: str = "left",
    null_safe: bool = False,
    spread_by: Sequence[str] | None = None,
    measure_on: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Equi-join ``facts`` to ``lookup`` and drop the lookup's join key columns.

    ``on`` lists shared column names or maps fact columns to lookup columns, and defaults to all shared names. With
    ``null_safe``, null keys match each other.

    The lookup is broadcast only if ``check_broadcast_size`` allows it. Otherwise a sort-merge join is used, and hot
    keys are salted by hashing the ``spread_by`` columns, ideally a row id (default: all columns). Hot keys are detected
    with one count over the facts, or over ``measure_on``, a cheaper table with a similar key distribution and an
    optional ``weight`` column giving the number of facts per row. If the lookup grows in proportion to the facts,
    disable ``may_broadcast`` to skip the size check.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup join is left, inner, left_semi or left_anti, not {how!r}"
        )
    if on is None:
        on = [name for name in facts.columns if name in lookup.columns]
    if not on:
        raise ValueError("a lookup join needs at least one key column")
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    lookup, use_broadcast = (
        check_broadcast_size(lookup) if may_broadcast else (lookup, False)
    )
    lookup = lookup.withColumnsRenamed(
        {lookup_key: f"_lookup_{key}" for key, lookup_key in join_keys.items()}
    )
    join_condition = " AND ".join(
        f"`{name}` {'<=>' if null_safe else '='} `_lookup_{name}`" for name in join_keys
    )
    if use_broadcast:
        joined_df = facts.join(broadcast(lookup), expr(join_condition), how)
    else:
        skew_source = facts.select(*join_keys) if measure_on is None else measure_on
        facts, lookup = _salt(
            facts, lookup, list(join_keys), spread_by or facts.columns, skew_source
        )
        joined_df = facts.join(
            lookup.hint("merge"),
            expr(f"{join_condition} AND _salt = _lookup_salt"),
            how,
        )
    return joined_df.drop(
        "_salt", "_lookup_salt", *(f"_lookup_{name}" for name in join_keys)
    )


def check_broadcast_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame to use downstream and whether it is small enough to broadcast.

    Unless its estimated size is very small, the DataFrame is materialized, and both its size in bytes and its row count
    are checked against the session's ``spark.sql.autoBroadcastJoinThreshold``.
    """
    threshold = _broadcast_threshold(df)
    if _estimated_bytes(df) * COMPRESSION_ALLOWANCE <= threshold:
        return df, True
    stored_df = materialize(df)
    return (
        stored_df,
        _estimated_bytes(stored_df) <= threshold
        and stored_df.count() * MIN_BYTES_PER_ROW <= threshold,
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _salt(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    measure_on: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each fact row and replicate each lookup row for every salt of its key."""
    fact_bucket = pmod(xxhash64(*keys), lit(SKEW_BUCKETS))
    lookup_keys = [
        col(f"_lookup_{name}").try_cast(facts.schema[name].dataType) for name in keys
    ]
    lookup_bucket = pmod(xxhash64(*lookup_keys), lit(SKEW_BUCKETS))
    if measure_on.isStreaming:
        # Skew can't be measured in advance for a stream, so salt every key and replicate the whole lookup per salt.
        splits = lit(math.isqrt(get_target_parallelism(facts.sparkSession)) + 1)
    else:
        weighted = "weight" in measure_on.columns and "weight" not in keys
        skewed_buckets = broadcast(
            _find_skewed_buckets(
                measure_on, fact_bucket, F.sum("weight") if weighted else count("*")
            )
        )
        facts = facts.join(skewed_buckets, fact_bucket == col("_slot"), "left")
        lookup = lookup.join(skewed_buckets, lookup_bucket == col("_slot"), "left")
        splits = coalesce("_splits", lit(1))
    return (
        facts.withColumn("_salt", pmod(F.hash(*spread_by), splits)).drop(
            "_slot", "_splits"
        ),
        lookup.withColumn("_lookup_salt", explode(sequence(lit(0), splits - 1))).drop(
            "_slot", "_splits"
        ),
    )


def _find_skewed_buckets(
    facts: DataFrame, bucket: Column, row_count: Column
) -> DataFrame:
    """Return the buckets (at most ``SKEW_BUCKETS``) that exceed one task's share of rows, with their split counts."""
    num_tasks = get_target_parallelism(facts.sparkSession)
    counts = materialize(
        facts.groupBy(bucket.alias("_slot")).agg(row_count.alias("count"))
    )
    share = col("count") / counts.agg(F.sum("count")).scalar()
    return counts.select(
        "_slot", ceil(share * num_tasks).cast("int").alias("_splits")
    ).filter(col("_splits") > 1)


def attach_summary(
    df: DataFrame,
    summary: DataFrame,
    by: Sequence[str] = (),
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join each row to its group's single row in ``summary``, using a scalar subquery if ``by`` is empty."""
    if by:
        return join_lookup(df, summary, by, null_safe=True, spread_by=spread_by)
    return df.withColumn("_summary", summary.select(struct("*")).scalar()).select(
        *df.columns, "_summary.*"
    )


def bloom_filter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large DataFrame to the batch's keys without shuffling it. The result may include false positives.

    The batch's keys are broadcast as a Bloom filter of bounded size, in which each key sets three bits of one word.
    """
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    word_index = pmod(key_hash, lit(BLOOM_WORDS))
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return df.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        "left_semi",
    )


def pushdown_filter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``bloom_filter_by_keys`` with predicate pushdown, to skip pages in files sorted by the first key.

    The first key is pushed down if it is integral or string and the batch has at most ``MAX_PUSHDOWN_KEYS`` values.
    """
    key = col(keys[0])
    key_type = df.schema[keys[0]].dataType
    if isinstance(key_type, (IntegralType, StringType)):
        values = [
            row[0]
            for row in batch.select(key.try_cast(key_type))
            .distinct()
            .take(MAX_PUSHDOWN_KEYS + 1)
        ]
        # Invalid UTF-8 reaches the driver with replacement characters and would no longer match the stored value.
        if len(values) <= MAX_PUSHDOWN_KEYS and not any(
            "\ufffd" in str(value) for value in values
        ):
            # Parquet prunes pages for an IN list only by its min/max range, but checks equality predicates separately.
            df = df.filter(
                _any_of([key.eqNullSafe(lit(value).cast(key_type)) for value in values])
            )
    return bloom_filter_by_keys(df, batch, keys)


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR as a balanced tree, since a long chain can overflow the optimiser's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def anti_join_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in a much larger history. Batch keys must be unique and non-null.

    A plain anti-join would shuffle the entire history, so it is pre-filtered with a Bloom filter of the batch's keys.
    """
    existing_keys = bloom_filter_by_keys(history.select(*keys), batch, keys)
    return batch.join(existing_keys.distinct(), list(keys), "left_anti").select(
        *batch.columns
    )
