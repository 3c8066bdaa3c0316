"""Shared hypothesis testing utilities: alternative hypotheses, the p-value floor and false discovery rate control."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    log,
    posexplode,
    signum,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tripstats.operators.joins import join_lookup
from tripstats.storage.workspace import materialize

# Minimum reported p-value: machine epsilon for a double.
P_VALUE_FLOOR = 2.2e-16
# P-values are ranked in fixed-width blocks of log-odds, clamped to the limit below. This gives at most 2,561 blocks.
_BLOCK_WIDTH = 1 / 32
_LOG_ODDS_LIMIT = 40.0


class Alternative(str, Enum):
    """The alternative hypothesis of a test."""

    TWO_SIDED = "two-sided"
    LESS = "less"
    GREATER = "greater"

    def tail_mass(self, confidence: float) -> float:
        """Return the tail probability beyond each finite bound of an interval at the given confidence level."""
        if not 0 < confidence < 1:
            raise ValueError(
                f"a confidence level lies between 0 and 1, not at {confidence}"
            )
        return (1 - confidence) / 2 if self is Alternative.TWO_SIDED else 1 - confidence


def floor_p_value(p_value: Column, floor: float = P_VALUE_FLOOR) -> Column:
    """Clamp the p-value to a minimum of ``floor``, preserving nulls."""
    return when(p_value < floor, floor).otherwise(p_value)


def adjust_false_discoveries(
    tests: DataFrame,
    p_value_col: str = "p_value",
    rate: float = 0.05,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` over all rows and a ``discovered`` flag at the false discovery ``rate``.

    The adjustment needs a global rank followed by a reverse cumulative minimum. To avoid a single-partition window,
    both are computed within blocks of adjacent p-values and combined using one summary per block. Tests with a null
    p-value are excluded from the adjustment and get nulls.
    """
    tests = materialize(tests)
    p, block = col(p_value_col), col("block")
    log_odds = coalesce(log(try_divide(p, 1 - p)), signum(p - 0.5) * _LOG_ODDS_LIMIT)
    clamped = greatest(least(log_odds, lit(_LOG_ODDS_LIMIT)), lit(-_LOG_ODDS_LIMIT))
    binned_df = tests.filter(p.isNotNull()).select(
        p, F.floor(clamped / _BLOCK_WIDTH).alias("block")
    )
    block_window = Window.partitionBy("block")

    sizes = _with_block_summaries(
        binned_df.groupBy("block").agg(count("*").alias("summary"))
    )
    offsets = sizes.select(
        "block",
        _array_sum(col("earlier")).alias("offset"),
        _array_sum(col("all")).alias("tested"),
    )
    rank = col("offset") + F.sum("count").over(block_window.orderBy(p))
    scaled_df = binned_df.groupBy("block", p).count().join(broadcast(offsets), "block")
    scaled_df = materialize(
        scaled_df.select(block, p, (p * (col("tested") / rank)).alias("scaled"))
    )

    minima = _with_block_summaries(
        scaled_df.groupBy("block").agg(F.min("scaled").alias("summary"))
    )
    upper_bounds = minima.select("block", array_min("later").alias("ceiling"))
    q_value = least(F.min("scaled").over(block_window.orderBy(p.desc())), "ceiling")
    adjusted_df = scaled_df.join(broadcast(upper_bounds), "block").select(
        p, q_value.alias("q_value")
    )
    flagged_df = adjusted_df.withColumn("discovered", col("q_value") <= rate)
    return join_lookup(tests, flagged_df, [p_value_col], spread_by=spread_by)


def _with_block_summaries(blocks: DataFrame) -> DataFrame:
    """Return each block with arrays of the summaries of ``earlier``, ``later`` and ``all`` blocks."""
    collected_df = blocks.agg(
        sort_array(collect_list(struct("block", "summary"))).alias("blocks")
    )
    index = col("index")
    summaries = col("blocks.summary")
    return collected_df.select(
        "blocks", posexplode("blocks.block").alias("index", "block")
    ).select(
        "block",
        summaries.alias("all"),
        F.slice(summaries, 1, index).alias("earlier"),
        F.slice(summaries, index + 2, size(summaries)).alias("later"),
    )


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)
