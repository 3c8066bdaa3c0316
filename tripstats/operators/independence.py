"""Pearson's chi-square tests of independence between binary outcomes and categorical factors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from tripstats.functions import ColumnOrName, as_column
from tripstats.functions.distributions import chi_square_tail
from tripstats.operators.hypotheses import floor_p_value
from tripstats.storage.workspace import materialize

# The chi-square approximation is unreliable when many cells have an expected count below this.
MIN_EXPECTED_COUNT = 5


def independence_tests(
    df: DataFrame, outcomes: Mapping[str, Column], factors: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Test every ``outcome`` against every ``factor`` in a single scan that shuffles only per-level counts.

    Returns the number of ``events`` (rows where the outcome is true), factor ``levels`` (including null) and
    ``thin_levels`` (levels with a low expected cell count). ``chi_square`` (no continuity correction), the effect size
    ``cramers_v`` (0 to 1) and ``p_value`` are null for single-level factors. Outcomes that are never or always true are
    omitted. The aggregation over levels is distributed, so factors may have any cardinality.
    """
    counts = materialize(_counts_by_level(df, list(outcomes.values()), factors))
    totals = counts.groupBy("factor").agg(
        *(F.sum(name).alias(f"all_{name}") for name in counts.columns[1:])
    )
    outcome_structs = (
        struct(
            lit(name),
            col(f"events_{i}").alias("own"),
            col(f"all_events_{i}").alias("all"),
        )
        for i, name in enumerate(outcomes)
    )
    cells = counts.join(broadcast(totals), "factor").select(
        "factor",
        "rows",
        "all_rows",
        inline(array(*outcome_structs)).alias("outcome", "level_events", "events"),
    )

    # Decimals keep products of counts exact, so a level that matches its expected count contributes exactly zero.
    level_rows, total_rows, level_events, events = (
        col(name).cast("decimal(18,0)")
        for name in ("rows", "all_rows", "level_events", "events")
    )
    non_events = (total_rows - events).cast("decimal(18,0)")
    residual = (level_events * total_rows - level_rows * events).cast("double")
    tests = (
        cells.filter("0 < events AND events < all_rows")
        .groupBy("outcome", "factor", "events", "all_rows")
        .agg(
            count("*").alias("levels"),
            count_if(
                level_rows * least(events, non_events) < MIN_EXPECTED_COUNT * total_rows
            ).alias("thin_levels"),
            when(
                count("*") > 1,
                F.sum(residual * residual / level_rows / events / non_events),
            ).alias("chi_square"),
        )
    )
    cramers_v = sqrt(col("chi_square") / col("all_rows"))
    return tests.withColumns(
        {
            "cramers_v": when(cramers_v > 1, 1.0).otherwise(cramers_v),
            "p_value": floor_p_value(chi_square_tail("chi_square", col("levels") - 1)),
        }
    ).drop("all_rows")


def _counts_by_level(
    df: DataFrame, outcomes: list[Column], factors: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Count ``rows`` and each outcome's events (``events_<n>``) per ``factor`` and level."""
    names = [f"events_{i}" for i in range(len(outcomes))]
    levels = (
        struct(lit(name), as_column(value).cast("string").alias("level"))
        for name, value in factors.items()
    )
    rows = df.select(
        array(*levels).alias("levels"),
        *(outcome.alias(name) for outcome, name in zip(outcomes, names)),
    )
    rows = rows.select(inline("levels").alias("factor", "level"), *names).groupBy(
        "factor", "level"
    )
    return rows.agg(
        count("*").alias("rows"), *(count_if(name).alias(name) for name in names)
    ).drop("level")
