"""One-way analysis of variance (ANOVA) and Tukey's HSD pairwise comparisons.

Both take the output of ``level_moments``, which is the only step that scans the input rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tripstats.functions import ColumnOrName
from tripstats.functions.distributions import (
    f_tail,
    studentized_range_quantile,
    studentized_range_tail,
)
from tripstats.operators.hypotheses import floor_p_value
from tripstats.operators.moments import mean_of, moments, pool_moments

# Adjusted p-values are clamped to this lower bound.
ADJUSTED_P_FLOOR = 1e-7


def level_moments(
    df: DataFrame, value: ColumnOrName, level: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``moments`` of the values for each group and level. Rows with a null value or level are excluded."""
    levels = (
        df.filter(col(level).isNotNull())
        .groupBy(*by, level)
        .agg(moments(value).alias("moments"))
    )
    return levels.filter(col("moments.n") > 0)


def one_way_anova(levels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ANOVA table for each group.

    Returns ``levels``, ``n``, sums of squares, degrees of freedom, ``f_stat`` and ``p_value``. The last two are null if
    there are fewer than two levels or the within-level variance is zero.
    """
    n = col("moments.n")
    table = pool_moments(levels, by).select(
        *by,
        col("parts").alias("levels"),
        n,
        col("between").alias("ss_between"),
        col("within").alias("ss_within"),
        when(n > 0, col("parts") - 1).cast("long").alias("dof_between"),
        when(n > 0, n - col("parts")).alias("dof_within"),
    )
    f_stat = try_divide(
        try_divide("ss_between", "dof_between"), try_divide("ss_within", "dof_within")
    )
    p_value = floor_p_value(f_tail("f_stat", "dof_between", "dof_within"))
    return table.withColumn("f_stat", f_stat).withColumn("p_value", p_value)


def tukey_hsd(
    levels: DataFrame, level: str, by: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Run Tukey-Kramer comparisons for each group's pairs of levels, with ``level_a`` < ``level_b``.

    Returns ``mean_diff`` (b minus a), its family-wise confidence interval ``ci_low``, ``ci_high``, and the adjusted
    p-value ``p_adj``. The last three are null if the within-level variance is zero.
    """
    dof = F.sum("moments.n") - count("*")
    groups = levels.groupBy(*by).agg(
        _collect_levels(level, ["moments"]).alias("_levels"),
        count("*").alias("_k"),
        when(F.sum("moments.squares") > 0, dof).alias("_dof"),
        F.sum("moments.squares").alias("_squares"),
    )
    pairs = _explode_level_pairs(
        groups.withColumn(
            "_critical", studentized_range_quantile(confidence, "_k", "_dof")
        )
    )
    a, b = col("a.moments"), col("b.moments")
    mean_diff = mean_of(b) - mean_of(a)
    stderr = sqrt(col("_squares") / col("_dof") / 2 * (1 / a["n"] + 1 / b["n"]))
    return pairs.select(
        *by,
        col("a")[level].alias("level_a"),
        col("b")[level].alias("level_b"),
        mean_diff.alias("mean_diff"),
        (mean_diff - col("_critical") * stderr).alias("ci_low"),
        (mean_diff + col("_critical") * stderr).alias("ci_high"),
        floor_p_value(
            studentized_range_tail(F.abs(mean_diff) / stderr, "_k", "_dof"),
            ADJUSTED_P_FLOOR,
        ).alias("p_adj"),
    )


def level_pairs(levels: DataFrame, level: str, by: Sequence[str] = ()) -> DataFrame:
    """Expand one row per group and level into one row per level pair, as structs ``a`` (lower) and ``b`` (higher)."""
    other_cols = [name for name in levels.columns if name not in (*by, level)]
    return _explode_level_pairs(
        levels.groupBy(*by).agg(_collect_levels(level, other_cols).alias("_levels"))
    )


def _collect_levels(level: str, other_cols: Sequence[str]) -> Column:
    return sort_array(collect_list(struct(level, *other_cols)))


def _explode_level_pairs(groups: DataFrame) -> DataFrame:
    exploded = groups.select("*", posexplode("_levels").alias("_earlier_levels", "b"))
    preceding_levels = F.slice("_levels", 1, col("_earlier_levels"))
    return exploded.withColumn("a", explode(preceding_levels)).drop(
        "_levels", "_earlier_levels"
    )
