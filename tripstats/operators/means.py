"""Confidence intervals for means and Welch's two-sample t-test."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sqrt, when

from tripstats.functions import ColumnOrName, as_column
from tripstats.functions.distributions import t_quantile, t_tail
from tripstats.operators.hypotheses import Alternative, floor_p_value
from tripstats.operators.moments import mean_of, moments, variance_of_mean


def mean_interval(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Return each group's ``n``, ``mean`` and t interval (``ci_low``, ``ci_high``; null for constant groups)."""
    sample = col("moments")
    dof = when(sample["squares"] > 0, sample["n"] - 1)
    margin = t_quantile(1 - Alternative.TWO_SIDED.tail_mass(confidence), dof) * sqrt(
        variance_of_mean(sample)
    )
    mean = mean_of(sample)
    return (
        df.groupBy(*by)
        .agg(moments(value).alias("moments"))
        .select(
            *by,
            sample["n"].alias("n"),
            mean.alias("mean"),
            (mean - margin).alias("ci_low"),
            (mean + margin).alias("ci_high"),
        )
    )


def intervals_overlap(a: Column, b: Column) -> Column:
    """Return whether two structs' closed intervals [``ci_low``, ``ci_high``] overlap; null if either is undefined."""
    return (a["ci_low"] <= b["ci_high"]) & (b["ci_low"] <= a["ci_high"])


def welch_test(
    df: DataFrame,
    value: ColumnOrName,
    is_x: Column,
    by: Sequence[str] = (),
    alternative: Alternative | str = Alternative.TWO_SIDED,
    confidence: float = 0.95,
) -> DataFrame:
    """Run Welch's t-test per group, comparing rows where ``is_x`` is true (x) with rows where it is false (y).

    Rows where ``is_x`` is null are excluded from both samples. See ``welch_from_moments`` for the output columns.
    """
    return welch_from_moments(
        two_sample_moments(df, value, is_x, by), alternative, confidence
    )


def two_sample_moments(
    df: DataFrame, value: ColumnOrName, is_x: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ``x_moments`` (where ``is_x`` is true) and ``y_moments`` (where it is false)."""
    filters = {"x_moments": is_x, "y_moments": ~is_x}
    return df.groupBy(*by).agg(
        *(
            moments(when(cond, as_column(value))).alias(name)
            for name, cond in filters.items()
        )
    )


def welch_from_moments(
    moments_df: DataFrame,
    alternative: Alternative | str = Alternative.TWO_SIDED,
    confidence: float = 0.95,
) -> DataFrame:
    """Replace ``x_moments`` and ``y_moments`` with the results of Welch's t-test for x minus y.

    Returns ``n_x``, ``n_y``, ``mean_x``, ``mean_y``, ``t_stat``, the Welch-Satterthwaite ``dof``, the ``p_value`` and
    interval (``ci_low``, ``ci_high``) for the given alternative, and the p-values ``p_less``, ``p_greater`` and
    ``p_two_sided``. Test results are null if either sample has fewer than two values or both are constant.
    """
    alternative = Alternative(alternative)
    x, y = col("x_moments"), col("y_moments")
    var_x = variance_of_mean(x)
    var_y = variance_of_mean(y)
    is_defined = var_x + var_y > 0
    difference = col("mean_x") - col("mean_y")
    stderr = col("_error")
    t = col("t_stat")
    tests = moments_df.withColumns(
        {
            "n_x": x["n"],
            "n_y": y["n"],
            "mean_x": mean_of(x),
            "mean_y": mean_of(y),
            "_error": when(is_defined, sqrt(var_x + var_y)),
        }
    ).withColumns(
        {
            "t_stat": difference / stderr,
            "dof": when(
                is_defined,
                (var_x + var_y) ** 2
                / (var_x**2 / (x["n"] - 1) + var_y**2 / (y["n"] - 1)),
            ),
        }
    )

    tail_prob = t_tail(t, "dof")
    p_values = {
        Alternative.TWO_SIDED: floor_p_value(2 * tail_prob),
        Alternative.LESS: floor_p_value(
            when(t < 0, tail_prob).otherwise(1 - tail_prob)
        ),
        Alternative.GREATER: floor_p_value(
            when(t > 0, tail_prob).otherwise(1 - tail_prob)
        ),
    }
    margin = t_quantile(1 - alternative.tail_mass(confidence), "dof") * stderr
    unbounded = float("inf") * stderr
    return tests.withColumns(
        {
            "p_value": p_values[alternative],
            "ci_low": difference
            - (unbounded if alternative is Alternative.LESS else margin),
            "ci_high": difference
            + (unbounded if alternative is Alternative.GREATER else margin),
            "p_less": p_values[Alternative.LESS],
            "p_greater": p_values[Alternative.GREATER],
            "p_two_sided": p_values[Alternative.TWO_SIDED],
        }
    ).drop("x_moments", "y_moments", "_error")
