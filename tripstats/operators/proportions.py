"""Exact binomial test and power analysis for a single proportion."""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
)

from tripstats.functions.distributions import (
    beta_quantile,
    binomial_cdf,
    binomial_two_sided_p_value,
    normal_cdf,
)
from tripstats.operators.hypotheses import Alternative, floor_p_value


def count_successes(
    df: DataFrame, is_success: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's trials ``n`` and ``successes``, ignoring null ``is_success`` values. Supports streaming."""
    return df.groupBy(*by).agg(
        count(is_success).alias("n"), count_if(is_success).alias("successes")
    )


def binomial_test(
    df: DataFrame,
    null_prob: float,
    alternative: Alternative | str = Alternative.TWO_SIDED,
    confidence: float = 0.95,
) -> DataFrame:
    """Test each row's ``successes`` in ``n`` trials against the null hypothesis success probability ``null_prob``.

    Adds the observed ``share``, the exact ``p_value`` and the Clopper-Pearson interval ``ci_low``, ``ci_high``.
    """
    _check_chance(null_prob)
    alternative = Alternative(alternative)
    successes = when(col("n") > 0, col("successes"))
    n = col("n")
    failures = n - successes
    tail_mass = alternative.tail_mass(confidence)
    if alternative is Alternative.LESS:
        p_value = binomial_cdf(successes, n, null_prob)
    elif alternative is Alternative.GREATER:
        p_value = binomial_cdf(failures, n, 1 - null_prob)
    else:
        p_value = binomial_two_sided_p_value(successes, n, null_prob)

    low, high = lit(0.0), lit(1.0)
    if alternative is not Alternative.LESS:
        low = when(
            successes > 0, beta_quantile(tail_mass, successes, failures + 1)
        ).otherwise(low)
    if alternative is not Alternative.GREATER:
        high = when(
            failures > 0, beta_quantile(1 - tail_mass, successes + 1, failures)
        ).otherwise(high)
    return df.withColumns(
        {
            "share": try_divide(successes, n),
            "p_value": floor_p_value(p_value),
            "ci_low": low,
            "ci_high": high,
        }
    )


def proportion_power(
    designs_df: DataFrame,
    true_prob: Column,
    null_prob: float,
    alternative: Alternative | str = Alternative.TWO_SIDED,
    significance: float = 0.05,
) -> DataFrame:
    """Add the ``power`` of testing ``n`` trials against ``null_prob`` when the success probability is ``true_prob``.

    Uses the normal approximation on the arcsine scale, and also adds Cohen's h as ``effect_size``.
    """
    _check_chance(null_prob)
    alternative = Alternative(alternative)
    z_critical = NormalDist().inv_cdf(alternative.tail_mass(1 - significance))
    signs = {
        Alternative.LESS: [-1],
        Alternative.GREATER: [1],
        Alternative.TWO_SIDED: [-1, 1],
    }[alternative]
    effect_size = 2 * asin(sqrt(true_prob)) - 2 * asin(lit(math.sqrt(null_prob)))
    z_scores = {
        f"_z{sign + 1}": z_critical + sign * col("effect_size") * sqrt("n")
        for sign in signs
    }
    return (
        designs_df.withColumn("effect_size", effect_size)
        .withColumns(z_scores)
        .withColumn("power", sum(normal_cdf(z_col) for z_col in z_scores))
        .drop(*z_scores)
    )


def _check_chance(null_prob: float) -> None:
    if not 0 < null_prob < 1:
        raise ValueError(
            f"the chance to test against lies between 0 and 1, not at {null_prob}"
        )
