"""Column expressions for tail probabilities and quantiles of sampling distributions.

Spark has no built-in equivalents. All except ``normal_cdf`` run as vectorised Python UDFs, so operators apply them
only to aggregated rows, never to raw rows. Null or invalid arguments return null.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, sinh, sqrt, try_divide, when

from tripstats.functions import ColumnOrName, as_column
from tripstats.functions.numpy_calls import call_vectorised
from tripstats.numerics import beta, studentized_range

# Coefficients of Hart's (1968) rational approximation to the normal tail, highest power first.
_NORMAL_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_NORMAL_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# With this many denominator degrees of freedom, the F distribution equals its limit to double precision.
_INFINITE_DOF = 1e20


def normal_cdf(z: ColumnOrName) -> Column:
    """Return the standard normal CDF at ``z``, accurate to about 1e-15 and evaluated entirely in the JVM."""
    z = as_column(z)
    abs_z = F.abs(z)
    numerator, denominator = (
        reduce(lambda acc, coefficient: abs_z * acc + coefficient, coefficients)
        for coefficients in (_NORMAL_TAIL_NUMERATOR, _NORMAL_TAIL_DENOMINATOR)
    )
    tail = exp(-z * z / 2) * numerator / denominator
    return when(z > 0, 1 - tail).otherwise(tail)


def t_tail(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail probability of Student's t distribution at ``abs(t)``."""
    return f_tail(F.pow(t, 2), lit(1), dof) / 2


def t_quantile(probability: float, dof: ColumnOrName) -> Column:
    """Return the quantile (inverse CDF) of Student's t distribution."""
    log_odds = call_vectorised(
        beta.quantile_log_odds, lit(probability), as_column(dof) / 2, as_column(dof) / 2
    )
    return sqrt(dof) * sinh(log_odds / 2)


def f_tail(
    f: ColumnOrName, dof_between: ColumnOrName, dof_within: ColumnOrName
) -> Column:
    """Return the upper-tail probability of the F distribution at ``f``."""
    between = as_column(dof_between)
    within = as_column(dof_within)
    odds = within * F.pow(between * as_column(f), -1)
    return call_vectorised(beta.cdf, odds, within / 2, between / 2)


def chi_square_tail(chi_square: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the chi-square upper-tail probability, using the limiting F distribution of ``chi_square / dof``."""
    return f_tail(try_divide(chi_square, dof), dof, lit(_INFINITE_DOF))


def beta_quantile(probability: float, a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the quantile (inverse CDF) of the beta distribution."""
    return 1 / (
        1 + exp(-call_vectorised(beta.quantile_log_odds, lit(probability), a, b))
    )


def binomial_cdf(
    successes: ColumnOrName, trials: ColumnOrName, success_probability: float
) -> Column:
    """Return the exact binomial probability of observing at most the given number of successes."""
    return call_vectorised(
        beta.binomial_cdf, successes, trials, lit(success_probability)
    )


def binomial_two_sided_p_value(
    successes: ColumnOrName, trials: ColumnOrName, success_probability: float
) -> Column:
    """Return the exact two-sided p-value: the total probability of outcomes no more likely than the observed one."""
    return call_vectorised(
        beta.binomial_two_sided, successes, trials, lit(success_probability)
    )


def studentized_range_tail(
    q: ColumnOrName, num_groups: ColumnOrName, dof: ColumnOrName
) -> Column:
    """Return the upper-tail probability at ``q`` of the studentized range of ``num_groups`` means."""
    return call_vectorised(studentized_range.tail, q, num_groups, dof)


def studentized_range_quantile(
    probability: float, num_groups: ColumnOrName, dof: ColumnOrName
) -> Column:
    """Return the quantile (inverse CDF) of the studentized range of ``num_groups`` means."""
    return call_vectorised(
        studentized_range.quantile, lit(probability), num_groups, dof
    )
