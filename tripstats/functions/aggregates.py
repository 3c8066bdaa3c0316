"""Aggregate expressions for use in ``agg``. All are sum-based, so they support map-side aggregation and streaming.

Rows with a null input are skipped. With ``skip_nulls=False``, any such row makes the group's result null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tripstats.functions import ColumnOrName, as_column


def harmonic_mean(value: ColumnOrName, skip_nulls: bool = True) -> Column:
    """Return the harmonic mean, or 0 if any value is zero. Use it to average speeds over equal distances."""
    return weighted_harmonic_mean(value, lit(1), skip_nulls)


def weighted_harmonic_mean(
    value: ColumnOrName, weight: ColumnOrName, skip_nulls: bool = True
) -> Column:
    """Return ``sum(weight) / sum(weight / value)``: total distance over total time for distance-weighted speeds."""
    value = as_column(value)
    weight = as_column(weight)
    is_complete = value.isNotNull() & weight.isNotNull()
    valid_weight = when(is_complete & (weight != 0), weight)
    mean = try_divide(F.sum(valid_weight), F.sum(valid_weight * F.pow(value, -1)))
    return _apply_null_rule(mean, is_complete, skip_nulls)


def correlation(x: ColumnOrName, y: ColumnOrName, skip_nulls: bool = True) -> Column:
    """Return the Pearson correlation, or null if either variable is constant (where ``corr`` would fail the job)."""
    is_complete = as_column(x).isNotNull() & as_column(y).isNotNull()
    x = when(is_complete, as_column(x))
    y = when(is_complete, as_column(y))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = when(
        both_vary, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    )
    return _apply_null_rule(coefficient, is_complete, skip_nulls)


def _apply_null_rule(result: Column, is_complete: Column, skip_nulls: bool) -> Column:
    return result if skip_nulls else when(bool_and(is_complete), result)
