"""Column helpers that depend on a DataFrame's schema or query plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnan, isnull, lit, xxhash64
from pyspark.sql.types import DoubleType, FloatType

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, however often downstream steps reference or filter on it.

    Predicate pushdown inlines a projected expression into every pushed filter, including those Spark infers before an
    ``explode``. This makes filtering on a parsed duration five times as slow as parsing it, and runs a Python UDF
    twice. Wrapping the expression in a generator prevents this, as filters on generator output are not pushed down.
    """
    return df.withColumn(name, explode(array(expression)))


def is_missing(df: DataFrame, name: str) -> Column:
    """Return whether the column is null or NaN. Empty strings are not considered missing."""
    is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
    return isnull(name) | isnan(name) if is_float else isnull(name)


def with_fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a null-safe 128-bit hash of ``columns``, stored in ``FINGERPRINT_COLUMNS``.

    This lets a job shuffle or store 16 bytes instead of a wide row. The probability of any collision among a trillion
    distinct rows is about 1e-15.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*columns, *map(isnull, columns)]
    return df.withColumns(
        {name: xxhash64(lit(name), *hash_inputs) for name in FINGERPRINT_COLUMNS}
    )
