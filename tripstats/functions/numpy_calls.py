"""Calling NumPy on rows of group statistics, through Arrow batches. Null arrives as NaN, and NaN returns as null."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType, DoubleType
from pyspark.sql.pandas.types import to_arrow_type

from tripstats.functions import ColumnOrName, as_column


def call_vectorised(
    function: Callable[..., np.ndarray], *arguments: ColumnOrName
) -> Column:
    """Apply a function of float arrays to each batch of rows. A row that lacks an argument gives null."""

    def evaluate(*columns: pa.Array) -> pa.Array:
        values = np.array([column.to_numpy(zero_copy_only=False) for column in columns])
        complete = ~np.isnan(values).any(axis=0)
        result = np.full(complete.size, np.nan)
        with np.errstate(all="ignore"):
            result[complete] = function(*values[:, complete])
        return pa.array(result, from_pandas=True)

    evaluate.__name__ = function.__name__
    return arrow_udf(evaluate, DoubleType())(
        *(as_column(argument).cast("double") for argument in arguments)
    )


def call_per_group(
    function: Callable, returns: str, *arguments: ColumnOrName
) -> Column:
    """Apply a function to each row that stands for a group. Arrays arrive as NumPy arrays; a tuple makes a struct.

    A pandas UDF would do the same, but turns every element of a returned array into a Python object on the way.
    """
    data_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(data_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_numpy(zero_copy_only=False) for column in columns))
        return pa.array([function(*row) for row in rows], arrow_type, from_pandas=True)

    evaluate.__name__ = function.__name__
    return arrow_udf(evaluate, data_type)(*arguments)
