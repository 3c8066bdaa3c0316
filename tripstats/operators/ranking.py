"""Distributed row numbering for groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from tripstats.functions import ColumnOrName
from tripstats.storage.workspace import materialize


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a zero-based row number within each group, sorted by ``order_by``. The ``by`` columns must not be null."""
    partitioned_df = df.repartitionByRange(*by, *order_by).withColumn(
        "block", spark_partition_id()
    )
    return with_row_number_by_block(materialize(partitioned_df), by, order_by, name)


def with_row_number_by_block(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, sorted by the ``block`` column and then ``order_by``.

    Blocks are sorted independently, and only their row counts are combined across a group. Keys must not be null.
    """
    keys = [*by, "block"]
    cumulative_count = F.sum("count").over(Window.partitionBy(*by).orderBy("block"))
    offsets_df = (
        df.groupBy(*keys)
        .count()
        .select(*keys, (cumulative_count - col("count")).alias("_offset"))
    )
    row_idx = row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    return (
        df.join(offsets_df.hint("merge"), keys)
        .withColumn(name, col("_offset") + row_idx)
        .drop("_offset", "block")
    )
