"""Overwrite column values from a corrections table."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    nvl2,
    struct,
    try_element_at,
    when,
)

from tripstats.operators.joins import join_lookup

# Maximum number of corrections to inline in the query plan as literals. At this size, a linear search beats a join.
MAX_INLINE_PATCHES = 16


class Patches:
    """Corrections with a unique ``key``, validated once and reusable across columns, tables and streams.

    Raises ``ValueError`` on duplicate keys, which would make the correction ambiguous.
    """

    def __init__(self, corrections_df: DataFrame, key: str):
        self.corrections = corrections_df
        self.key = key
        self._constants: dict[str, Column] | None = None

        first_rows = corrections_df.take(MAX_INLINE_PATCHES + 1)
        if len(first_rows) <= MAX_INLINE_PATCHES:
            duplicate_keys = [
                value
                for value, count in Counter(row[key] for row in first_rows).items()
                if count > 1
            ]
            self._constants = {
                name: lit([row[name] for row in first_rows]).cast(f"array<{data_type}>")
                for name, data_type in corrections_df.dtypes
            }
        else:
            duplicate_keys = [
                row[key]
                for row in corrections_df.groupBy(key)
                .count()
                .filter("count > 1")
                .take(1)
            ]
        if duplicate_keys:
            raise ValueError(f"more than one correction for {duplicate_keys[0]}")

    def apply(
        self,
        df: DataFrame,
        join_key: str,
        column_map: Mapping[str, str],
        spread_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Apply corrections to the rows whose ``join_key`` matches a correction key, overwriting non-null values too.

        ``column_map`` maps each target column in ``df`` to its source column in the corrections table.
        """
        if self._constants is None:
            lookup_df = self.corrections.select(
                self.key, struct(*column_map.values()).alias("_patch")
            )
            matched_df = join_lookup(
                df, lookup_df, {join_key: self.key}, spread_by=spread_by
            )
            new_values = {dst: col("_patch")[src] for dst, src in column_map.items()}
        else:
            position = array_position(self._constants[self.key], col(join_key))
            matched_df = df.withColumn(
                "_patch", when(position > 0, position.cast("int"))
            )
            new_values = {
                dst: try_element_at(self._constants[src], "_patch")
                for dst, src in column_map.items()
            }
        patched_cols = {
            name: nvl2("_patch", value, name) for name, value in new_values.items()
        }
        return matched_df.withColumns(patched_cols).drop("_patch")
