"""Reproducible random samples of an exact size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    collect_list,
    lit,
    log2,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)


def sample_exact(
    df: DataFrame, size: int, key_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the smallest seeded hash of the unique key ``key_cols``, so partitioning doesn't affect the
    result. A plain top-k would send ``size`` rows from every input task to one final task. Instead, a histogram of
    hash bit lengths gives a cutoff that prefilters the input to the sampled rows and only about as many others.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 1)
    bit_length = ceil(log2(key_hash + 1.0))

    def accumulate_bucket(acc: Column, bucket: Column) -> Column:
        updated = struct(
            bucket["digits"].alias("digits"),
            (acc["count"] + bucket["count"]).alias("count"),
        )
        return when(acc["count"] < size, updated).otherwise(acc)

    initial = struct(lit(0), lit(0)).cast("struct<digits: bigint, count: bigint>")
    cutoff_bucket = aggregate(
        sort_array(collect_list(struct("digits", "count"))), initial, accumulate_bucket
    )
    cutoff = (
        df.groupBy(bit_length.alias("digits"))
        .count()
        .agg(cutoff_bucket["digits"])
        .scalar()
    )
    return df.filter(bit_length <= cutoff).orderBy(key_hash, *key_cols).limit(size)
