"""Idempotent, order-independent merges of batches into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripstats.operators.joins import bloom_filter_by_keys, anti_join_history
from tripstats.operators.keys import last_per_key
from tripstats.storage.table import StoredTable
from tripstats.storage.workspace import Scratch, materialize


def filter_new_rows(
    table: StoredTable, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not already in the table. Keys must be non-null.

    Only the partitions that the batch touches are read, so the key must determine the partition.
    """
    return (
        anti_join_history(batch, table.read(table.partitions_of(batch)), keys)
        if table.exists()
        else batch
    )


def insert_new(table: StoredTable, batch: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows whose key is not already in the table. The batch must have one row per key.

    Fragmented partitions are compacted. Unpartitioned tables are not, as that would rewrite the entire table.
    """
    with Scratch():
        table.append(
            filter_new_rows(table, materialize(batch), keys)
            if table.exists()
            else batch
        )
    if table.partition_by is not None:
        table.compact()


def upsert_latest(
    table: StoredTable, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Upsert the latest row per key in ``order_by`` order, so a late-arriving batch never overwrites newer data.

    Only new or updated rows are written, so a replay writes nothing. A Bloom filter limits the stored rows shuffled.
    """
    if not table.exists():
        table.replace(last_per_key(batch, keys, order_by))
        return
    with Scratch():
        existing_df = bloom_filter_by_keys(table.read(), batch, keys).withColumn(
            "_stored", lit(True)
        )
        latest_df = last_per_key(
            batch.withColumn("_stored", lit(False)).unionByName(existing_df),
            keys,
            order_by,
        )
        changes_df = materialize(latest_df.filter(~col("_stored")).drop("_stored"))
        if not changes_df.isEmpty():
            table.upsert(changes_df, keys, order_by)
    table.compact()
