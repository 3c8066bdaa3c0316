"""Idempotent streaming sinks whose results are unaffected by restarts and micro-batch replays."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tripstats.operators.joins import pushdown_filter_by_keys
from tripstats.operators.keys import last_per_key
from tripstats.storage.table import WRITES_BEFORE_COMPACTION, StoredTable


class LiveTable:
    """A merge-on-read table of the latest row per key, maintained from a streaming aggregation's updates.

    Each micro-batch appends only its changes, tagged with its batch ID. Changes are compacted with older rows only once
    they match them in size. Spark replays a batch with the same ID and the same rows, so replays are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
    ):
        metadata_fields = [
            StructField("_batch", LongType()),
            StructField("_removed", BooleanType()),
        ]
        self.keys = keys
        self.changes = StoredTable(
            spark,
            path,
            schema and StructType([*schema, *metadata_fields]),
            sort_by=keys[0],
        )

    def update(
        self, rows: DataFrame, batch_id: int, removed: Column | None = None
    ) -> None:
        """Upsert ``rows`` by key, writing a tombstone where ``removed`` is true."""
        metadata = {
            "_batch": lit(batch_id).cast("long"),
            "_removed": lit(False) if removed is None else removed,
        }
        self.changes.append(rows.withColumns(metadata))
        if len(self.changes.live_writes()) >= WRITES_BEFORE_COMPACTION:
            self.changes.merge_latest_writes(self._still_needed)

    def accumulate(
        self, rows: DataFrame, batch_id: int, agg_exprs: Sequence[Column]
    ) -> None:
        """Merge a batch (one row per key) into the table using ``agg_exprs``, skipping updates already applied.

        A filter on the batch's keys is pushed down to the change log scan, so the shuffle doesn't grow with the table.
        Files are sorted by key, so a small batch also reads only one page of each file for each of its keys.
        """
        if self.changes.exists():
            columns = rows.columns
            existing = self._latest(
                pushdown_filter_by_keys(self.changes.read(), rows, self.keys)
            )
            needs_update = bool_or(col("_batch").isNull()) & (
                count_if(col("_batch") >= batch_id) == 0
            )
            grouped = rows.unionByName(existing, allowMissingColumns=True).groupBy(
                *self.keys
            )
            rows = (
                grouped.agg(needs_update.alias("_due"), *agg_exprs)
                .filter("_due")
                .select(*columns)
            )
        self.update(rows, batch_id)

    def read(self) -> DataFrame:
        """Return the latest row per key, excluding deleted keys and metadata columns."""
        return self._latest(self.changes.read()).drop("_batch", "_removed")

    def _still_needed(self, changes: DataFrame, is_full_compaction: bool) -> DataFrame:
        """Deduplicate changes for compaction, retaining tombstones while older writes may still contain their keys."""
        return (
            self._latest(changes)
            if is_full_compaction
            else last_per_key(changes, self.keys, ["_batch"])
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        return last_per_key(changes, self.keys, ["_batch"]).filter(~col("_removed"))


def process_available(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str,
) -> None:
    """Process all data available since the last checkpoint with ``write_batch``, blocking until complete."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def refresh_live_table(
    aggregation: DataFrame,
    keys: Sequence[str],
    path: str,
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    removed: Column | None = None,
) -> DataFrame:
    """Refresh the live table at ``path`` from a streaming aggregation and return its current rows.

    ``finish`` transforms each micro-batch of updated aggregates into the rows to store.
    """
    table = LiveTable(aggregation.sparkSession, path, keys, finish(aggregation).schema)

    def upsert_batch(rows: DataFrame, batch_id: int) -> None:
        table.update(finish(rows), batch_id, removed)

    process_available(aggregation, upsert_batch, f"{path}/_checkpoint", "update")
    return table.read()
