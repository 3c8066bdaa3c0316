"""Parquet tables with atomic commits, which stay readable if a job fails mid-write.

``mode("overwrite")`` deletes the old rows before the new ones exist, and an interrupted ``mode("append")`` leaves
partial output. Here each write goes to its own folder and is committed by creating an empty marker file of the same
name in ``_finished``::

    riders/000001.replace.5f0c9a1e/part-*.parquet
    riders/000002.append.b41d77c3/part-*.parquet
    riders/_finished/000001.replace.5f0c9a1e

A write named ``000002-000021.append.9e03d2aa`` is version 21 and supersedes the earlier writes from version 2 on.

Nothing is ever deleted, so active readers keep their files; ``superseded`` lists what a cleanup job may remove. A
table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tripstats.operators.keys import last_per_key
from tripstats.storage.files import create_marker, list_names, get_size_bytes

# A table or partition is compacted when it consists of this many writes.
WRITES_BEFORE_COMPACTION = 20
# Writes below this size cost about the same to read, so compaction rounds them up to it.
_MIN_WRITE_BYTES = 8192
# Readers skip Parquet pages using min/max statistics, so a key lookup in a sorted file reads about this many rows.
SORTED_PAGE_ROWS = 2000


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser knows to be empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Order the columns to match the schema, filling missing columns with null."""
    return empty_table(df.sparkSession, schema).unionByName(
        df, allowMissingColumns=True
    )


def rebuild_table(path: str, df: DataFrame) -> DataFrame:
    """Overwrite the ``StoredTable`` at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


class StoredTable:
    """A table stored under ``path``, optionally partitioned by the non-null string expression ``partition_by``.

    Readers need only the path. With a ``schema``, the table reads as empty before its first write. With ``sort_by``,
    each file is sorted by that column, so filters on it can skip pages that cannot match.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Column | None = None,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.sort_by = sort_by

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``. The optional label can record the source of the data."""
        self._write(df, "replace", label)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write(df, "append")

    def upsert(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Upsert ``df`` using merge-on-read: subsequent reads return only the last row per key by ``order_by``."""
        self._write(df, "upsert", f"{'+'.join(keys)}.{'+'.join(order_by)}")

    def compact(self) -> None:
        """Rewrite fragmented partitions, or run ``merge_latest_writes`` on a fragmented unpartitioned table."""
        partitions = self._folders_by_partition(self.live_writes())
        fragmented = {
            name
            for name, folders in partitions.items()
            if len(folders) >= WRITES_BEFORE_COMPACTION
        }
        if fragmented and self.partition_by is None:
            self.merge_latest_writes()
        elif fragmented:
            self.replace_partitions(self.read(fragmented))

    def merge_latest_writes(
        self, prune: Callable[[DataFrame, bool], DataFrame] = lambda df, _: df
    ) -> None:
        """Compact the latest writes into one, starting at the oldest that is no larger than all later ones combined.

        A large write is skipped until as much data has been written after it, so each row is rewritten a logarithmic
        number of times and small batches don't each cost a full rewrite. ``prune`` may drop rows that no reader needs.
        It receives the merged rows and a flag indicating whether they are the whole table.
        """
        writes = self.live_writes()
        sizes = [
            max(get_size_bytes(self.spark, f"{self.path}/{write}"), _MIN_WRITE_BYTES)
            for write in writes
        ]
        to_merge = next(
            (writes[i:] for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            [],
        )
        # Merging a patch requires a full rewrite, or the rows it replaced in earlier writes would reappear.
        if to_merge == writes or any(".patch." in write for write in to_merge):
            self.replace(prune(self.read(), True))
        elif to_merge:
            rule = _get_upsert_rule(to_merge)
            merged_df = prune(_apply_upsert_rule(self._read(to_merge), rule), False)
            self._write(
                merged_df,
                "upsert" if rule else "append",
                rule,
                since=_parse_first_write_number(to_merge[0]),
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._write(df, "patch")

    def live_writes(self) -> list[str]:
        """Return the committed writes that make up the current table, oldest first."""
        live: list[str] = []
        for write in self._finished_writes():
            while live and _parse_write_number(live[-1]) >= _parse_first_write_number(
                write
            ):
                live.pop()
            live.append(write)
        return live

    def folders(self) -> list[str]:
        """Return the folders containing the table's current data files."""
        return [
            folder
            for folders in self._folders_by_partition(self.live_writes()).values()
            for folder in folders
        ]

    def superseded(self, idle: bool = False) -> list[str]:
        """Return the markers and folders that only readers of older snapshots may still use, in deletion order.

        These are replaced writes and partitions, and uncommitted writes. The newest uncommitted writes could still be
        in progress, so they are included only if the caller knows that the table is ``idle``.
        """
        committed = self._finished_writes()
        live_folders = set(self.folders())
        obsolete = []
        for write in list_names(self.spark, self.path, "[0-9]"):
            folders = self._folders_of(write).values()
            if write not in committed:
                is_stale = committed and _parse_write_number(
                    write
                ) <= _parse_write_number(committed[-1])
                obsolete += [f"{self.path}/{write}"] if idle or is_stale else []
            elif live_folders.isdisjoint(folders):
                obsolete += [f"{self.path}/_finished/{write}", f"{self.path}/{write}"]
            else:
                obsolete += [folder for folder in folders if folder not in live_folders]
        return obsolete

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._finished_writes())

    def version(self) -> int:
        """Return the number of the latest committed write, or 0 if there is none."""
        return max(map(_parse_write_number, self._finished_writes()), default=0)

    def label(self) -> str:
        """Return the label of the latest committed write, or an empty string."""
        return "".join(map(_parse_write_label, self._finished_writes()[-1:]))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes don't affect the result."""
        writes = self.live_writes()
        return _apply_upsert_rule(
            self._read(writes, partitions), _get_upsert_rule(writes)
        )

    def appended_since(self, version: int) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if any later write was not a plain append."""
        writes = [
            name
            for name in self._finished_writes()
            if _parse_write_number(name) > version
        ]
        append_only = all(
            ".append." in name
            and _parse_first_write_number(name) == _parse_write_number(name)
            for name in writes
        )
        return self._read(writes) if append_only else None

    def partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the distinct partition values in ``df``, or None if the table is unpartitioned."""
        if self.partition_by is None:
            return None
        return {row[0] for row in df.select(self.partition_by).distinct().collect()}

    def _finished_writes(self) -> list[str]:
        return sorted(
            list_names(self.spark, f"{self.path}/_finished"), key=_parse_write_number
        )

    def _read(
        self, writes: Sequence[str], partitions: Collection[str] | None = None
    ) -> DataFrame:
        folder_map = self._folders_by_partition(writes)
        folders = [
            folder
            for name in folder_map
            if partitions is None or name in partitions
            for folder in folder_map[name]
        ]
        if folders:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*folders)
        if self.schema is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return empty_table(self.spark, self.schema)

    def _folders_of(self, write: str) -> dict[str, str]:
        root = f"{self.path}/{write}"
        partition_folders = list_names(self.spark, root, "part=") or [""]
        return {
            unquote(folder.removeprefix("part=")): f"{root}/{folder}"
            for folder in partition_folders
        }

    def _folders_by_partition(self, writes: Sequence[str]) -> dict[str, list[str]]:
        folders: dict[str, list[str]] = {}
        for write in writes:
            for partition, folder in self._folders_of(write).items():
                folders[partition] = (
                    [folder]
                    if ".patch." in write
                    else [*folders.get(partition, []), folder]
                )
        return folders

    def _write(
        self, df: DataFrame, mode: str, label: str = "", since: int | None = None
    ) -> None:
        previous_writes = self._finished_writes()
        version = max(map(_parse_write_number, previous_writes), default=0) + 1
        version_range = f"{since:06d}-{version:06d}" if since else f"{version:06d}"
        name = f"{version_range}.{mode}.{uuid.uuid4().hex[:8]}.{label}".rstrip(".")
        self._write_files(df, f"{self.path}/{name}")
        if self._finished_writes() != previous_writes:
            raise RuntimeError(
                f"another job wrote to {self.path} in the meantime; run this one again"
            )
        create_marker(self.spark, f"{self.path}/_finished/{name}")
        self.schema = df.schema

    def _write_files(self, df: DataFrame, folder: str) -> None:
        partition_cols, options = [], {}
        if self.partition_by is not None:
            df = df.withColumn("part", self.partition_by)
            partition_cols = ["part"]
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, self.sort_by)
            options["parquet.page.row.count.limit"] = SORTED_PAGE_ROWS
        df.write.options(**options).parquet(folder, partitionBy=partition_cols or None)


def _parse_write_number(name: str) -> int:
    return int(name.partition(".")[0].rpartition("-")[2])


def _parse_first_write_number(name: str) -> int:
    """Return the first version that a write supersedes, or its own version if it supersedes none."""
    version_range, mode = name.split(".")[:2]
    return 0 if mode == "replace" else int(version_range.partition("-")[0])


def _get_upsert_rule(writes: Sequence[str]) -> str:
    """Return the latest upsert's label, which encodes its key and ordering columns, or an empty string."""
    return next(
        (_parse_write_label(name) for name in reversed(writes) if ".upsert." in name),
        "",
    )


def _apply_upsert_rule(df: DataFrame, rule: str) -> DataFrame:
    return (
        last_per_key(df, *(columns.split("+") for columns in rule.split(".")))
        if rule
        else df
    )


def _parse_write_label(name: str) -> str:
    return "".join(name.split(".", 3)[3:])
