"""Staging area in the cluster's shared folder, for intermediate results that must survive executor loss."""

import tempfile
import uuid
from contextvars import ContextVar
from functools import cache
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from tripstats.storage.files import remove_folder

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_stages: WeakSet[DataFrame] = WeakSet()
_active_scratch: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
        )
    return _local_temp_folder().name


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tripstats-", ignore_cleanup_errors=True)


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{shared_folder(spark)}/tripstats-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def store_path(spark: SparkSession, store_dir: str | None, table_name: str) -> str:
    """Return a table's path in ``store_dir``, defaulting to a new store in the shared folder."""
    return f"{store_dir or new_folder_path(spark, 'store')}/{table_name}"


def materialize(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Stage ``df`` in the shared folder and read it back. Staged input is reused unless ``partition_by`` is set.

    Downstream steps then share one evaluation, survive executor loss, and are planned from the actual data size.
    ``partition_by`` enables partition pruning for filters on that column. ``compression`` overrides the session's
    Parquet codec.
    """
    if df in _stages and partition_by is None:
        return df
    path = new_folder_path(df.sparkSession, "stage")
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _stages.add(staged_df)
    if scratch := _active_scratch.get():
        scratch._paths[staged_df] = path
    return staged_df


class Scratch:
    """Context manager that deletes the data staged in its scope on exit, unless retained with ``keep``.

    It only tracks folders created by ``materialize`` within the scope, so it cannot delete anything else.
    """

    def __enter__(self) -> "Scratch":
        self._paths: dict[DataFrame, str] = {}
        self._outer = _active_scratch.get()
        _active_scratch.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _active_scratch.set(self._outer)
        self.release(*self._paths)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` so that it outlives this scope, passing ownership to the enclosing scope, if any."""
        staged_df = materialize(df)
        if (path := self._paths.pop(staged_df, None)) and self._outer:
            self._outer._paths[staged_df] = path
        return staged_df

    def release(self, *staged_dfs: DataFrame) -> None:
        """Delete staged data that is no longer needed. DataFrames not owned by this scope are ignored."""
        for staged_df in staged_dfs:
            if path := self._paths.pop(staged_df, None):
                remove_folder(staged_df.sparkSession, path)
