"""SparkSession setup with the recommended settings for these jobs. Any other session gives the same results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
RECOMMENDED_SETTINGS = {
    # Keep Arrow batches small: a Python worker needs many times the batch size in memory.
    ARROW_BATCH_CONFIG_KEY: str(4 * 2**20),
    # Streaming jobs keep one state row per rider, so use RocksDB to store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run unattended; use the event log to inspect them.
    "spark.ui.enabled": "false",
}


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster, even if executors are still starting."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Apply the recommended Arrow batch size to an externally created session, unless one is already set."""
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(
            ARROW_BATCH_CONFIG_KEY, RECOMMENDED_SETTINGS[ARROW_BATCH_CONFIG_KEY]
        )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the ``spark-submit`` master is used."""
    builder = SparkSession.builder.appName("tripstats").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
