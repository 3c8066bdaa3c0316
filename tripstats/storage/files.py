"""File operations missing from the DataFrame API, for any file system that the session can read."""

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return a folder's sorted entry names that start with ``prefix``, or an empty list if it doesn't exist."""
    fs, pattern = _get_filesystem_and_path(spark, f"{folder}/{prefix}*")
    return sorted(status.getPath().getName() for status in fs.globStatus(pattern))


def create_marker(spark: SparkSession, location: str) -> None:
    """Atomically create an empty marker file."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.create(path, False).close()


def remove_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.delete(path, True)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def get_path_fingerprint(spark: SparkSession, location: str) -> tuple[int, int, int]:
    """Return the file count, size in bytes and modification time of a file or folder, for change detection."""
    fs, path = _get_filesystem_and_path(spark, location)
    summary = fs.getContentSummary(path)
    return (
        summary.getFileCount(),
        summary.getLength(),
        fs.getFileStatus(path).getModificationTime(),
    )


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the location as Spark reports file paths: an absolute, percent-encoded URI with a scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return (
        _get_filesystem_and_path(spark, fs.makeQualified(path).toString())[1]
        .toUri()
        .toString()
        .replace(":///", ":/", 1)
    )


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
