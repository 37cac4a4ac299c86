"""Helpers for small control files and file listings, using the same Hadoop FileSystem API as Spark."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. The write is not atomic: an interruption leaves the file empty."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def find_last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file."""
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        *_resolve_path(spark, source),
        *_resolve_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def signature(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of a file or folder, based on size and modification time, to detect new deliveries."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return f"{path}: missing"
    size = file_system.getContentSummary(hadoop_path).getLength()
    return f"{path}: {size} bytes, modified {file_system.getFileStatus(hadoop_path).getModificationTime()}"


def create_temp_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit or when the returned cleanup function is called.

    The path must not already exist, so that cleanup cannot delete unrelated files.
    """
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return lambda: file_system.delete(hadoop_path, True)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
