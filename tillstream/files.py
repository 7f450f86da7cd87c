"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Check whether the path is on a local disk or network mount, not HDFS or an object store."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_temp_directory(
    spark: SparkSession, path: str, at_exit: bool = False
) -> None:
    """Delete a directory the caller created in this run, immediately or on application exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if at_exit:
        fs.deleteOnExit(hadoop_path)
    else:
        fs.delete(hadoop_path, True)


def move_own_file(
    spark: SparkSession, path: str, target: str, millis: int | None = None
) -> None:
    """Move a file written by the caller, optionally setting its modification time to ``millis``."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {path} to {target}")
    if millis is not None:
        fs.setTimes(target_path, millis, -1)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory, in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
