"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, escaped URI of ``path``, for libraries unaware of Spark's file system defaults."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/lodemill-{uuid.uuid4().hex}"
        self._system, self._hadoop_path = _resolve_path(spark, self.path)
        self._system.mkdirs(self._hadoop_path)
        self._system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._hadoop_path)
        self._system.delete(self._hadoop_path, True)
