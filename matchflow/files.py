"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system configured in Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the non-hidden names in a directory, oldest first. Return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    entries = [
        (status.getModificationTime(), status.getPath().getName())
        for status in fs.listStatus(hadoop_path)
    ]
    return [name for _, name in sorted(entries) if not name.startswith(".")]


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories; fail if the file exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


class TemporaryFolder:
    """A randomly named directory, created on construction and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self.path = f"{parent_dir.rstrip('/')}/matchflow-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
