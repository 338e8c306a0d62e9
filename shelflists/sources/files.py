"""Small-file utilities for any Hadoop-compatible file system (local, HDFS or object store)."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_within_size(spark: SparkSession, path: str, max_bytes: int) -> bool:
    """Return whether the files at or under the path total at most ``max_bytes``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    file_statuses = fs.listFiles(hadoop_path, True)
    total_bytes = 0
    while total_bytes <= max_bytes and file_statuses.hasNext():
        total_bytes += file_statuses.next().getLen()
    return total_bytes <= max_bytes


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if it is missing, and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


@contextmanager
def publish_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and, on success, rename it to ``path``, which must not exist."""
    tmp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    yield tmp_path
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, tmp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file without overwriting an existing one.

    Exactly one concurrent writer succeeds on HDFS (via rename) and on a mounted disk (via hard
    link), as both operations fail if the target exists. On an object store, several may succeed.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, tmp_path = _resolve_hadoop_path(
        spark, f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(tmp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            os.link(
                *(
                    fs.makeQualified(p).toUri().getPath()
                    for p in (tmp_path, hadoop_path)
                )
            )
        elif fs.exists(hadoop_path) or not fs.rename(tmp_path, hadoop_path):
            raise FileExistsError(path)
    finally:
        fs.delete(tmp_path, False)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/shelflists-scratch-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
