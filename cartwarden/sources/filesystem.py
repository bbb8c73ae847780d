"""Hadoop FileSystem helpers that work on any file system Spark can write to."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"Cannot move {source} to {target}")


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small marker file, failing if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _locate(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class TemporaryFolder:
    """A uniquely named folder that is deleted by :meth:`remove` or, at the latest, on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = unique_path(parent, prefix)
        self._system, self._located = _locate(spark, self.path)
        self._system.mkdirs(self._located)
        self._system.deleteOnExit(self._located)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._located, True)
        self._system.cancelDeleteOnExit(self._located)
