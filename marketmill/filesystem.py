"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_filesystem_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the path's file system, such as file, hdfs or s3a."""
    fs, _ = _get_filesystem_and_path(spark, path)
    return fs.getUri().getScheme()


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the base names of entries matching a glob pattern relative to ``folder``."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def describe(spark: SparkSession, path: str) -> tuple[str, int | None, int]:
    """Return the qualified path, size in bytes (None for a folder) and modification time in ms."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    size = status.getLen() if status.isFile() else None
    return status.getPath().toString(), size, status.getModificationTime()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a staged file or folder to ``target``, failing if the target already exists."""
    fs, source = _get_filesystem_and_path(spark, staged)
    _, destination = _get_filesystem_and_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"could not rename {staged} to {target}")


class TemporaryFolder:
    """A randomly named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/marketmill-{uuid.uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
