"""File utilities for any Hadoop-compatible file system."""

import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    """Create a temporary directory under ``parent_dir`` that is deleted when the application exits."""
    path = f"{parent_dir}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


class ManagedDirectories:
    """Track the directories a writer creates, so that it can delete only those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def claim(self, path: str) -> None:
        """Create and track a directory. Pre-existing directories are not tracked."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
            self._made.add(path)

    def discard(self, path: str) -> bool:
        """Delete the directory if it is tracked, and return whether it was deleted."""
        if path not in self._made:
            return False
        self._made.remove(path)
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        return fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_disjoint_paths(spark: SparkSession, first: str, second: str) -> None:
    """Raise ``ValueError`` if either path contains the other, since overwriting one would destroy the other."""
    shorter, longer = sorted(
        (qualify_path(spark, path).rstrip("/") + "/" for path in (first, second)),
        key=len,
    )
    if longer.startswith(shorter):
        raise ValueError(f"{first} and {second} must not overlap")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def publish_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    write_text_file(spark, f"{path}.draft", text)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path.suffix(".draft"), hadoop_path):
        raise OSError(f"{path} could not be published")
