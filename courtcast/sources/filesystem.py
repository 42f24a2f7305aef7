"""Lightweight metadata operations on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` unless the path exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat a name like "week[1]" literally."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components, counted from the file system root."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_input_files(df: DataFrame) -> frozenset[str]:
    """Return `DataFrame.inputFiles`, fetched from the JVM in one call instead of one per file."""
    paths = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    return frozenset(filter(None, paths.mkString("\n").split("\n")))


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def entry_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield a directory's entry names, a file's own name, or nothing for a missing path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file, creating parent directories as needed. The destination must not exist."""
    fs, destination_path = _resolve_hadoop_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], destination_path
    ):
        raise OSError(f"Could not move {source} to {destination}")


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted on application exit."""
    path = f"{parent.rstrip('/')}/courtcast-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent` that is deleted when the context exits."""
    path = create_temp_dir(spark, parent)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
