"""File utilities built on the Hadoop FileSystem API, supporting any path Spark can read (HDFS, S3, local)."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_empty_files(
    spark: SparkSession, path: str, suffix: str
) -> list[tuple[str, str, int]]:
    """Return (URI, name, modification time in ms) for each non-hidden, zero-byte file ending in ``suffix``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    empty_files = (
        status
        for status in fs.listStatus(hadoop_path)
        if status.getLen() == 0 and status.isFile()
    )
    return [
        (status.getPath().toUri().toString(), name, status.getModificationTime())
        for status in empty_files
        if (name := status.getPath().getName()).endswith(suffix)
        and not name.startswith(("_", "."))
    ]


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted on application exit, and return its fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def make_disposable_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable[[], None]]:
    """Create a temporary folder and return its path with a callback that deletes it before application exit."""
    folder = make_temporary_folder(spark, parent, prefix)

    def cleanup() -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return folder, cleanup


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder for the duration of a ``with`` block."""
    folder, cleanup = make_disposable_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        cleanup()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it is missing and return its URI, including the scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a file atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run in the meantime")
