"""Helpers for listing directories and managing small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class CorruptFileError(OSError):
    """Raised when a file fails checksum verification, for example after an interrupted write."""


def _is_java_exception(error: Py4JJavaError, java_class: str) -> bool:
    return error.java_exception.getClass().getSimpleName() == java_class


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return the file's modification time in seconds since the epoch."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths the caller created during the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        if _is_java_exception(error, "ChecksumException"):
            raise CorruptFileError(path) from error
        raise
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str = "", overwrite: bool = True
) -> None:
    """Write a small text file. Raise ``FileExistsError`` if it already exists and ``overwrite`` is false."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        stream = fs.create(hadoop_path, overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
    except Py4JJavaError as error:
        if _is_java_exception(error, "FileAlreadyExistsException"):
            raise FileExistsError(path) from error
        raise
