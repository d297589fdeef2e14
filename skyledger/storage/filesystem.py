"""File operations missing from the PySpark API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its warehouse directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def holds_a_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a directory containing a file at any depth."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.listFiles(hadoop_path, True).hasNext()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a short string to a file, overwriting any existing content."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content.encode())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
