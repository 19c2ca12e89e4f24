"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

import re
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> set[str]:
    """List the file and subdirectory names in a directory, non-recursively."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return {
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    }


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, str(path))
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path from :func:`qualify_path` with PyArrow, for Python workers, which can't access the Hadoop API."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file, such as a progress marker."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`, or return an empty string if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
