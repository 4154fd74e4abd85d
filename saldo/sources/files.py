"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of a file or of each folder entry, keyed by full path. Empty if ``path`` is missing."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return {status.getPath().toString(): status.getLen() for status in statuses}


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def read_first_line(spark: SparkSession, path: str) -> bytes:
    """Return a file's first line as bytes, without reading the whole file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), "ISO-8859-1")
    )
    try:
        return (reader.readLine() or "").encode("latin-1")
    finally:
        reader.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small text file in ``folder`` by writing a temporary file and renaming it."""
    fs, temp_path = _resolve_filesystem(spark, f"{folder}/_{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if not fs.rename(temp_path, _hadoop_path(spark, f"{folder}/{name}")):
        raise OSError(f"could not create {folder}/{name}")
