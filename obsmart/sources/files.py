"""File and directory helpers for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import secrets
from contextlib import AbstractContextManager, closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from obsmart.session import overridden

# Maximum number of files that each task keeps open during a partitioned write.
MAX_OPEN_FILES = 32


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, destination: str) -> None:
    fs, source = _resolve_path(spark, path)
    if not fs.rename(source, _resolve_path(spark, destination)[1]):
        raise OSError(f"could not move {path} to {destination}")


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file and its parent directories. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path as a fully qualified URI, with the scheme of the file system that Spark would use for it."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that appends `rows` without committing leftover files from other jobs.

    By default all jobs stage their output under the same application attempt ID, so the next job to
    commit would also publish files left by a killed job. A random attempt ID isolates this write.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers within a block, so partitioned writes stream rows directly to files.

    By default each task buffers all its rows in memory to sort them by partition. With this setting it
    sorts only the rows that remain after it has reached `MAX_OPEN_FILES` output partitions.
    """
    return overridden(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES}
    )


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
