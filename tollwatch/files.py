"""File and directory operations on Hadoop-compatible file systems."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_exists(spark: SparkSession, path: str) -> None:
    """Create a directory at ``path`` unless a file or directory already exists there."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory, raising ``OSError`` if the target exists or the rename fails."""
    fs, target_path = resolve_hadoop_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, path)[1], target_path
    ):
        raise OSError(f"could not create {new_path}: is another job writing to it?")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging directory in ``parent`` that Spark readers ignore, and delete it on exit."""
    path = f"{parent}/_incoming-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def create_dir_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Create a directory atomically by calling ``write_fn`` on a staging path, then renaming it."""
    with staging_folder(spark, path.rsplit("/", 1)[0]) as staging_dir:
        write_fn(f"{staging_dir}/content")
        rename(spark, f"{staging_dir}/content", path)
