"""Hadoop FileSystem helpers that work on any storage that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute ``path`` with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


class FileInfo(NamedTuple):
    path: str
    size: int
    modified_ms: int


def walk(spark: SparkSession, root: str) -> Iterator[FileInfo]:
    """Recursively yield all files, including hidden and empty ones, with root-relative paths."""
    fs, hadoop_path = _resolve(spark, root)
    folders = [("", hadoop_path)]
    while folders:
        prefix, folder = folders.pop()
        for status in fs.listStatus(folder):
            child_path = status.getPath()
            relative_path = prefix + child_path.getName()
            if status.isDirectory():
                folders.append((f"{relative_path}/", child_path))
            else:
                yield FileInfo(
                    relative_path, status.getLen(), status.getModificationTime()
                )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, source_path = _resolve(spark, source)
    target_path = _resolve(spark, target)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file, which must not exist yet."""
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, hadoop_path = _resolve(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def _create_unique_folder(spark: SparkSession, parent: str):
    fs, hadoop_path = _resolve(spark, f"{parent}/tillbook-{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    return fs, fs.makeQualified(hadoop_path)


def create_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder inside ``parent`` that is deleted when the application exits."""
    fs, hadoop_path = _create_unique_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a folder inside ``parent`` that is deleted when the ``with`` block exits."""
    fs, hadoop_path = _create_unique_folder(spark, parent)
    try:
        yield hadoop_path.toString()
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def recovery_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Like :func:`temporary_folder`, but keep the folder for the next run if the block raises."""
    fs, hadoop_path = _create_unique_folder(spark, parent)
    yield hadoop_path.toString()
    fs.delete(hadoop_path, True)
