"""How a task opens files by itself. It goes through PyArrow, with the executor's credentials."""

from __future__ import annotations

import io
import sys
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import as_column

# Executors get this module's functions with the task, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READ_BYTES = 1 << 20


class StorageError(RuntimeError):
    """Storage failed to deliver a file's bytes, which says nothing about the file itself."""


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified path, and the path within it."""
    scheme, _, rest = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def file_location(root: str, path: Column | str) -> Column:
    """Where tasks find a file: a qualified root, and the path below it."""
    return F.struct(F.lit(root).alias("root"), as_column(path).alias("path")).alias(
        "location"
    )


def get_source_column(files: DataFrame) -> str:
    """The column that leads to the files' content: their very bytes, or else their location."""
    return "file_bytes" if "file_bytes" in files.columns else "location"


class Opener:
    """Turns the values of :func:`source_of` into seekable files that are read piece by piece."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def __call__(self, source: bytes | dict[str, str]) -> BinaryIO:
        if isinstance(source, bytes):
            return io.BytesIO(source)
        if source["root"] not in self._roots:
            self._roots[source["root"]] = open_root(source["root"])
        files, top = self._roots[source["root"]]
        stored = _StoredFile(files.open_input_file(f"{top}/{source['path']}"))
        return io.BufferedReader(stored, _READ_BYTES)


class _StoredFile(io.RawIOBase):
    """Raises :class:`StorageError`, since decoders take any ``OSError`` for damaged content."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()
