"""List a folder tree and read the listed files, both on the executors.

A listing is a DataFrame, so jobs can select from any number of files with joins and filters, and
open only those selected. The file list is never collected to the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from functools import reduce
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.functions.text import any_of
from tillbook.operators.relational import lookup, repartition_across_cores
from tillbook.sources.access import Opener, file_location, open_root
from tillbook.sources.files import FileSet, require_existing_root, decode_path
from tillbook.sources.records import TextLines, materialize_text
from tillbook.workspace import materialize

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 64 << 10
SPLIT_BYTES = 64 << 20

# Composite key that identifies a file version. It changes whenever the file does.
FILE_VERSION_COLUMNS = ["file_path", "arrived_at", "n_bytes"]

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "n_bytes": pa.int64(), "modified": pa.int64()}
)
BLOCK_FIELDS = {"file_path": pa.string(), "first_pos": pa.int64(), "text": pa.string()}
_SPLIT_BLOCK_SCHEMA = pa.schema(
    {**BLOCK_FIELDS, "n_lines": pa.int64(), "split": pa.int64()}
)


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, batch_size: int = 64
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(batch, schema) for batch in batched(rows, batch_size)
    )


def list_files(spark: SparkSession, root: str, *file_sets: FileSet) -> DataFrame:
    """List each file's root-relative ``file_path``, ``arrived_at``, ``n_bytes`` and ``location``.

    Hidden and empty files are included. The tree is traversed breadth first, with each level's
    folders distributed across all cores. If ``file_sets`` are given, only their folders are listed.
    """
    root = require_existing_root(spark, root)
    folder_filters = [
        (file_set.folders.split("/"), file_set.nested) for file_set in file_sets
    ] or [([], True)]

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        filesystem, root_path = open_root(root)
        for folder in (
            folder for batch in batches for folder in batch["path"].to_pylist()
        ):
            for entry in filesystem.get_file_info(
                fs.FileSelector(f"{root_path}/{folder}", True)
            ):
                path = folder + entry.base_name
                if entry.is_file:
                    yield {
                        "path": path,
                        "n_bytes": entry.size,
                        "modified": entry.mtime_ns // 1000,
                    }
                elif entry.type == fs.FileType.Directory and _matches_folder_prefix(
                    path, folder_filters
                ):
                    yield {"path": f"{path}/"}

    def list_children(folders: DataFrame) -> DataFrame:
        entries = folders.mapInArrow(
            lambda batches: to_record_batches(
                iter_entries(batches), _ENTRY_SCHEMA, 4096
            ),
            from_arrow_schema(_ENTRY_SCHEMA),
        )
        return materialize(entries, "listing")

    levels = [
        list_children(spark.range(1, numPartitions=1).select(F.lit("").alias("path")))
    ]
    while not (folders := levels[-1].where(F.isnull("n_bytes"))).isEmpty():
        levels.append(list_children(repartition_across_cores(folders, "path")))
    file_entries = reduce(DataFrame.union, levels).dropna(subset="n_bytes")
    listing = file_entries.select(
        decode_path("path").alias("file_path"),
        F.timestamp_micros("modified").cast("timestamp_ntz").alias("arrived_at"),
        "n_bytes",
        file_location(root, "path"),
    )
    path_filters = [file_set.may_hold(F.col("file_path")) for file_set in file_sets]
    return listing.where(any_of(path_filters)) if path_filters else listing


def _matches_folder_prefix(
    folder: str, folder_filters: Sequence[tuple[list[str], bool]]
) -> bool:
    segments = folder.split("/")
    return any(
        all(map(fnmatchcase, segments, patterns))
        and (nested or len(segments) <= len(patterns))
        for patterns, nested in folder_filters
    )


def read_text_blocks(
    stream: BinaryIO,
    block_bytes: int,
    remaining_bytes: float = math.inf,
    at_file_start: bool = True,
) -> Iterator[dict]:
    """Yield blocks of the lines that start within the next ``remaining_bytes``, numbered from 1."""
    position = 1
    while remaining_bytes > 0 and (
        block := stream.read(min(block_bytes, remaining_bytes))
    ):
        block += b"" if block.endswith(b"\n") else stream.readline()
        text = block.decode(
            "utf-8-sig" if at_file_start and position == 1 else "utf-8", "replace"
        )
        text = text.removesuffix("\n")
        n_lines = text.count("\n") + 1
        yield {"first_pos": position, "n_lines": n_lines, "text": text}
        position = position + n_lines
        remaining_bytes = remaining_bytes - len(block)


def read_text(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> TextLines:
    """Read the listed files as numbered lines. Large files are read in parallel by byte range."""

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        open_file = Opener()
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_file(row["location"]) as stream:
                if start := row["split"]:
                    stream.seek(start - 1)
                    stream.readline(split_bytes + 1)
                remaining_bytes = start + split_bytes - stream.tell()
                yield from (
                    row | block
                    for block in read_text_blocks(
                        stream, BLOCK_BYTES, remaining_bytes, not start
                    )
                )

    split_starts = F.explode(F.sequence(F.lit(0), "n_bytes", F.lit(split_bytes))).alias(
        "split"
    )
    splits = repartition_across_cores(
        files.select("file_path", "location", split_starts), "file_path", "split"
    )
    blocks = splits.mapInArrow(
        lambda batches: to_record_batches(read_splits(batches), _SPLIT_BLOCK_SCHEMA),
        from_arrow_schema(_SPLIT_BLOCK_SCHEMA),
    )
    materialized, has_open_quotes = materialize_text(blocks, "text")
    split_line_count = F.sum("n_lines")
    line_offset = (
        F.sum(split_line_count).over(Window.partitionBy("file_path").orderBy("split"))
        - split_line_count
    )
    offsets = materialized.groupBy("file_path", "split").agg(
        line_offset.alias("before")
    )
    with_offsets = lookup(materialized, offsets, ["file_path", "split"], "inner")
    numbered = with_offsets.withColumn(
        "first_pos", F.col("first_pos") + F.col("before")
    )
    return TextLines.of_blocks(numbered, has_open_quotes)
