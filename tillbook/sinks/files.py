"""Writers that produce a directory tree of plain files."""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import storage
from tillbook.functions.text import (
    BYTE_ORDER_MARK,
    file_stem,
    first_folder,
    unescape_path,
)
from tillbook.operators.relational import is_first_in_partition, lookup
from tillbook.sources.access import file_location, open_root
from tillbook.sources.files import FileSet, encode_path, scan_text
from tillbook.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def restore_files(files: DataFrame, root: str) -> DataFrame:
    """Write rows of ``file_path`` and ``file_bytes`` as a directory tree on shared storage.

    Each task writes its own files, and writes are idempotent, so task retries are safe.
    Returns the input rows with ``file_bytes`` replaced by ``n_bytes`` and ``location``.
    """
    root = storage.qualify_path(files.sparkSession, root)
    storage.make_folder(files.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_root(root)
        for batch in batches:
            for path, content in zip(
                batch["location"].field("path"), batch["file_bytes"]
            ):
                output_path = f"{base_path}/{path.as_py()}"
                filesystem.create_dir(posixpath.dirname(output_path))
                with filesystem.open_output_stream(
                    output_path, compression=None
                ) as output:
                    output.write(content.as_buffer())
            yield batch.drop_columns("file_bytes")

    size = F.length("file_bytes").cast("long").alias("n_bytes")
    with_location = files.select(
        "*", size, file_location(root, encode_path("file_path"))
    )
    return materialize(
        with_location.mapInArrow(
            write_partition, with_location.drop("file_bytes").schema
        ),
        "restored",
    )


def write_exports(lines: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite ``<output_dir>/<name>`` with text lines partitioned by site and file stem.

    A large file is split across tasks into numbered part files that preserve line order. The line
    separator is CRLF, so a trailing carriage return in the data is preserved. Reads back and
    returns the lines, numbered from 1 within each partition directory.
    """
    partition_columns = ["site", "source_stem"]
    first_positions = lines.groupBy("source_file").agg(
        F.min("row_pos").alias("first_pos")
    )
    enriched = lookup(lines, first_positions, ["source_file"]).withColumns(
        {"site": first_folder("source_file"), "source_stem": file_stem("source_file")}
    )
    sort_columns = [*partition_columns, "row_pos"]
    sorted_lines = enriched.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    # Readers strip a part file's leading BOM, so prepend an extra one if the data starts with one.
    is_file_start = is_first_in_partition() | (F.col("row_pos") == F.col("first_pos"))
    bom = F.when(
        is_file_start & F.col("line_text").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    path = f"{output_dir}/{name}"
    writer = sorted_lines.select(
        *partition_columns, F.concat_ws("", bom, "line_text")
    ).write.mode("overwrite")
    writer.option("maxRecordsPerFile", 0).partitionBy(partition_columns).text(
        path, lineSep="\r\n"
    )

    written = scan_text(
        lines.sparkSession, path, FileSet("site=*/source_stem=*", "part-*")
    ).lines
    partition_values = {
        column: unescape_path(F.regexp_extract("source_file", f"{column}=([^/]*)", 1))
        for column in partition_columns
    }
    return written.withColumns(partition_values).select(
        *partition_columns, "row_pos", "line_text"
    )
