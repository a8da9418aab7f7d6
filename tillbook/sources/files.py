"""Discover and read sets of files in a folder tree using Spark's built-in file sources."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillbook import storage
from tillbook.functions.measures import null_to_zero
from tillbook.functions.text import any_of, unescape_path
from tillbook.operators.relational import parse_or_drop, lookup
from tillbook.sources.access import file_location
from tillbook.sources.records import TextLines, materialize_text
from tillbook.sources.tables import BATCH_BYTES
from tillbook.workspace import materialize

_SCHEME_AND_HOST = r"\A[^:/]+:(?://[^/]*)?"
_BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"

# Spark ignores names that start with a dot or an underscore, and cannot open names with a colon.
# Restored files escape these with private-use characters, which are decoded on read.
_PATH_CHAR_ESCAPES = {".": "\uf02e", "_": "\uf05f", ":": "\uf03a"}


@dataclass(frozen=True)
class FileSet:
    """The files matching the glob ``names`` in the folders matching ``folders``, under a root.

    ``nested`` includes subfolders recursively. As usual in Spark, names that start with a dot or an
    underscore are hidden, and empty files are skipped.
    """

    folders: str
    names: str = "*"
    nested: bool = False

    def may_hold(self, path: Column) -> Column:
        """Build a cheap prefilter that matches every path in the set, with some false positives."""
        patterns = _expand_braces(f"{self.folders}/*{self.names}")
        return any_of(
            path.like(re.sub(r"\*|\[.*?\]", "%", pattern)) for pattern in patterns
        )


def _expand_braces(glob: str) -> list[str]:
    """Expand a glob's brace alternatives into one pattern per combination."""
    segments = re.split(r"\{(.*?)\}", glob)
    alternatives = (
        segment.split(",") if i % 2 else [segment] for i, segment in enumerate(segments)
    )
    return list(map("".join, product(*alternatives)))


def encode_path(path: Column | str) -> Column:
    """Escape a path to make it readable by Spark and to prevent ``..`` path traversal."""
    for character, replacement in _PATH_CHAR_ESCAPES.items():
        lookbehind = "" if character == ":" else "(?<![^/])"
        path = F.regexp_replace(path, f"{lookbehind}[{character}]", replacement)
    return path


def decode_path(path: Column | str) -> Column:
    """Reverse the escaping applied by :func:`encode_path`."""
    return F.translate(
        path, "".join(_PATH_CHAR_ESCAPES.values()), "".join(_PATH_CHAR_ESCAPES)
    )


def require_existing_root(spark: SparkSession, root: str) -> str:
    """Return the qualified ``root``. Raise if it is missing, so a typo is not read as empty."""
    root = storage.qualify_path(spark, root)
    if not storage.exists(spark, root):
        raise FileNotFoundError(root)
    return root


def _load_with_location(
    reader: DataFrameReader | DataStreamReader, folders: str | list[str], files: FileSet
) -> DataFrame:
    contents = reader.options(
        recursiveFileLookup=True, pathGlobFilter=files.names
    ).load(folders)
    return contents.withColumn("location", F.col("_metadata.file_path"))


def _load(
    spark: SparkSession, reader: DataFrameReader, root: str, files: FileSet
) -> DataFrame:
    """Load file contents with their ``location``. The result is empty if no folder matches."""
    folder_glob = f"{root}/{files.folders}"
    return _load_with_location(
        reader,
        [folder_glob] if storage.count_matches(spark, folder_glob) else [],
        files,
    )


def _relative_path(root: str) -> Column:
    depth = re.sub(_SCHEME_AND_HOST, "", root).rstrip("/").count("/")
    root_pattern = rf"{_SCHEME_AND_HOST}(?:/[^/]+){{{depth}}}/"
    return unescape_path(F.regexp_replace("location", root_pattern, ""))


def _with_relative_path(
    df: DataFrame, root: str, files: FileSet, column_name: str
) -> DataFrame:
    """Add the root-relative path as ``column_name``, and drop files nested too deep for the set."""
    path = decode_path(_relative_path(root))
    in_set = F.lit(files.nested) | (
        F.size(F.split(path, "/")) == files.folders.count("/") + 2
    )
    return parse_or_drop(df, **{column_name: F.when(in_set, path)})


def stream_files(
    spark: SparkSession, root: str, files: FileSet, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the ``file_path``, ``arrived_at`` and ``location`` of new files without opening them.

    Each file is emitted only once, so it must be created atomically.
    """
    root = require_existing_root(spark, root)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE)
    reader = reader.option("maxBytesPerTrigger", batch_bytes)
    new_files = _with_relative_path(
        _load_with_location(reader, f"{root}/{files.folders}", files),
        root,
        files,
        "file_path",
    )
    arrived_at = F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at")
    return new_files.select(
        "file_path", arrived_at, file_location(root, _relative_path(root))
    )


def scan_text(spark: SparkSession, root: str, files: FileSet) -> TextLines:
    """The numbered lines of a set of files, each named by its path below the root.

    Large files are read in splits by many tasks. Each task counts its own lines, and a line's
    number is its place in its split plus the lines of the splits before. The lines are stored in
    between, so that counting and numbering see the same splits whatever happens to executors.
    A file's leading byte-order mark is removed.

    The numbered text parts that Spark wrote into a folder are read as one file of its name.
    """
    root = require_existing_root(spark, root)
    reader = spark.read.format("text").option("lineSep", "\n")
    lines = _load(spark, reader, root, files).select(
        "location",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    lines, has_open_quotes = materialize_text(lines, "line_text")

    split_stats = lines.groupBy("location", "split").agg(
        F.count("*").alias("n_lines"),
        F.min("serial").alias("first_serial"),
        F.max(F.when(F.col("is_open"), F.col("serial"))).alias("last_open"),
    )
    logical_file = F.regexp_replace("source_file", r"/part-[0-9]+-[^/]*\.txt\z", "")
    splits = _with_relative_path(split_stats, root, files, "source_file").withColumn(
        "source_file", logical_file
    )
    preceding_window = (
        Window.partitionBy("source_file")
        .orderBy(F.length("location"), "location", "split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_offset = (
        null_to_zero(F.sum("n_lines").over(preceding_window))
        - F.col("first_serial")
        + 1
    )
    splits = splits.select(
        "location", "split", "source_file", line_offset.alias("shift"), "last_open"
    )
    splits = splits.withColumn("last_open", F.col("last_open") + F.col("shift"))
    if has_open_quotes:
        splits = materialize(splits, "splits")
    offsets = splits.drop("last_open")
    numbered = lookup(lines, offsets, ["location", "split"], "inner").select(
        "source_file", (F.col("serial") + F.col("shift")).alias("row_pos"), "line_text"
    )
    return TextLines(numbered, has_open_quotes, splits)
