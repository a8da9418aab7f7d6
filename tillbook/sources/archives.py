"""Read zipped CSV files on the executors.

ZIP files are not splittable, so each archive is decompressed by a single task. The task seeks to
the member and streams its text in line-aligned blocks, so memory use is independent of archive
size. Lines are split and parsed in the JVM by downstream tasks.

Each archive is a row with a ``file_path`` and either a listing's ``location`` or ``file_bytes``.
"""

from __future__ import annotations

import sys
import zipfile
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tillbook.operators.relational import lookup, repartition_across_cores
from tillbook.sources.access import Opener, StorageError, get_source_column
from tillbook.sources.listing import (
    BLOCK_FIELDS,
    BLOCK_BYTES,
    to_record_batches,
    read_text_blocks,
)
from tillbook.sources.records import TextLines, materialize_text

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCAN_SCHEMA = pa.schema(
    {**BLOCK_FIELDS, "archive": pa.int64(), "defect": pa.string(), "chosen": pa.bool_()}
)


class UnzipResult(NamedTuple):
    """The text of the ``chosen`` archives, and every archive with its ``defect`` if any."""

    text: TextLines
    archives: DataFrame


def inflate(file: BinaryIO, block_bytes: int = BLOCK_BYTES) -> Iterator[dict]:
    """Yield line-aligned blocks, then a ``defect`` row if the file is not a valid ZIP of one CSV.

    The checksum is only verified at the end, and corruption can raise many exception types.
    """
    try:
        with file, zipfile.ZipFile(file) as archive:
            members = [member for member in archive.infolist() if not member.is_dir()]
            if len(members) != 1 or not members[0].filename.lower().endswith(".csv"):
                raise zipfile.BadZipFile("expected exactly one CSV file")
            with archive.open(members[0]) as member:
                yield from read_text_blocks(member, block_bytes)
    except (MemoryError, StorageError):
        raise
    except Exception as error:
        yield {"defect": f"{type(error).__name__}: {error}"}


def with_defects(archives: DataFrame) -> DataFrame:
    """Add a ``defect`` column with each archive's error message, or null if it is readable."""

    def find_defects(sources: pa.Array) -> pa.Array:
        files = map(Opener(), (source.as_py() for source in sources))
        defects_per_file = (
            (row["defect"] for row in inflate(file) if "defect" in row)
            for file in files
        )
        return pa.array(
            [next(defects, None) for defects in defects_per_file], pa.string()
        )

    defect_udf = F.arrow_udf(find_defects, "string")
    return repartition_across_cores(archives, "file_path").withColumn(
        "defect", defect_udf(get_source_column(archives))
    )


def unzip(
    archives: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    *,
    one_per: Sequence[str] = ("file_path",),
    rank: Sequence[str] = (),
    wanted: Column | bool = True,
) -> UnzipResult:
    """Validate all archives and read one per ``one_per`` group, decompressing each only once.

    The readable archive with the highest ``rank`` among those matching ``wanted`` is selected. By
    default each archive is its own group, so all readable archives are read.
    """
    source_col = get_source_column(archives)
    group_key = F.to_json(
        F.struct(*one_per, F.when(~F.lit(wanted), F.col("file_path")))
    )
    grouped = archives.withColumns({"rivals": group_key, "wanted": F.lit(wanted)})
    ranked = repartition_across_cores(grouped, "rivals").sortWithinPartitions(
        "rivals", *map(F.desc, rank)
    )
    ranked = ranked.select(
        F.monotonically_increasing_id().alias("archive"),
        F.struct(*archives.drop(source_col).columns).alias("about"),
        "rivals",
        "wanted",
        source_col,
    )
    schema = (
        from_arrow_schema(_SCAN_SCHEMA)
        .add("about", ranked.schema["about"].dataType)
        .toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        open_file, resolved_group = Opener(), None
        for cells in (cells for batch in batches for cells in zip(*batch.columns)):
            archive_id, metadata, group, is_eligible, source = (
                cell.as_py() for cell in cells
            )
            id_fields = {"archive": archive_id, "file_path": metadata["file_path"]}
            status = {
                "about": metadata,
                "chosen": is_eligible and group != resolved_group,
            }
            for row in inflate(open_file(source), block_bytes):
                if "defect" in row:
                    status |= row | {"chosen": False}
                elif status["chosen"]:
                    yield id_fields | row
            resolved_group = group if status["chosen"] else resolved_group
            yield id_fields | status

    scanned = ranked.mapInArrow(
        lambda batches: to_record_batches(scan_archives(batches), arrow_schema), schema
    )
    scanned, has_open_quotes = materialize_text(
        repartition_across_cores(scanned, "file_path", "first_pos"), "text"
    )
    invalid_ids = scanned.dropna(subset="defect").select("archive")
    valid_rows = lookup(scanned, invalid_ids, ["archive"], "left_anti")
    statuses = scanned.where(F.isnull("first_pos")).select(
        "about.*", "defect", "chosen"
    )
    return UnzipResult(TextLines.of_blocks(valid_rows, has_open_quotes), statuses)
