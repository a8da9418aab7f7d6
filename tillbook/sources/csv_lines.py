"""Parse numbered CSV records into typed tables, for files that Spark's CSV reader cannot handle.

The exports start with preamble lines, and their column order varies between files. ``records`` is
the output of ``TextLines.records``, which has already removed the preamble.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillbook.functions.csv import cell_at, split_cells
from tillbook.functions.text import ascii_lower, parse_number
from tillbook.operators.relational import parse_or_drop, lookup
from tillbook.operators.running import add_running_aggs_by_position, running_sum
from tillbook.schemas import POSITION_COLUMNS, TEXT
from tillbook.workspace import materialize

UNCLOSED_QUOTE = "unclosed_quote"
CELL_COUNT = "cell_count"


class ParsedCsv(NamedTuple):
    """Valid rows, and malformed records with their raw text and rejection ``reason``."""

    rows: DataFrame
    malformed: DataFrame


def skip_leading_lines(lines: DataFrame, skip_lines: int) -> DataFrame:
    """Drop the first ``skip_lines`` physical lines of each file, and all empty lines."""
    return lines.filter((F.col("row_pos") > skip_lines) & (F.col("line_text") != ""))


def get_complete_records(records: DataFrame) -> DataFrame:
    return records.filter(F.isnull("open_from")).drop("open_from")


def get_unclosed_records(records: DataFrame) -> DataFrame:
    unclosed = records.dropna(subset="open_from")
    return unclosed.select(
        *POSITION_COLUMNS, "line_text", F.lit(UNCLOSED_QUOTE).alias("reason")
    )


def _normalize_header(text: Column | str) -> Column:
    return ascii_lower(F.replace(text, F.lit(" ")))


def _align_to_headers(
    records: DataFrame, header_names: Sequence[str], preamble_lines: int
) -> DataFrame:
    """Reorder each data record's cells to match ``header_names``, as the ``in_order`` column.

    Records whose cell count differs from the header's get error details in ``flaw`` instead.
    """

    def fill_blank_name(name: Column, index: Column) -> Column:
        return F.when(name == "", F.format_string("unnamed_%s", index)).otherwise(name)

    def get_header_index(name: Column) -> Column:
        return (F.array_position("titles", _normalize_header(name)) - 1).cast("int")

    records = get_complete_records(records)
    normalized_names = F.transform(
        split_cells(F.translate(_normalize_header("line_text"), "\r\n", "")),
        fill_blank_name,
    )
    headers = parse_or_drop(
        records.filter(F.col("row_pos") == preamble_lines + 1), titles=normalized_names
    )
    indices = F.transform(F.lit(list(header_names)), get_header_index).alias("places")
    headers = headers.select(
        "source_file", F.size("titles").alias("header_cells"), indices
    )
    body = lookup(
        records.filter(F.col("row_pos") > preamble_lines + 1),
        headers,
        ["source_file"],
        "inner",
    )
    body = parse_or_drop(body, cells=split_cells("line_text"))
    width_matches = F.size("cells") == F.col("header_cells")
    ordered_cells = F.transform("places", lambda index: cell_at("cells", index))
    cell_counts = F.size("cells").alias("cells"), "header_cells"
    error = F.when(
        ~width_matches,
        F.struct("line_text", F.lit(CELL_COUNT).alias("reason"), *cell_counts),
    )
    aligned = parse_or_drop(
        body, in_order=F.when(width_matches, ordered_cells).otherwise(F.array())
    )
    return aligned.select(*POSITION_COLUMNS, "in_order", error.alias("flaw"))


def _split_malformed(parsed: DataFrame, records: DataFrame) -> ParsedCsv:
    invalid = parsed.filter(F.col("flaw").isNotNull()).select(
        *POSITION_COLUMNS, "flaw.*"
    )
    malformed = invalid.unionByName(
        get_unclosed_records(records), allowMissingColumns=True
    )
    return ParsedCsv(parsed.filter(F.col("flaw").isNull()).drop("flaw"), malformed)


def parse_with_header(
    records: DataFrame,
    schema: StructType,
    preamble_lines: int = 0,
    header_aliases: Mapping[str, str] | None = None,
    store: bool = False,
    number: Callable[[Column], Column] = parse_number,
) -> ParsedCsv:
    """Parse the text and numeric columns in ``schema`` using each file's own header.

    Columns are matched by name, or by their entry in ``header_aliases``, ignoring case, spaces and
    line breaks in the header. A column with a blank header is named ``unnamed_`` plus its
    zero-based index. Unknown columns are ignored. Missing columns, empty cells and values rejected
    by the ``number`` parser are null. Fractional values in integer columns are truncated.

    With ``store``, the parsed records are materialized so that both outputs share a single parse.
    """

    def cast_cell(cell: Column, field: StructField) -> Column:
        value = (
            cell if field.dataType == TEXT else number(cell).try_cast(field.dataType)
        )
        return value.alias(field.name)

    header_names = [(header_aliases or {}).get(name, name) for name in schema.names]
    values = [
        cast_cell(F.get("in_order", index), field) for index, field in enumerate(schema)
    ]
    parsed = _align_to_headers(records, header_names, preamble_lines).select(
        *POSITION_COLUMNS, *values, "flaw"
    )
    return _split_malformed(
        materialize(parsed, "parsed-lines") if store else parsed, records
    )


def count_records(records: DataFrame, preamble_lines: int = 0) -> DataFrame:
    """Count the ``n_rows`` and ``n_malformed`` that :func:`parse_with_header` yields per file."""
    width = F.size(split_cells("line_text"))
    position = F.col("row_pos")
    headers = records.filter(position == preamble_lines + 1).select(
        "source_file", width.alias("own")
    )
    data_records = records.filter(
        (position > preamble_lines + 1) & (position == F.nvl("open_from", position))
    )
    body = lookup(data_records, headers, ["source_file"], "inner")
    flagged = body.withColumn("fits", (width == F.col("own")) & F.isnull("open_from"))
    return flagged.groupBy("source_file").agg(
        F.count_if("fits").alias("n_rows"),
        F.count_if(~F.col("fits")).alias("n_malformed"),
    )


def parse_positional(records: DataFrame) -> ParsedCsv:
    """Parse headerless records into the ``cells`` array that the ledger operators expect."""
    rows = get_complete_records(records).select(
        *POSITION_COLUMNS, split_cells("line_text").alias("cells")
    )
    return ParsedCsv(rows, get_unclosed_records(records))


def parse_cells(
    records: DataFrame,
    width: int | None,
    preamble_lines: int,
    header_names: Sequence[str] | None,
) -> ParsedCsv:
    """Parse text ``cells`` by position, or in the order of ``header_names``. Empty cells are null.

    If ``width`` is set, every row is padded or truncated to that many cells.
    """
    if header_names is None:
        csv = parse_positional(records)
    else:
        aligned = _align_to_headers(records, header_names, preamble_lines)
        csv = _split_malformed(aligned.withColumnRenamed("in_order", "cells"), records)
    if width:
        cells = F.array(*(cell_at("cells", index) for index in range(width)))
    else:
        indices = F.sequence(F.lit(0), F.size("cells") - 1)
        cells = F.transform(indices, lambda index: cell_at("cells", index))
    return csv._replace(rows=csv.rows.withColumn("cells", cells))


def number_records(csv: ParsedCsv) -> DataFrame:
    """Return all records with their ``record_no``, ``first_line``, ``cells`` and ``record_status``.

    The status is ``ok``, or the reason the record could not be parsed. The source records of
    ``csv`` should be materialized, because counting them scans their positions a second time.
    """
    all_records = csv.rows.unionByName(
        csv.malformed.select(*POSITION_COLUMNS, "reason"), True
    )
    is_unclosed = F.col("reason").eqNullSafe(UNCLOSED_QUOTE)
    running_counts = {
        "record_no": running_sum(F.lit(1)),
        "open_pieces": running_sum(is_unclosed.cast("int")),
    }
    numbered = add_running_aggs_by_position(
        all_records, ["source_file"], "row_pos", running_counts
    )
    return numbered.filter(F.col("open_pieces") <= 1).select(
        "source_file",
        "record_no",
        F.col("row_pos").alias("first_line"),
        "cells",
        F.coalesce("reason", F.lit("ok")).alias("record_status"),
    )


def cells_to_columns(rows: DataFrame, width: int) -> DataFrame:
    """Expand the first ``width`` cells to text columns ``c0``, ``c1``, etc. Empty ones are null."""
    return rows.select(
        *POSITION_COLUMNS, *(cell_at("cells", i).alias(f"c{i}") for i in range(width))
    )
