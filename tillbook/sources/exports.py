"""Read the input tables from the CSV exports of the POS, inventory and accounting systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.csv import cell_at, split_cells
from tillbook.functions.dates import parse_date
from tillbook.functions.text import first_folder, matches, parse_number
from tillbook.operators.ledger.masters import TAX_TYPE
from tillbook.operators.relational import parse_or_drop
from tillbook.schemas import DATE, POSITION_COLUMNS, TABLE_SCHEMAS, TEXT, make_schema
from tillbook.sources.csv_lines import (
    CELL_COUNT,
    ParsedCsv,
    get_complete_records,
    parse_with_header,
    parse_positional,
    get_unclosed_records,
)
from tillbook.sources.files import FileSet, scan_text
from tillbook.sources.landing import SALES_PREAMBLE_LINES

# Number of preamble lines before the header. The other exports have none.
PREAMBLE_LINES = {
    "sales_detail": SALES_PREAMBLE_LINES,
    "sales_abstract": SALES_PREAMBLE_LINES,
    "batch_stock": SALES_PREAMBLE_LINES,
    "voucher_sheets": 3,
}
# Maps column names to normalized export headers (lowercase, no spaces) where the two differ.
HEADER_ALIASES = {
    "productclass": "class",
    "vch_date": "date",
    "vch_type": "vchtype",
    "vch_no": "vchno.",
}

EXPORTED_TABLES = tuple(
    name for name in TABLE_SCHEMAS if name not in ("landing_files", "posting_log")
)
CSV_FILES = FileSet(".", "{*.csv,part-*.txt}", nested=True)


def read_exports(
    spark: SparkSession, folder: str, table_name: str, preamble_lines: int | None = None
) -> ParsedCsv:
    """Recursively read the CSV files under ``folder`` as input table rows, with their positions.

    Ledgers must be in subfolders named after their layouts, and accounting master lists in
    subfolders named after their kinds. Product lists and the stocking policy depend on line order,
    so each should be a single file. A folder written by ``consolidate_exports`` counts as one CSV
    file.
    """
    preamble_lines = (
        PREAMBLE_LINES.get(table_name, 0) if preamble_lines is None else preamble_lines
    )
    records = scan_text(spark, folder, CSV_FILES).records(preamble_lines)
    if table_name == "ledger_rows":
        return parse_positional(records)
    if table_name == "book_masters":
        return _parse_name_lists(records)
    return _parse_table_with_header(records, table_name, preamble_lines)


def _parse_wide_decimal(cell: Column) -> Column:
    return F.when(
        matches(cell, r"-?[0-9]+(?:\.[0-9]{1,2})?"), cell.try_cast("decimal(38,2)")
    )


def _parse_table_with_header(
    records: DataFrame, table_name: str, preamble_lines: int
) -> ParsedCsv:
    """Parse an export that has a header row into the table's schema.

    Very long numbers are invalid in POS exports. Elsewhere they only have to fit the column type.
    """
    column_types = {
        field.name: field.dataType
        for field in TABLE_SCHEMAS[table_name]
        if field.name not in POSITION_COLUMNS
    }
    date_columns = {
        name: F.coalesce(F.col(name).try_cast("date"), parse_date(name, "d-MMM-yy"))
        for name, data_type in column_types.items()
        if data_type == DATE
    }
    schema = make_schema(**column_types | dict.fromkeys(date_columns, TEXT))
    number_parser = (
        parse_number
        if table_name in ("sales_detail", "sales_abstract")
        else _parse_wide_decimal
    )
    csv = parse_with_header(
        records, schema, preamble_lines, HEADER_ALIASES, number=number_parser
    )
    return csv._replace(rows=csv.rows.withColumns(date_columns))


def _parse_name_lists(records: DataFrame) -> ParsedCsv:
    """Parse master list records as (id, name), or as (name, id) for tax registrations."""
    master_kind = first_folder("source_file")
    reason = F.when(master_kind.isNull(), "no_kind").when(
        F.size("cells") < 2, CELL_COUNT
    )
    rows = parse_or_drop(get_complete_records(records), cells=split_cells("line_text"))
    name_index = (master_kind != TAX_TYPE).cast("int")
    entries = rows.filter(reason.isNull()).select(
        *POSITION_COLUMNS,
        master_kind.alias("master_kind"),
        cell_at("cells", name_index).alias("entry_name"),
        cell_at("cells", 1 - name_index).alias("entry_value"),
    )
    invalid = rows.filter(reason.isNotNull()).select(
        *POSITION_COLUMNS, "line_text", reason
    )
    return ParsedCsv(entries, get_unclosed_records(records).union(invalid))
