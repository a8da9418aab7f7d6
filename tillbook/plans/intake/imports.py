"""Import CSV exports into a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import storage
from tillbook.operators.relational import lookup
from tillbook.operators.running import (
    add_running_aggs_by_order,
    add_running_aggs_by_position,
    running_sum,
)
from tillbook.plans.inputs import Tables
from tillbook.schemas import LONG, POSITION_COLUMNS, TABLE_SCHEMAS, TEXT, make_schema
from tillbook.sinks.reports import quarantine
from tillbook.sinks.stored_table import append_new, read_appended
from tillbook.sources.csv_lines import number_records, parse_cells
from tillbook.sources.exports import CSV_FILES, PREAMBLE_LINES, read_exports
from tillbook.sources.files import require_existing_root, scan_text
from tillbook.sources.tables import table_path
from tillbook.workspace import materialize, run_concurrently, short_lived_scratch

# Imported name lists also record each entry's source file and row number.
_IMPORTED_NAMES = StructType(
    [*TABLE_SCHEMAS["book_masters"], *make_schema(source_file=TEXT, row_no=LONG)]
)


def import_table(
    tables: Tables,
    table: str,
    csv_dir: str,
    exported_on: date | None = None,
    preamble: int | None = None,
) -> DataFrame:
    """Import a directory of CSV exports into an input table, creating the table if needed.

    Re-importing a file does not create duplicates. Sales and ledger tables append only new files.
    A register sheet or stock report overwrites the rows previously imported under its file name.
    A name list is appended after the last entry unless it is unchanged since its last import; name
    lists carry no export date, so they require ``exported_on``. All other tables are snapshots and
    must not already exist. Malformed records are appended to the data directory's quarantine.
    """
    if table == "book_masters" and exported_on is None:
        raise ValueError("the name lists need the date on which they were exported")
    spark = tables.spark
    path = table_path(tables.data_dir, table)
    columns = TABLE_SCHEMAS[table].names
    with short_lived_scratch(spark):
        rows, malformed = read_exports(spark, csv_dir, table, preamble)
        quarantine_path = f"{tables.data_dir}/quarantine/{table}_lines"
        append_new(malformed, quarantine_path, [*POSITION_COLUMNS, "line_text"])
        if table == "book_masters":
            _append_name_lists(rows.withColumn("exported_on", F.lit(exported_on)), path)
        elif table in ("voucher_sheets", "batch_stock"):
            _overwrite_file_partitions(rows, path)
        elif "source_file" in columns:
            imported_files = read_appended(
                spark, path, make_schema(source_file=TEXT)
            ).distinct()
            new_rows = lookup(rows, imported_files, ["source_file"], "left_anti")
            new_rows.select(*columns).write.parquet(path, mode="append")
        else:
            rows.select(*columns).write.parquet(path)
    return tables[table]


def _overwrite_file_partitions(df: DataFrame, path: str) -> None:
    if storage.count_matches(df.sparkSession, f"{path}/*.parquet"):
        raise FileExistsError(
            f"{path} is not divided by file; import into a new data folder"
        )
    keyed_df = df.withColumn("file_key", F.md5("source_file"))
    writer = keyed_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy="file_key")


def _with_row_numbers(df: DataFrame) -> DataFrame:
    return add_running_aggs_by_position(
        df, ["source_file"], "row_pos", {"row_no": running_sum(F.lit(1))}
    )


def _append_name_lists(entries: DataFrame, path: str) -> None:
    entries = materialize(_with_row_numbers(entries), "entries")
    existing_entries = read_appended(entries.sparkSession, path, _IMPORTED_NAMES)
    row_hash = F.xxhash64(F.to_json(F.struct("row_no", "entry_name", "entry_value")))
    checksum = F.sum(row_hash.cast("decimal(20,0)")).alias("content")
    import_checksums = existing_entries.groupBy(
        "source_file", F.expr("entry_no - row_no AS start")
    ).agg(checksum)
    latest_checksums = import_checksums.groupBy("source_file").agg(
        F.max_by("content", "start")
    )
    changed_files = (
        entries.groupBy("source_file").agg(checksum).subtract(latest_checksums)
    )
    changed_entries = lookup(entries, changed_files, ["source_file"], "left_semi")

    max_entry_no = existing_entries.agg(F.max("entry_no")).first()[0] or 0
    new_entries = add_running_aggs_by_order(
        changed_entries, [], POSITION_COLUMNS, {"entry_no": running_sum(F.lit(1))}
    )
    new_entries = new_entries.withColumn("entry_no", F.col("entry_no") + max_entry_no)
    new_entries.select(*_IMPORTED_NAMES.names).write.parquet(path, mode="append")


def import_back_office(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    exported_on: date,
    register_preamble: int = PREAMBLE_LINES["voucher_sheets"],
    stock_preamble: int = PREAMBLE_LINES["batch_stock"],
) -> DataFrame:
    """Import back-office name lists, register sheets and stock reports, and return their union.

    Files are read recursively from ``names/<kind>``, ``register`` and ``stock`` in ``csv_dir`` into
    ``book_masters``, ``voucher_sheets`` and ``batch_stock``. Missing subdirectories are skipped.
    """
    tables = Tables(spark, data_dir)
    csv_dir = require_existing_root(spark, csv_dir)
    sources = {
        f"{csv_dir}/names": ("book_masters", 0),
        f"{csv_dir}/register": ("voucher_sheets", register_preamble),
        f"{csv_dir}/stock": ("batch_stock", stock_preamble),
    }
    import_tasks = (
        partial(import_table, tables, table, folder, exported_on, preamble)
        for folder, (table, preamble) in sources.items()
        if storage.exists(spark, folder)
    )
    run_concurrently(spark, *import_tasks)
    return read_back_office(spark, data_dir)


def read_back_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three back-office tables, keyed by ``file_kind``, ``origin`` and ``row_no``."""

    def read_table(
        table: str, file_kind: str, schema: StructType | None = None
    ) -> DataFrame:
        df = read_appended(
            spark, table_path(data_dir, table), schema or TABLE_SCHEMAS[table]
        )
        return df.select(F.lit(file_kind).alias("file_kind"), "*")

    names = read_table("book_masters", "names", _IMPORTED_NAMES).select(
        "file_kind",
        F.col("master_kind").alias("origin"),
        "row_no",
        "entry_name",
        "entry_value",
    )
    sheets = _with_row_numbers(read_table("voucher_sheets", "register"))
    sheets = sheets.withColumnRenamed("source_file", "origin")
    dfs = (
        names,
        sheets.drop("row_pos", "unnamed_2", "unnamed_3"),
        read_table("batch_stock", "stock"),
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    width: int | None = None,
    preamble: int = 0,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Read all CSV files under a directory as numbered records, allowing multiline cells.

    The first ``preamble`` lines of each file are skipped. If ``header`` is given, the next record
    is the header row and only the listed columns are selected. Cell lists are padded or truncated
    to ``width``. A record that does not match its header or has an unterminated quote has no
    cells, and its raw text is quarantined.
    """
    # Materialize to avoid rescanning and reassembling the lines each time the records are used.
    records = materialize(
        scan_text(spark, csv_dir, CSV_FILES).records(preamble), "whole-records"
    )
    csv = parse_cells(records, width, preamble, header)
    csv = csv._replace(malformed=materialize(csv.malformed, "malformed"))
    quarantine_task = partial(quarantine, csv.malformed, output_dir, "records")
    return run_concurrently(spark, partial(number_records, csv), quarantine_task)[0]
