"""Jobs that parse the sites' landed files into tables.

When ``landing_dir`` is given, jobs read that directory tree in place. Otherwise, they first restore
the files they need from ``landing_files``, the table that archives the tree.

Quoted fields may span multiple lines. Each record is numbered by its first line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import any_of
from tillbook.operators.ledger.documents import document_summaries
from tillbook.operators.ledger.layouts import Accounts
from tillbook.operators.ledger.segments import segment
from tillbook.operators.ledger.validation import validate_rows
from tillbook.operators.relational import lookup
from tillbook.operators.sales import dumps
from tillbook.plans.inputs import RUN_DATE, Tables
from tillbook.schemas import (
    DETAIL_COLUMNS,
    DUMP_COLUMNS,
    POLICY_COLUMNS,
    POSITION_COLUMNS,
)
from tillbook.sinks.documents import append_documents
from tillbook.sinks.files import restore_files, write_exports
from tillbook.sinks.reports import quarantine
from tillbook.sources import landing
from tillbook.sources.archives import unzip
from tillbook.sources.csv_lines import (
    cells_to_columns,
    skip_leading_lines,
    parse_with_header,
    parse_positional,
)
from tillbook.sources.files import FileSet, scan_text
from tillbook.sources.listing import list_files
from tillbook.sources.records import TextLines
from tillbook.workspace import (
    materialize,
    resolve_output_root,
    run_concurrently,
    make_scratch_path,
)


def restore_landing(tables: Tables, *file_sets: FileSet) -> tuple[str, DataFrame]:
    """Restore archived ``file_sets`` to a scratch directory and return its path and file listing."""
    root = make_scratch_path(tables.spark, "landing")
    path_filters = (file_set.may_hold(F.col("file_path")) for file_set in file_sets)
    return root, restore_files(
        tables["landing_files"].filter(any_of(path_filters)), root
    )


def list_file_sets(tables: Tables, root: str | None, *file_sets: FileSet) -> DataFrame:
    """List the files in ``file_sets`` under ``root``, or restore and list them if it is not given.

    The listing may include a few files outside these sets.
    """
    if root:
        return list_files(tables.spark, root, *file_sets)
    return restore_landing(tables, *file_sets)[1]


def list_landed_files(tables: Tables, root: str | None) -> DataFrame:
    """List all files under ``root``, or in the archive table if it is not given.

    Archived files carry their bytes instead of a location.
    """
    if root:
        return list_files(tables.spark, root)
    return tables["landing_files"].withColumn(
        "n_bytes", F.length("file_bytes").cast("long")
    )


def _read_landed_text(
    spark: SparkSession, data_dir: str, root: str | None, files: FileSet
) -> TextLines:
    return scan_text(
        spark, root or restore_landing(Tables(spark, data_dir), files)[0], files
    )


def scan_report_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    preamble: int = landing.SALES_PREAMBLE_LINES,
) -> DataFrame:
    """Read all sites' monthly history files into one typed table, quarantining malformed lines."""
    records = _read_landed_text(spark, data_dir, landing_dir, landing.HISTORY).records(
        preamble
    )
    csv = parse_with_header(records, DETAIL_COLUMNS, preamble)
    quarantine(csv.malformed, resolve_output_root(spark, output_dir), "history_lines")
    return csv.rows


def scan_master_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read all sites' stocking policy files into one typed table, quarantining malformed lines."""
    records = _read_landed_text(
        spark, data_dir, landing_dir, landing.POLICIES
    ).records()
    csv = parse_with_header(records, POLICY_COLUMNS)
    quarantine(csv.malformed, resolve_output_root(spark, output_dir), "policy_lines")
    return csv.rows


def scan_ledger_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    width: int = 22,
    skip: int = 0,
) -> DataFrame:
    """Read all sites' headerless ledger files as positional string columns with line numbers.

    Records with an unterminated quote are quarantined.
    """
    csv = parse_positional(
        _read_landed_text(spark, data_dir, landing_dir, landing.LEDGERS).records(skip)
    )
    quarantine(csv.malformed, resolve_output_root(spark, output_dir), "ledger_lines")
    return cells_to_columns(csv.rows, width)


def consolidate_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    preamble: int = landing.EXPORT_PREAMBLE_LINES,
) -> DataFrame:
    """Rewrite each register export without its preamble or empty lines; return the written lines."""
    lines = skip_leading_lines(
        _read_landed_text(spark, data_dir, landing_dir, landing.EXPORTS).lines, preamble
    )
    written_lines = write_exports(
        lines, resolve_output_root(spark, output_dir), "exports"
    )
    source_path = F.concat("site", F.lit("/exports/"), "source_stem", F.lit(".csv"))
    return written_lines.select(
        source_path.alias("source_file"), "row_pos", "site", "source_stem", "line_text"
    )


def landed_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    accounts: Accounts = Accounts(),
) -> DataFrame:
    """Convert the sites' purchase ledgers and credit registers directly from their CSV files.

    Appends documents and rejects like the other conversion jobs, and returns one row per document.
    ``source_file`` is the file path prefixed with the layout name.
    """
    tables = Tables(spark, data_dir)
    output_root = resolve_output_root(spark, output_dir)
    root = landing_dir or restore_landing(tables, landing.LEDGERS, landing.EXPORTS)[0]

    def read_ledger_rows(files: FileSet, layout: str, preamble: int = 0) -> DataFrame:
        rows, malformed = parse_positional(
            scan_text(spark, root, files).records(preamble)
        )
        quarantine(malformed, output_root, f"{layout}_lines")
        return rows.withColumn(
            "source_file", F.concat(F.lit(f"{layout}/"), "source_file")
        )

    purchases = read_ledger_rows(landing.LEDGERS, landing.LEDGER_LAYOUT)
    credits = read_ledger_rows(
        landing.EXPORTS, landing.EXPORT_LAYOUT, landing.EXPORT_PREAMBLE_LINES
    )
    rows = materialize(purchases.union(credits), "ledger-rows")
    validated_rows = validate_rows(segment(rows), tables["book_masters"], accounts)
    documents = append_documents(
        materialize(validated_rows, "checked-rows"), rows, output_root, accounts
    )
    return document_summaries(documents)


def scan_zipped_dumps(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the rows of all readable dumps, quarantining corrupt archives and malformed lines."""
    files = list_file_sets(Tables(spark, data_dir), landing_dir, landing.DUMPS)
    text, archives = unzip(landing.identify_dumps(files))
    dump_metadata = archives.select(
        F.col("file_path").alias("source_file"), "dump_kind", "dump_date"
    )
    csv = parse_with_header(
        text.records(landing.SALES_PREAMBLE_LINES),
        DUMP_COLUMNS,
        landing.SALES_PREAMBLE_LINES,
    )
    output_root = resolve_output_root(spark, output_dir)
    run_concurrently(
        spark,
        lambda: quarantine(
            archives.select("file_path", "defect").dropna(), output_root, "dumps"
        ),
        lambda: quarantine(csv.malformed, output_root, "dump_lines"),
    )
    enriched_rows = lookup(csv.rows, dump_metadata, ["source_file"])
    return enriched_rows.select(
        *POSITION_COLUMNS, "dump_kind", "dump_date", *DUMP_COLUMNS.names
    )


def scan_dated_drop(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    landing_dir: str | None = None,
) -> DataFrame:
    """List each site's detail and abstract dumps for ``run_date``, flagging missing or unreadable ones."""
    return dumps.drop_status(
        list_landed_files(Tables(spark, data_dir), landing_dir), run_date
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Return the bills added, changed or removed between consecutive detail dumps."""
    files = list_file_sets(Tables(spark, data_dir), landing_dir, landing.DUMPS)
    detail_dumps = landing.identify_dumps(files).filter(
        F.col("dump_kind") == landing.DETAIL
    )
    text, archives = unzip(detail_dumps)
    csv = parse_with_header(
        text.records(landing.SALES_PREAMBLE_LINES),
        DETAIL_COLUMNS,
        landing.SALES_PREAMBLE_LINES,
    )
    return dumps.diff_snapshots(archives.filter("chosen"), csv.rows)
