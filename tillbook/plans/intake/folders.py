"""Jobs that process an entire landing folder. See ``landed`` for how input files are located."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import null_to_zero
from tillbook.operators.relational import key_ranges
from tillbook.operators.sales import cleaning, repeat
from tillbook.operators.sales.dumps import RECENCY_ORDER, SITE_MONTH_KEY
from tillbook.plans.inputs import RUN_DATE, Tables
from tillbook.plans.intake.landed import (
    list_landed_files,
    list_file_sets,
    restore_landing,
)
from tillbook.plans.intake.site_months import SiteMonthTable
from tillbook.rules import RepeatRules
from tillbook.sources import landing
from tillbook.sources.archives import unzip
from tillbook.sources.csv_lines import (
    get_complete_records,
    count_records,
    skip_leading_lines,
)
from tillbook.sources.files import scan_text
from tillbook.sources.landing import (
    ABSTRACT,
    DETAIL,
    EXPORT_PREAMBLE_LINES,
    SALES_PREAMBLE_LINES,
    STRAY,
)
from tillbook.workspace import resolve_output_root, run_concurrently


def landing_folder_audit(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Return each landed file's kind, status, and valid and malformed record counts."""
    tables = Tables(spark, data_dir)
    text_file_sets = landing.HISTORY, landing.POLICIES, landing.LEDGERS, landing.EXPORTS
    root = landing_dir or restore_landing(tables, *text_file_sets)[0]
    listing = list_landed_files(tables, landing_dir)
    dumps, history, policies, ledgers, exports = run_concurrently(
        spark,
        lambda: unzip(landing.identify_dumps(listing)),
        *(partial(scan_text, spark, root, file_set) for file_set in text_file_sets),
    )
    headerless = get_complete_records(ledgers.records()).union(
        skip_leading_lines(exports.lines, EXPORT_PREAMBLE_LINES)
    )
    counts = [
        count_records(
            dumps.text.union(history).records(SALES_PREAMBLE_LINES),
            SALES_PREAMBLE_LINES,
        ),
        count_records(policies.records()),
        headerless.groupBy("source_file").agg(F.count("*"), F.lit(0)),
    ]
    counts = reduce(DataFrame.union, counts).withColumnRenamed(
        "source_file", "file_path"
    )

    is_readable = F.col("file_kind").isin(DETAIL, ABSTRACT) & F.col("intact")
    version_window = Window.partitionBy(*SITE_MONTH_KEY, "file_kind")
    latest_version = F.max(F.when(is_readable, F.struct(*RECENCY_ORDER))).over(
        version_window
    )
    status = (
        F.when(F.col("file_kind") == STRAY, "ignored")
        .when(
            F.col("file_kind").isin(DETAIL, ABSTRACT) & F.col("intact").isNull(),
            "unreadable",
        )
        .when(F.struct(*RECENCY_ORDER) < latest_version, "superseded")
        .otherwise("current")
    )
    valid_archives = dumps.archives.filter(F.col("defect").isNull())
    valid_archives = valid_archives.select("file_path", F.lit(True).alias("intact"))
    files = landing.identify_files(listing)
    files_with_status = files.join(valid_archives, "file_path", "left").withColumn(
        "file_status", status
    )
    was_read = F.col("file_status").isin("current", "superseded")
    return files_with_status.join(counts, "file_path", "left").select(
        "file_path",
        "site",
        "n_bytes",
        "file_kind",
        "file_status",
        *(
            F.when(was_read, null_to_zero(name)).alias(name)
            for name in ("n_rows", "n_malformed")
        ),
    )


def _take_in(
    table: SiteMonthTable, data_dir: str, landing_dir: str | None, batches: int
) -> DataFrame:
    files = list_file_sets(
        Tables(table.spark, data_dir), landing_dir, landing.DUMPS, landing.HISTORY
    )
    for batch_filter in key_ranges(files, "arrived_at", batches):
        table.take_in(files.filter(batch_filter))
    return table.read()


def monthly_sales_import(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Incrementally load cleaned sales lines from each site-month's top-ranked history file or dump.

    Files are ingested in arrival order, split into ``batches``.
    """
    path = f"{resolve_output_root(spark, output_dir)}/site_sales"
    table = SiteMonthTable(
        spark, path, lambda lines: lines, by_site=True, keep_dropped=True
    )
    lines = cleaning.format_report_lines(
        _take_in(table, data_dir, landing_dir, batches), *SITE_MONTH_KEY
    )
    return lines.withColumnRenamed("report_month", "file_month")


def open_visit_masks(spark: SparkSession, output_dir: str) -> SiteMonthTable:
    """Open the table of monthly visit masks for all stores' customers. Reads need no sales files."""
    return SiteMonthTable(spark, f"{output_dir}/customer_months", repeat.visit_masks)


def customer_month_history(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = RUN_DATE,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    rules: RepeatRules = repeat.DEFAULT_RULES,
    batches: int = 2,
) -> DataFrame:
    """Update each store's monthly visit history and flag who would be a repeat customer in ``month``.

    The table reflects each month's top-ranked history file or dump, so visits found only in a
    superseded file are removed. Files are ingested in arrival order, split into ``batches``.
    """
    visit_table = open_visit_masks(spark, resolve_output_root(spark, output_dir))
    return repeat.build_customer_history(
        _take_in(visit_table, data_dir, landing_dir, batches), month, rules
    )
