"""Jobs that build and maintain the stored sales tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import storage
from tillbook.functions.dates import among, truncate_to_month, truncate_date
from tillbook.operators.relational import key_ranges
from tillbook.operators.sales import cleaning, trends
from tillbook.periods import Period, report_month
from tillbook.plans.inputs import FACT_TABLE, HEADER_TABLE, RUN_DATE, Tables
from tillbook.rules import StoreRules
from tillbook.sinks.reports import (
    publish_month,
    publish_months,
    list_published_months,
    quarantine,
    read_published,
)
from tillbook.sinks.stored_table import MergedTable
from tillbook.sources.buckets import read_bucketed, write_bucketed
from tillbook.sources.tables import read_table, table_path
from tillbook.workspace import resolve_output_root, run_concurrently


def clean_sales_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    stores: StoreRules = StoreRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write valid bill lines to the fact table, partitioned by month, and quarantine the rest.

    Set ``output_dir`` to ``data_dir`` to make all subsequent reports read that table. Exports are
    monthly, so each task writes to only a few partitions and no shuffle is needed.
    """
    raw_lines = read_table(spark, data_dir, "sales_detail", verify=True)
    lines = cleaning.clean_lines(raw_lines, stores=stores)
    output = resolve_output_root(spark, output_dir)
    path = table_path(output, FACT_TABLE)
    marker = Tables(spark, data_dir).exports_marker()
    run_concurrently(
        spark,
        lambda: lines.write.parquet(path, mode="overwrite", partitionBy="month"),
        lambda: quarantine(
            cleaning.get_rejected_lines(raw_lines, stores), output, "sales_detail"
        ),
    )
    storage.touch(spark, f"{path}/{marker}")
    return cleaning.format_report_lines(spark.read.schema(lines.schema).parquet(path))


def clean_bill_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate headers, keeping the first valid header of each sale bill."""
    return cleaning.deduplicate_headers(Tables(spark, data_dir).headers())


def bucket_bills(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write cleaned lines and headers bucketed by bill key; return sale lines joined to headers.

    Set ``output_dir`` to ``data_dir`` so that subsequent reports join the two without a shuffle.
    A single-month report reads each bucket in one task, so choose about one bucket per 500 MB of
    a month's lines. ``buckets`` defaults to the number of shuffle partitions.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_root(spark, output_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = cleaning.clean_lines(
        read_table(spark, data_dir, "sales_detail", verify=True)
    )
    headers = cleaning.filter_valid_headers(
        read_table(spark, data_dir, "sales_abstract", verify=True)
    )

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        path = table_path(output, name)
        marker = tables.exports_marker(name)
        write_bucketed(df, path, "month", cleaning.BILL_KEY, buckets)
        storage.touch(spark, f"{path}/{marker}")
        return read_bucketed(spark, path)

    bucketed_tables = run_concurrently(
        spark,
        lambda: write_and_reload(FACT_TABLE, lines),
        lambda: write_and_reload(
            HEADER_TABLE, headers.withColumn("month", truncate_to_month("billdate"))
        ),
    )
    return cleaning.with_headers(*bucketed_tables)


def publish_month_partition(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish daily store totals as of each month's close, then refresh the reporting month.

    The reporting month is overwritten to include late-arriving lines; other published months are
    left unchanged. Returns the full published table.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_root(spark, output_dir)
    name = "store_totals"
    unpublished = tables.lines().filter(
        ~among("month", list_published_months(spark, output, name))
    )
    on_time_totals = trends.compute_daily_store_totals(
        cleaning.filter_on_time_lines(unpublished)
    )
    publish_months(on_time_totals, output, name, F.col("billdate"))

    month = report_month(run_date)
    current_totals = trends.compute_daily_store_totals(
        tables.lines(Period.months_until(month))
    )
    publish_month(current_totals, output, name, month)
    return read_published(spark, output, name, current_totals.schema).select(
        "billdate",
        "alternatestorecode",
        "report_year",
        "report_month",
        "n_lines",
        "amount",
    )


def merge_product_totals(
    raw_lines: DataFrame, output_dir: str, span: str = "day"
) -> DataFrame:
    """Merge complete exports into the stored daily product totals, skipping any already loaded.

    The table is partitioned by ``span``: day, week or month.
    """

    def summarize(exports: DataFrame) -> DataFrame:
        return trends.compute_daily_product_totals(cleaning.clean_lines(exports))

    path = f"{output_dir}/product_totals"
    partition_expr = truncate_date("billdate", span)
    totals = MergedTable.like(
        summarize(raw_lines), path, partition_expr, trends.add_product_totals
    )
    totals.load(raw_lines, "source_file", summarize)
    return totals.read()


def daily_totals_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Incrementally merge all exports into the stored daily product totals, in batches."""
    exports = Tables(spark, data_dir)["sales_detail"]
    output = resolve_output_root(spark, output_dir)
    for batch_filter in key_ranges(exports, "source_file", batches):
        totals = merge_product_totals(exports.filter(batch_filter), output)
    return totals
