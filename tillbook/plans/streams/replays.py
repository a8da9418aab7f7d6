"""Replay jobs that each update one live table under ``output_dir`` and return its contents.

The first run streams the full input tables, split into ``deliveries`` batches. Later runs ingest
the Parquet files added to the table's inbox since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.ledger.documents import document_summaries
from tillbook.plans.inputs import Tables
from tillbook.schemas import POSITION_COLUMNS
from tillbook.sources.files import stream_files
from tillbook.sources.landing import DUMPS
from tillbook.streaming import dumps, ledger, sales
from tillbook.streaming.replay import Replay
from tillbook.workspace import resolve_output_root

DELIVERIES = 3


def _replay(
    spark: SparkSession, output_dir: str | None, name: str, deliveries: int
) -> Replay:
    return Replay(
        spark, f"{resolve_output_root(spark, output_dir)}/live/{name}", deliveries
    )


def _lines(replay: Replay, data_dir: str) -> DataFrame:
    """Stream bill lines pruned to the required columns; no live table reads product details."""
    bill_columns = [
        "alternatestorecode",
        "storecode",
        "billdate",
        "billtime",
        "billseries",
        "billnumber",
    ]
    history = Tables(replay.spark, data_dir)["sales_detail"]
    projected = history.select(
        *POSITION_COLUMNS, *bill_columns, "salesmanname", "customercode", "amount"
    )
    return replay.stream("sales_detail", projected, together="source_file")


def _whole(
    replay: Replay, data_dir: str, table: str, together: str = "source_file"
) -> DataFrame:
    return replay.stream(table, Tables(replay.spark, data_dir)[table], together)


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Update hourly bill counts and revenue per store as bill lines arrive."""
    replay = _replay(spark, output_dir, "hourly_sales", deliveries)
    return replay.play(sales.live_hourly_sales(_lines(replay, data_dir), replay.folder))


def stream_bill_headers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Upsert bill headers as they arrive, keeping one row per bill."""
    replay = _replay(spark, output_dir, "bill_headers", deliveries)
    headers = _whole(replay, data_dir, "sales_abstract")
    return replay.play(sales.live_bill_headers(headers, replay.folder))


def stream_new_customer_bills(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Find new customers' bills by matching the bill line and bill header streams."""
    replay = _replay(spark, output_dir, "new_customer_bills", deliveries)
    lines = _lines(replay, data_dir)
    headers = _whole(replay, data_dir, "sales_abstract")
    return replay.play(sales.live_new_customer_bills(lines, headers, replay.folder))


def stream_repeat_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Update each store's monthly repeat customers as bill lines arrive."""
    replay = _replay(spark, output_dir, "repeat_customers", deliveries)
    return replay.play(
        sales.live_repeat_customers(_lines(replay, data_dir), replay.folder)
    )


def stream_counter_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Sessionize the bill line stream into continuous billing sessions per salesperson."""
    replay = _replay(spark, output_dir, "counter_sessions", deliveries)
    return replay.play(
        sales.live_counter_sessions(_lines(replay, data_dir), replay.folder)
    )


def stream_ledger_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Convert ledger files as they arrive and return one row per accepted document."""
    replay = _replay(spark, output_dir, "ledger_documents", deliveries)
    rows = _whole(replay, data_dir, "ledger_rows")
    masters = Tables(spark, data_dir)["book_masters"]
    return document_summaries(
        replay.play(ledger.live_documents(rows, masters, replay.folder))
    )


def stream_posting_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Update hourly success, throttling and failure metrics as posting attempts are logged."""
    replay = _replay(spark, output_dir, "posting_health", deliveries)
    posting_log = _whole(replay, data_dir, "posting_log", together="attempted_at")
    return replay.play(ledger.live_posting_health(posting_log, replay.folder))


def refresh_on_drop(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Refresh the hourly report for a site and month whenever a newer dump arrives.

    If ``landing_dir`` is given, that directory tree is the inbox. It must be the same in every run.
    """
    replay = _replay(spark, output_dir, "dump_hours", deliveries)
    if landing_dir:
        files = stream_files(spark, landing_dir, DUMPS)
    else:
        files = _whole(replay, data_dir, "landing_files", together="file_path")
    report = replay.play(dumps.live_dump_report(files, replay.folder))
    key_columns = ["site", "report_month", "alternatestorecode", "billdate", "cat"]
    return report.select(*key_columns, "dump_date", "billnumber", "amount")
