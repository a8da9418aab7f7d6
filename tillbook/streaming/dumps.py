"""A streaming report over the latest month-to-date dump of each site."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import lookup
from tillbook.operators.sales.cleaning import clean_lines
from tillbook.operators.sales.dumps import (
    RECENCY_ORDER,
    SITE_MONTH_KEY,
    flag_superseding_files,
)
from tillbook.operators.sales.hourly import busy_hours, assign_hour_buckets
from tillbook.schemas import DETAIL_COLUMNS, TABLE_SCHEMAS
from tillbook.sinks.reports import quarantine
from tillbook.sinks.stored_table import StoredTable
from tillbook.sources.access import get_source_column
from tillbook.sources.archives import unzip
from tillbook.sources.csv_lines import parse_with_header
from tillbook.sources.landing import DETAIL, SALES_PREAMBLE_LINES, identify_dumps
from tillbook.streaming.live import LiveTable
from tillbook.workspace import run_concurrently

# Takes cleaned sales lines and additional grouping columns.
Report = Callable[[DataFrame, Sequence[str]], DataFrame]

_DUMP_KEY_COLUMNS = [*SITE_MONTH_KEY, *RECENCY_ORDER]


def hourly_report(lines: DataFrame, also_by: Sequence[str]) -> DataFrame:
    return busy_hours(assign_hour_buckets(lines), also_by).drop("cat_order")


def live_dump_report(
    files: DataFrame, folder: str, report_fn: Report = hourly_report
) -> LiveTable:
    """Apply ``report_fn`` to the latest readable detail dump per site and month in a file stream.

    A dump is a snapshot, so it overwrites its site and month partition instead of appending to it.
    Dumps that are unreadable or no newer than the stored one leave the report unchanged. Each
    partition has a marker row identifying its dump, so dumps with no valid lines are tracked too.
    """
    spark = files.sparkSession
    dumps = identify_dumps(files).filter(F.col("dump_kind") == DETAIL)
    dumps = dumps.select(*_DUMP_KEY_COLUMNS, get_source_column(files))

    def build_output_rows(raw_lines: DataFrame, selected_dumps: DataFrame) -> DataFrame:
        lines = clean_lines(raw_lines).withColumnRenamed("source_file", "file_path")
        report_rows = lookup(
            report_fn(lines, ["file_path"]), selected_dumps, ["file_path"], "inner"
        )
        return report_rows.unionByName(
            selected_dumps.withColumn("names_dump", F.lit(True)), True
        )

    empty_lines = spark.createDataFrame([], TABLE_SCHEMAS["sales_detail"])
    empty_dumps = spark.createDataFrame(
        [], dumps.select(*_DUMP_KEY_COLUMNS).schema
    ).limit(0)
    partition_key = F.concat_ws("_", "report_month", "site")
    table = StoredTable.like(
        build_output_rows(empty_lines, empty_dumps), f"{folder}/report", partition_key
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        current_dumps = table.read(table.parts_of(batch)).filter("names_dump")
        flagged_dumps = flag_superseding_files(batch, current_dumps, RECENCY_ORDER)
        text, dump_statuses = unzip(
            flagged_dumps,
            one_per=SITE_MONTH_KEY,
            rank=RECENCY_ORDER,
            wanted=F.col("outranks"),
        )
        csv = parse_with_header(
            text.records(SALES_PREAMBLE_LINES),
            DETAIL_COLUMNS,
            SALES_PREAMBLE_LINES,
            store=True,
        )
        corrupt_dumps = dump_statuses.select(*_DUMP_KEY_COLUMNS, "defect").dropna(
            subset="defect"
        )
        run_concurrently(
            spark,
            lambda: quarantine(corrupt_dumps, folder, f"dumps/batch={batch_id}"),
            lambda: quarantine(csv.malformed, folder, f"lines/batch={batch_id}"),
        )
        selected_dumps = dump_statuses.filter("chosen").select(*_DUMP_KEY_COLUMNS)
        table.replace_parts(
            build_output_rows(csv.rows, selected_dumps), table.parts_of(selected_dumps)
        )

    def read_report() -> DataFrame:
        return table.read().filter(F.col("names_dump").isNull()).drop("names_dump")

    return LiveTable(dumps, folder, process_batch, read_report)
