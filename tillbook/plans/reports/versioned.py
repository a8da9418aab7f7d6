"""A monthly store report that gets a new version whenever late bills arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import truncate_to_month
from tillbook.operators.sales import cleaning, trade
from tillbook.plans.inputs import Tables
from tillbook.sinks.reports import published_path, read_versions, write_draft
from tillbook.sinks.stored_table import deduplicate_across_batches
from tillbook.sinks.versions import Draft, Versions
from tillbook.workspace import (
    materialize,
    resolve_output_root,
    run_concurrently,
    short_lived_scratch,
)

REPORT = "store_trade"


def prepare_versions(exports: DataFrame, output_dir: str) -> Draft | None:
    """Stage the next version of each month that these exports add lines to, without publishing it.

    Exports already ingested by a published run are skipped; returns ``None`` if nothing is new.
    Each month's sets of bills and customers are stored as state, so distinct counts stay exact
    without rereading earlier exports. ``Draft.switch`` publishes the report and state atomically.
    """
    spark = exports.sparkSession
    state_dir = f"{output_dir}/{REPORT}_state"
    published = Versions.current(spark, published_path(output_dir, REPORT))
    with short_lived_scratch(spark):
        new_exports = deduplicate_across_batches(
            exports, "source_file", f"{state_dir}/exports", published.switches
        )
        increment = materialize(
            trade.summarize(cleaning.clean_lines(new_exports)), "added-trade"
        )
        month = truncate_to_month("billdate")
        draft = published.draft(
            increment.agg(F.collect_set(month.cast("string"))).first()[0]
        )
        if not draft.numbers:
            return None

        # Only a month's latest state is needed, so versions alternate between two slot partitions.
        previous_paths = [
            f"{state_dir}/sets/month={partition}/slot={(version - 1) % 2}"
            for partition, version in draft.numbers.items()
            if version > 1
        ]
        merged = trade.merge(
            spark.read.schema(increment.schema)
            .parquet(*previous_paths)
            .union(increment)
        )
        merged = materialize(merged, "trade-so-far")
        new_state = merged.withColumns(
            {"month": month, "slot": draft.version_of(month) % 2}
        )
        writer = new_state.write.option("partitionOverwriteMode", "dynamic")
        run_month = increment.agg(F.max("export_month")).scalar()
        report = trade.build_report(merged).withColumn("export_month", run_month)
        run_concurrently(
            spark,
            lambda: writer.parquet(
                f"{state_dir}/sets", "overwrite", partitionBy=["month", "slot"]
            ),
            lambda: write_draft(draft, report, F.col("billdate")),
        )
    return draft


def publish_versions(exports: DataFrame, output_dir: str) -> None:
    """Publish a new version of each month that these exports add lines to."""
    if draft := prepare_versions(exports, output_dir):
        draft.switch()


def report_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish daily sales per store by month, with a new version whenever late data arrives.

    Runs once per export month, oldest first. The last run is abandoned just before publishing and
    then repeated, to simulate recovery from an interruption. Reads back and returns all versions.
    """
    exports = Tables(spark, data_dir)["sales_detail"]
    output_root = resolve_output_root(spark, output_dir)
    files = exports.select("source_file").distinct()
    month_strings = files.agg(
        F.collect_set(cleaning.export_month().cast("string"))
    ).first()[0]
    months = sorted(map(date.fromisoformat, month_strings))
    for month in months:
        month_exports = cleaning.filter_by_export_months(exports, [month])
        if month == months[-1]:
            prepare_versions(month_exports, output_root)
        publish_versions(month_exports, output_root)
    return read_versions(spark, output_root, REPORT, trade.REPORT_SCHEMA)
