"""Store-level reports on repeat customers and hourly sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.sales import hourly, repeat
from tillbook.operators.sales.cleaning import (
    BILL_KEY,
    get_rejected_lines,
    filter_by_export_months,
)
from tillbook.periods import history_months, report_month
from tillbook.plans.inputs import RUN_DATE, Tables
from tillbook.rules import RepeatRules
from tillbook.schemas import POSITION_COLUMNS
from tillbook.sinks.reports import quarantine, write_report
from tillbook.workspace import resolve_output_root, run_concurrently


def repeat_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RepeatRules = repeat.DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily sales to customers who also bought at the same store in the lookback period."""
    tables = Tables(spark, data_dir)
    report = repeat.repeat_customers(tables.lines(), tables["product_labels"], rules)
    return write_report(
        report, resolve_output_root(spark, output_dir), "repeat_customers"
    )


def repeat_customers_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    rules: RepeatRules = repeat.DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the repeat-customer report from only the exports a run on ``run_date`` would use."""
    tables = Tables(spark, data_dir)
    months = [*history_months(run_date, rules.lookback_months), report_month(run_date)]
    lines = filter_by_export_months(tables.lines(), months)
    report = repeat.repeat_customers(lines, tables["product_labels"], rules)
    return write_report(
        report, resolve_output_root(spark, output_dir), "repeat_customers_as_of"
    )


def repeat_acute_chronic(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RepeatRules = repeat.DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the daily repeat and refill customers for acute and chronic products."""
    tables = Tables(spark, data_dir)
    report = repeat.repeat_acute_chronic(
        tables.lines(), tables["chronic_products"], rules
    )
    return write_report(
        report, resolve_output_root(spark, output_dir), "repeat_acute_chronic"
    )


def hourly_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write bill counts and revenue per store, day and hour. Quarantine invalid dates and times."""
    tables = Tables(spark, data_dir)
    output_root = resolve_output_root(spark, output_dir)
    rejected_lines = get_rejected_lines(tables["sales_detail"], need_time=True)
    invalid_lines = rejected_lines.filter(
        F.col("reason").isin("bad_date", "bad_time")
    ).select(
        *POSITION_COLUMNS,
        "alternatestorecode",
        *BILL_KEY,
        "billtime",
        "amount",
        "reason",
    )

    def write_hourly() -> DataFrame:
        report = hourly.hourly_sales(tables.lines())
        write_report(report, output_root, "hourly_sales")
        return report

    return run_concurrently(
        spark, write_hourly, lambda: quarantine(invalid_lines, output_root, "untimed")
    )[0]
