"""Scorecard and other per-salesperson reports. All dates are included when ``period`` is None."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import storage
from tillbook.functions.dates import among, truncate_to_month
from tillbook.operators.sales import scorecard as measures
from tillbook.operators.sales.cleaning import sale_lines
from tillbook.operators.sales.scorecard import COUNTER_DAY_KEY, RULES
from tillbook.periods import Period, month_end
from tillbook.plans.inputs import REPORT_PERIOD, Tables
from tillbook.rules import ScorecardRules
from tillbook.sinks.reports import (
    publish_months,
    published_path,
    read_published,
    write_report,
)
from tillbook.workspace import materialize, resolve_output_root, run_concurrently


def scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = REPORT_PERIOD,
    rules: ScorecardRules = RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the scorecard. Also write user sales, the offer/OTC extract and returns."""
    tables = Tables(spark, data_dir)
    output = resolve_output_root(spark, output_dir)

    def write_scorecard(inputs: measures.ScorecardInputs) -> DataFrame:
        report = materialize(
            measures.build_scorecard_from_inputs(inputs, rules), "scorecard"
        )
        run_concurrently(
            spark,
            lambda: write_report(report, output, "scorecard"),
            lambda: write_report(
                measures.select_user_sales(report, rules), output, "user_sales"
            ),
        )
        return report

    def write_sales_reports() -> DataFrame:
        lines = tables.lines(period)
        headers = tables.headers(period)
        inputs = measures.prepare_inputs(
            lines, headers, tables.product_masters(), rules
        )

        def write_extract() -> None:
            write_report(
                measures.build_extract_from_enriched(inputs.lines, rules),
                output,
                "offer_otc_extract",
            )

        return run_concurrently(spark, partial(write_scorecard, inputs), write_extract)[
            0
        ]

    write_returns = partial(returns_summary, spark, data_dir, output_dir=output)
    return run_concurrently(spark, write_sales_reports, write_returns)[0]


def user_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    rules: ScorecardRules = RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each salesperson's daily sales with new-customer, offer and category measures."""
    tables = Tables(spark, data_dir)
    report = measures.user_sales(
        tables.lines(period),
        tables.headers(period),
        tables["product_labels"],
        tables["chronic_products"],
        rules,
    )
    return write_report(report, resolve_output_root(spark, output_dir), "user_sales")


def offer_otc_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    rules: ScorecardRules = RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every sale line with its offer and over-the-counter values."""
    tables = Tables(spark, data_dir)
    report = measures.offer_otc_extract(
        tables.lines(period), tables["product_labels"], rules
    )
    write_report(report, resolve_output_root(spark, output_dir), "offer_otc_extract")
    return report


def returns_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the returned bills and amounts per day, store and salesperson."""
    report = measures.returns_summary(Tables(spark, data_dir).lines())
    return write_report(
        report, resolve_output_root(spark, output_dir), "returns_summary"
    )


def new_customer_sales(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Return each salesperson's daily bills, customers and sales flagged as new."""
    tables = Tables(spark, data_dir)
    return measures.new_customer_sales(tables.lines(period), tables.headers(period))


def offer_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    rules: ScorecardRules = RULES,
) -> DataFrame:
    """Return each salesperson's daily sales and pack counts for promoted products."""
    return measures.offer_sales(Tables(spark, data_dir).lines(period), rules)


def category_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    rules: ScorecardRules = RULES,
) -> DataFrame:
    """Return each salesperson's daily generic, branded and over-the-counter sales."""
    tables = Tables(spark, data_dir)
    return measures.compute_category_sales(
        tables.lines(period), tables["product_labels"], rules
    )


def chronic_cohort_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    rules: ScorecardRules = RULES,
) -> DataFrame:
    """Return each salesperson's daily new customers, segmented by generic or chronic purchases."""
    tables = Tables(spark, data_dir)
    return measures.compute_chronic_cohort_sales(
        tables.lines(period),
        tables.headers(period),
        tables["product_labels"],
        tables["chronic_products"],
        rules,
    )


def minmax_sales(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Return each counter's monthly sales within and outside its stocking policy."""
    tables = Tables(spark, data_dir)
    return measures.minmax_sales(tables.lines(period), tables["stock_policy"])


def multivitamin_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    rules: ScorecardRules = RULES,
) -> DataFrame:
    """Return each salesperson's daily sales of the listed multivitamins."""
    tables = Tables(spark, data_dir)
    return measures.multivitamin_sales(
        tables.lines(period), tables["multivitamin_products"], rules
    )


def bill_size_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    rules: ScorecardRules = RULES,
) -> DataFrame:
    """Return each salesperson's daily bills by size band."""
    tables = Tables(spark, data_dir)
    return measures.bill_size_mix(
        tables.lines(period),
        tables["stock_policy"],
        tables["multivitamin_products"],
        rules,
    )


def bill_product_costs(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Return sales value and cost per bill and product."""
    return measures.bill_product_costs(Tables(spark, data_dir).lines(period))


def bill_product_offers(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    rules: ScorecardRules = RULES,
) -> DataFrame:
    """Return offer and new-customer values per bill and product."""
    tables = Tables(spark, data_dir)
    return measures.bill_product_offers(
        tables.lines(period), tables.headers(period), rules
    )


def publish_scorecards(
    tables: Tables,
    months: list[date],
    output_dir: str,
    rules: ScorecardRules = RULES,
    months_per_batch: int = 12,
) -> None:
    """Publish the scorecard for each month that has no completion marker.

    Each batch of months shares one pass over the data. A month is published atomically before its
    marker is written, so an interruption loses at most the batch in progress.
    """
    spark = tables.spark
    path = published_path(output_dir, "scorecard")
    markers = {month: f"{path}/_finished/{month}" for month in sorted(months)}
    pending = [
        month for month, marker in markers.items() if not storage.exists(spark, marker)
    ]
    for batch in batched(pending, months_per_batch):
        period = Period(batch[0], month_end(batch[-1]))
        lines = tables.lines(period).filter(among("month", batch))
        report = measures.build_scorecard(
            lines, tables.headers(period), tables.product_masters(), rules
        )
        publish_months(report, output_dir, "scorecard", F.col("billdate"))
        for month in batch:
            storage.touch(spark, markers[month])


def scorecard_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ScorecardRules = RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the scorecard for every month; return control totals per month and store.

    The latest month is the most urgent, so the first run publishes only that month. A second run
    then resumes with the unfinished months.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_root(spark, output_dir)
    months = (
        sale_lines(tables.lines()).agg(F.sort_array(F.collect_set("month"))).first()[0]
    )
    publish_scorecards(tables, months[-1:], output, rules)
    publish_scorecards(tables, months, output, rules)

    schema = measures.scorecard_schema(rules)
    published = read_published(spark, output, "scorecard", schema)
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in schema
        if field.name not in COUNTER_DAY_KEY
    ]
    by_month_and_store = published.groupBy(
        truncate_to_month("billdate").alias("month"), "alternatestorecode"
    )
    return by_month_and_store.agg(F.count("*").alias("n_rows"), *sums)
