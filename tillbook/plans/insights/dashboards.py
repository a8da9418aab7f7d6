"""Trends, rankings, estimates and basket analysis over all sale lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.sales import baskets, customers, sketches, trends
from tillbook.plans.inputs import STOCK_DATE, Tables
from tillbook.workspace import resolve_output_root


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, cost and margin by month, store and department, with subtotals."""
    return trends.margin_rollup(Tables(spark, data_dir).lines())


def salesperson_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople by monthly sales, within their store and chain-wide."""
    tables = Tables(spark, data_dir)
    return trends.salesperson_ranking(tables.lines(), tables["product_labels"])


def rolling_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and month-to-date sales and 28-day active customers per store and day."""
    return trends.compute_rolling_store_sales(Tables(spark, data_dir).lines())


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each store's cohorts of first-time customers."""
    return customers.retention_cohorts(Tables(spark, data_dir).lines())


def chronic_refill_gaps(
    spark: SparkSession, data_dir: str, *, as_of: date = STOCK_DATE
) -> DataFrame:
    """Compute refill intervals per customer and chronic product, and flag overdue refills."""
    tables = Tables(spark, data_dir)
    return customers.compute_refill_gaps(
        tables.lines(), tables["chronic_products"], as_of
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four products billed together."""
    return baskets.find_frequent_itemsets(Tables(spark, data_dir).lines())


def product_affinity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's co-purchase centrality as a proxy for stock-out impact."""
    return baskets.compute_affinity_rank(Tables(spark, data_dir).lines())


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per store and day, then roll them up to estimate distinct counts."""
    daily = sketches.build_daily_customer_sketches(Tables(spark, data_dir).lines())
    path = f"{resolve_output_root(spark, output_dir)}/customer_sketches"
    daily.write.parquet(path, mode="overwrite")
    return sketches.estimate_distinct_customers(
        spark.read.schema(daily.schema).parquet(path)
    )


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bill-size percentiles per store and month, for tuning the size bands."""
    return sketches.estimate_bill_quantiles(Tables(spark, data_dir).lines())


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's most frequently billed products using bounded memory."""
    return sketches.estimate_top_products(Tables(spark, data_dir).lines())
