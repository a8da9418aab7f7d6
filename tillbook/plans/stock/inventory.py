"""Inventory jobs: product movement, stock on hand, replenishment and transfers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.relational import take_ordered
from tillbook.operators.sales.cleaning import typed_lines
from tillbook.operators.stock import levels, movement, supply
from tillbook.periods import Period, month_label
from tillbook.plans.inputs import REPORT_MONTH, STOCK_DATE, Tables

MOVEMENT_PERIOD = Period.months_until(REPORT_MONTH, 4)


def product_movement(
    spark: SparkSession, data_dir: str, *, period: Period = MOVEMENT_PERIOD
) -> DataFrame:
    """Return monthly units sold per store and product, including lines without a counter."""
    lines = typed_lines(Tables(spark, data_dir)["sales_detail"], period)
    return movement.compute_product_movement(lines, period)


def report_preview(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the first rows of the product movement report as a preview before publishing."""
    return take_ordered(
        product_movement(spark, data_dir), movement.STORE_PRODUCT_KEY, rows
    )


def non_moving_stock(
    spark: SparkSession, data_dir: str, *, period: Period = MOVEMENT_PERIOD
) -> DataFrame:
    """Return each stocked product with its stock value and whether it sold in the period."""
    units_sold = product_movement(spark, data_dir, period=period)
    return movement.classify_stock_movement(
        Tables(spark, data_dir).batches(), units_sold
    )


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to each store's products by their share of its sales."""
    return movement.abc_classes(Tables(spark, data_dir).lines())


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock units and value at cost per store and product."""
    return levels.compute_stock_valuation(Tables(spark, data_dir).batches())


def excess_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock per counter and product, with the excess over twice the policy maximum."""
    tables = Tables(spark, data_dir)
    return levels.compute_excess_stock(tables.batches(), tables["stock_policy"])


def store_product_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine sales, stock and policy for every counter and product present in any of them."""
    tables = Tables(spark, data_dir)
    return levels.build_shelf_overview(
        tables.lines(), tables.batches(), tables["stock_policy"]
    )


def expiry_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = REPORT_MONTH,
    as_of: date = STOCK_DATE,
) -> DataFrame:
    """Estimate the units that will expire unsold at each counter's sales rate in ``month``."""
    tables = Tables(spark, data_dir)
    sales_period = Period.months_until(month)
    risk = levels.compute_expiry_risk(
        tables.batches(), tables.lines(sales_period), sales_period, as_of
    )
    return risk.withColumnRenamed("pace_qty", f"{month_label(month)}_qty")


def replenishment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's orders for products whose stock is below the policy minimum."""
    tables = Tables(spark, data_dir)
    return supply.compute_replenishment_orders(tables.batches(), tables["stock_policy"])


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers that cover counters' shortages with other counters' excess stock."""
    tables = Tables(spark, data_dir)
    return supply.build_transfer_plan(tables.batches(), tables["stock_policy"])
