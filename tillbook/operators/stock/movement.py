"""Sales velocity and ABC classification per store and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import null_to_zero, positive_count_and_mean, sum_money
from tillbook.operators.sales.cleaning import filter_by_period, sale_lines
from tillbook.operators.stock.levels import units_and_cost_aggs
from tillbook.periods import Period
from tillbook.rules import HEAD_OFFICE, SALE
from tillbook.schemas import MONEY

STORE_PRODUCT_KEY = ["alternatestorecode", "productcode"]


def filter_lines_with_units_sold(lines: DataFrame) -> DataFrame:
    """Keep sale bill lines with a product code and a positive quantity, regardless of amount."""
    has_units_sold = F.col("productcode").isNotNull() & (F.col("quantity") > 0)
    return lines.filter((F.col("billseries") == SALE) & has_units_sold)


def _exclude_head_office(df: DataFrame) -> DataFrame:
    return df.filter(F.col("alternatestorecode") != HEAD_OFFICE)


def _movement_category() -> Column:
    return F.when(F.col("l4m_freq") > 0, "Moving").otherwise("Non-Moving")


def compute_product_movement(lines: DataFrame, period: Period) -> DataFrame:
    """Pivot units sold per store and product by month, with the period's oldest as ``qty_m1``.

    ``l4m_freq`` counts the months with sales and ``avg_qty`` is the mean over those months only.
    """
    sale_lines = _exclude_head_office(
        filter_lines_with_units_sold(filter_by_period(lines, period))
    )
    monthly_aggs = {
        f"qty_m{index}": F.sum(F.when(F.col("month") == month, F.col("quantity")))
        for index, month in enumerate(period.months, start=1)
    }
    frequency, mean = positive_count_and_mean(list(monthly_aggs))
    return (
        sale_lines.groupBy(*STORE_PRODUCT_KEY)
        .agg(*(units.alias(name) for name, units in monthly_aggs.items()))
        .withColumns({"l4m_freq": frequency, "avg_qty": mean})
        .withColumn("nm_category", _movement_category())
    )


def classify_stock_movement(batches: DataFrame, movement: DataFrame) -> DataFrame:
    """Classify each store's in-stock products as moving or non-moving, and include their cost."""
    in_stock = (
        _exclude_head_office(batches.filter(F.col("productcode").isNotNull()))
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(*units_and_cost_aggs())
        .filter(F.col("stock") > 0)
    )
    return in_stock.join(movement, STORE_PRODUCT_KEY, "left").select(
        *in_stock.columns,
        null_to_zero("l4m_freq").alias("l4m_freq"),
        "avg_qty",
        _movement_category().alias("nm_category"),
    )


def abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes per store, based on the cumulative sales share of higher-ranked products.

    The window has one row per product, so catalogue size bounds even the busiest store's partition.
    """
    product_sales = (
        sale_lines(lines)
        .filter(F.col("productcode").isNotNull())
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(sum_money("amount").alias("amount"))
    )
    rank_window = Window.partitionBy("alternatestorecode").orderBy(
        F.desc("amount"), "productcode"
    )
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    store_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_products = product_sales.withColumns(
        {
            "sales_rank": F.row_number().over(rank_window),
            "amount_before": null_to_zero(F.sum("amount").over(preceding_window)).cast(
                MONEY
            ),
            "store_amount": F.sum("amount").over(store_window),
        }
    )
    scaled_amount_before = F.col("amount_before") * 100
    store_amount = F.col("store_amount")
    abc_class = (
        F.when(scaled_amount_before < store_amount * a_percent, "A")
        .when(scaled_amount_before < store_amount * b_percent, "B")
        .otherwise("C")
    )
    return ranked_products.withColumn("abc_class", abc_class).drop("store_amount")
