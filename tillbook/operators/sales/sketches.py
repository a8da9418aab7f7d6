"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.measures import to_cents, to_money, total
from tillbook.operators.sales.cleaning import (
    BILL_KEY,
    filter_known_customer_sales,
    sale_lines,
)


def build_daily_customer_sketches(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of known customers per store and day.

    At the default precision a sketch takes at most 16 KB and its standard error is 0.8%.
    """
    return (
        filter_known_customer_sales(lines)
        .groupBy("alternatestorecode", "billdate")
        .agg(F.hll_sketch_agg("customercode", precision).alias("sketch"))
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by store-month, store, month and overall from daily sketches."""
    store, month = "alternatestorecode", "month"
    customer_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
    monthly_sketches = sketches.groupBy(
        store, truncate_to_month("billdate").alias(month)
    ).agg(F.hll_union_agg("sketch").alias("sketch"))
    subtotals = monthly_sketches.groupingSets(
        [[store, month], [store], [month]], store, month
    ).agg(customer_count)
    scope = (
        F.when(F.col(store).isNotNull() & F.col(month).isNotNull(), "store_month")
        .when(F.col(store).isNotNull(), "store")
        .when(F.col(month).isNotNull(), "month")
        .otherwise("all")
    )
    estimates = subtotals.unionByName(
        monthly_sketches.agg(customer_count), allowMissingColumns=True
    )
    return estimates.select(scope.alias("scope"), store, month, "customers")


def estimate_bill_quantiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate bill total percentiles per store and month, with rank error up to ``1 / accuracy``."""
    bills = (
        sale_lines(lines)
        .filter(F.col("billnumber").isNotNull())
        .groupBy("alternatestorecode", *BILL_KEY)
        .agg(total(to_cents("amount")).alias("cents"))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_quantiles = bills.groupBy(
        "alternatestorecode", truncate_to_month("billdate").alias("month")
    ).agg(
        F.count("*").alias("bills"),
        F.percentile_approx("cents", probabilities, accuracy).alias("totals"),
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "totals")
    return monthly_quantiles.select(
        "*", F.explode(by_percentile).alias("percentile", "cents")
    ).select(
        "alternatestorecode",
        "month",
        "percentile",
        "bills",
        to_money("cents").alias("bill_total"),
    )


def estimate_top_products(
    lines: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products on at least ``min_share`` of a month's lines using a frequent-items sketch.

    There are no false negatives, and no product below ``min_share - tolerance`` is reported. With
    ``k`` counters the error is under ``3.5 / k`` of the line count, so the sketch is sized for half
    the tolerance.
    """
    num_counters = math.ceil(7 / tolerance)
    max_items = math.ceil(1 / (min_share - tolerance))
    frequent_items = F.call_function(
        "approx_top_k", F.col("productcode"), F.lit(max_items), F.lit(num_counters)
    )
    return (
        sale_lines(lines)
        .filter(F.col("productcode").isNotNull())
        .groupBy("month")
        .agg(F.count("*").alias("month_lines"), frequent_items.alias("frequent"))
        .select(
            "month", "month_lines", F.inline("frequent").alias("productcode", "n_lines")
        )
        .filter(F.col("n_lines") >= F.col("month_lines") * (min_share - tolerance / 2))
        .select("month", "productcode", "month_lines", "n_lines")
    )
