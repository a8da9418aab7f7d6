"""Retention and refill reports for known customers. Walk-ins and missing codes are excluded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_index, truncate_to_month
from tillbook.functions.measures import safe_divide, to_cents, to_money, total
from tillbook.operators.relational import lookup
from tillbook.operators.sales.cleaning import filter_known_customer_sales
from tillbook.operators.sales.products import deduplicate_products
from tillbook.rules import CHRONIC


def retention_cohorts(lines: DataFrame) -> DataFrame:
    """Compute monthly retention by acquisition store and month, counting purchases at any store.

    Lines are first aggregated to one row per customer and month, which bounds both windows.
    """
    customer_months = (
        filter_known_customer_sales(lines)
        .groupBy("customercode", "month")
        .agg(
            F.min(F.struct("billdate", "alternatestorecode")).alias("earliest"),
            total(to_cents("amount")).alias("cents"),
        )
    )
    cohorts = (
        customer_months.withColumn(
            "won", F.min("earliest").over(Window.partitionBy("customercode"))
        )
        .groupBy(
            F.col("won.alternatestorecode").alias("first_store"),
            truncate_to_month("won.billdate").alias("cohort_month"),
            (month_index("month") - month_index("won.billdate")).alias("months_since"),
        )
        .agg(F.count("*").alias("customers"), to_money(total("cents")).alias("amount"))
    )
    cohort_window = Window.partitionBy("first_store", "cohort_month").orderBy(
        "months_since"
    )
    with_size = cohorts.withColumn(
        "cohort_size", F.first("customers").over(cohort_window)
    )
    return with_size.withColumn("retention", safe_divide("customers", "cohort_size"))


def compute_refill_gaps(
    lines: DataFrame, chronic_lookup: DataFrame, as_of: date
) -> DataFrame:
    """Summarize the days between a customer's repeat purchases of each chronic product.

    A customer is overdue when the time since their last purchase exceeds their longest earlier gap.
    """
    keys = ["customercode", "productcode"]
    products = deduplicate_products(chronic_lookup, "acutechronic").filter(
        F.col("acutechronic") == CHRONIC
    )
    chronic_sales = lookup(
        filter_known_customer_sales(lines), products, ["productcode"], "left_semi"
    )
    previous_date = F.lag("billdate").over(
        Window.partitionBy(*keys).orderBy("billdate")
    )
    return (
        chronic_sales.select(*keys, "billdate")
        .distinct()
        .withColumn("gap", F.datediff("billdate", previous_date))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("purchase_days"),
            F.max("billdate").alias("last_date"),
            F.avg("gap").alias("mean_gap"),
            F.max("gap").alias("longest_gap"),
        )
        .filter(F.col("purchase_days") > 1)
        .withColumn("days_since", F.datediff(F.lit(as_of), "last_date"))
        .withColumn("overdue", F.col("days_since") > F.col("longest_gap"))
    )
