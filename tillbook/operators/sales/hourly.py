"""Bill counts and revenue by hour of day. Returns are included with their source sign."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import sum_money
from tillbook.functions.retail import HOUR_BUCKETS, hour_bucket_label, hour_bucket_order
from tillbook.operators.relational import parse_or_drop, repartition_across_cores
from tillbook.workspace import materialize

STORE_HOUR_KEY = ["alternatestorecode", "billdate", "cat_order"]


def assign_hour_buckets(lines: DataFrame) -> DataFrame:
    """Drop lines without a valid time and add the hour bucket's sort order as ``cat_order``."""
    valid_lines = parse_or_drop(lines, billhour=F.col("billhour"))
    return valid_lines.withColumn("cat_order", hour_bucket_order("billhour"))


def busy_hours(hourly_lines: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Count distinct bill numbers and sum revenue per store, day and non-empty hour bucket."""
    return hourly_lines.groupBy(*extra_keys, *STORE_HOUR_KEY).agg(
        hour_bucket_label("cat_order").alias("cat"),
        F.count_distinct("billnumber").alias("billnumber"),
        sum_money("amount").alias("amount"),
    )


def hourly_sales(lines: DataFrame) -> DataFrame:
    """Compute zero-filled totals for every store and hour bucket on each day any store traded.

    Trading days are collected into one array, bounded by the number of calendar days. Exploding it
    per store builds the grid in parallel from the small aggregate rather than from the lines.
    """
    hourly_totals = materialize(
        busy_hours(assign_hour_buckets(lines)).drop("cat"), "busy-hours"
    )
    trading_days = hourly_totals.agg(F.collect_set("billdate")).scalar()
    stores = repartition_across_cores(
        hourly_totals.select("alternatestorecode").distinct()
    )
    grid = (
        stores.withColumn("days", trading_days)
        .select("alternatestorecode", F.explode("days").alias("billdate"))
        .withColumn(
            "cat_order", F.explode(F.sequence(F.lit(1), F.lit(len(HOUR_BUCKETS))))
        )
    )
    return (
        grid.join(hourly_totals, STORE_HOUR_KEY, "left")
        .fillna(0, ["billnumber", "amount"])
        .withColumn("cat", hour_bucket_label("cat_order"))
        .select(
            "alternatestorecode", "billdate", "cat", "cat_order", "billnumber", "amount"
        )
    )
