"""Replenishment orders and stock transfers between counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.running import (
    add_running_aggs_by_order,
    add_running_aggs_by_position,
    running_max,
    running_sum,
)
from tillbook.operators.stock.levels import (
    SHELF_KEY,
    compute_excess_stock,
    deduplicate_policy,
    compute_shelf_stock,
)


def compute_replenishment_orders(batches: DataFrame, policy: DataFrame) -> DataFrame:
    """Compute order quantities for shelves below minimum stock, treating negative stock as zero."""
    return (
        deduplicate_policy(policy)
        .join(compute_shelf_stock(batches), SHELF_KEY, "left")
        .select(
            *SHELF_KEY,
            F.greatest("stock", F.lit(0)).alias("stock"),
            "minstock",
            "maxstock",
        )
        .filter(F.col("minstock") > F.col("stock"))
        .withColumn("order_qty", F.greatest("minstock", "maxstock") - F.col("stock"))
    )


def build_transfer_plan(batches: DataFrame, policy: DataFrame) -> DataFrame:
    """Plan transfers per product, matching the largest surpluses to the largest shortages.

    Cumulative sums turn surpluses and shortages into intervals, and each overlap between a surplus
    and a shortage is a transfer. Every overlap begins at the start of one of its two intervals, so
    a single sweep over the start points finds them all without a per-product cross join.
    """
    shortages = compute_replenishment_orders(batches, policy).select(
        *SHELF_KEY, "order_qty"
    )
    surpluses = (
        compute_excess_stock(batches, policy).select(*SHELF_KEY, "excessstock").dropna()
    )
    imbalances = shortages.join(surpluses, SHELF_KEY, "full").select(
        *SHELF_KEY,
        F.col("order_qty").isNull().alias("gives"),
        F.coalesce("order_qty", "excessstock").alias("units"),
    )
    intervals = add_running_aggs_by_order(
        imbalances,
        ["productcode", "gives"],
        [F.desc("units"), "storecode"],
        {"end": running_sum("units")},
    )

    is_surplus = F.col("gives")
    start = F.col("end") - F.col("units")
    interval = F.struct("end", "storecode")
    candidates = add_running_aggs_by_position(
        intervals.withColumn("step", 2 * start + is_surplus.cast("int")),
        ["productcode"],
        "step",
        {
            "giver": running_max(F.when(is_surplus, interval)),
            "taker": running_max(F.when(~is_surplus, interval)),
        },
    )
    return candidates.filter(
        (F.col("giver.end") > start) & (F.col("taker.end") > start)
    ).select(
        "productcode",
        F.col("giver.storecode").alias("from_storecode"),
        F.col("taker.storecode").alias("to_storecode"),
        (F.least("giver.end", "taker.end") - start).alias("units"),
    )
