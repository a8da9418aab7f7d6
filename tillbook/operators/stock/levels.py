"""What is on the shelves, set against the stocking policy.

``batches`` is the result of :func:`shop_batches`; ``policy`` is the stocking policy as it is kept.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import (
    null_to_zero,
    to_cents,
    to_money,
    total,
    sum_money,
)
from tillbook.functions.retail import store_number
from tillbook.operators.relational import first_per_key, parse_or_drop, outer_join_all
from tillbook.operators.sales.cleaning import filter_by_period, sale_lines
from tillbook.operators.till_dates import parse_and_filter_dates
from tillbook.periods import Period
from tillbook.rules import StoreRules

SHELF_KEY = ["storecode", "productcode"]


def filter_shop_batches(raw: DataFrame, stores: StoreRules = StoreRules()) -> DataFrame:
    """The batches held by shops, rather than by the wholesale unit, a warehouse or a supplier."""
    return parse_or_drop(
        raw, alternatestorecode=store_number("alternatestorecode", stores)
    )


def units_and_cost_aggs() -> list[Column]:
    cost = to_money(total(to_cents("itemcost") * F.col("stock")))
    return [total("stock").alias("stock"), cost.alias("costval")]


def _drop_null_shelf_keys(rows: DataFrame) -> DataFrame:
    return rows.filter(
        F.col("storecode").isNotNull() & F.col("productcode").isNotNull()
    )


def compute_shelf_stock(batches: DataFrame) -> DataFrame:
    """Units per counter and product."""
    return (
        _drop_null_shelf_keys(batches)
        .groupBy(*SHELF_KEY)
        .agg(total("stock").alias("stock"))
    )


def deduplicate_policy(policy: DataFrame) -> DataFrame:
    """Stocking levels per counter and product; the first row decides for a pair listed twice."""
    levels = _drop_null_shelf_keys(policy).select(
        *SHELF_KEY, "row_pos", "minstock", "maxstock"
    )
    return first_per_key(levels, SHELF_KEY, ["row_pos"]).drop("row_pos")


def compute_stock_valuation(batches: DataFrame) -> DataFrame:
    """Units and their cost per fully named store and product."""
    named = ["alternatestorecode", "storename", "productcode", "productname"]
    return batches.dropna(subset=named).groupBy(*named).agg(*units_and_cost_aggs())


def compute_excess_stock(
    batches: DataFrame, policy: DataFrame, tolerated: int = 2
) -> DataFrame:
    """Each stocked shelf with its policy, and the units above ``tolerated`` times its maximum."""
    excess = F.col("stock") - tolerated * F.col("maxstock")
    category = F.when(F.col("minstock").isNull(), "Non-MinMax").otherwise("MinMax")
    shelves = compute_shelf_stock(batches).join(
        deduplicate_policy(policy), SHELF_KEY, "left"
    )
    return shelves.withColumns(
        {"excessstock": F.when(excess > 0, excess), "mm_category": category}
    )


def build_shelf_overview(
    lines: DataFrame, batches: DataFrame, policy: DataFrame
) -> DataFrame:
    """Sales, stock and policy per counter and product; null where a source lacks the pair."""
    sold = (
        _drop_null_shelf_keys(sale_lines(lines))
        .groupBy(*SHELF_KEY)
        .agg(
            total("quantity").alias("sold_qty"),
            sum_money("amount").alias("sold_amount"),
            F.max("billdate").alias("last_sold"),
        )
    )
    return outer_join_all(
        [sold, compute_shelf_stock(batches), deduplicate_policy(policy)], SHELF_KEY
    )


def compute_expiry_risk(
    batches: DataFrame, lines: DataFrame, pace: Period, as_of: date
) -> DataFrame:
    """The units of each expiry date that stay unsold at the rate of the ``pace`` period.

    Shelves sell the earliest expiry first. The units lost up to an expiry date are then the
    greatest lead that cumulative stock has had over cumulative demand, so two running aggregates
    do the work of a loop. A shelf has one row per expiry date, which the calendar bounds.
    """
    in_stock = _drop_null_shelf_keys(batches).filter(F.col("stock") > 0)
    lots = (
        parse_and_filter_dates(in_stock, "expirydate")
        .groupBy(*SHELF_KEY, "expirydate")
        .agg(total("stock").alias("stock"))
    )
    sold = _drop_null_shelf_keys(sale_lines(filter_by_period(lines, pace))).filter(
        F.col("quantity") > 0
    )
    rates = sold.groupBy(*SHELF_KEY).agg(total("quantity").alias("pace_qty"))

    pace_days = (pace.end - pace.start).days + 1
    demand = F.call_function(
        "div", F.col("pace_qty") * F.col("days_left"), F.lit(pace_days)
    )
    in_order = Window.partitionBy(*SHELF_KEY).orderBy("expirydate")
    stock, lost = F.col("stock"), F.col("lost_so_far")
    at_risk = lost - F.lag(lost, default=0).over(in_order)
    return (
        lots.join(rates, SHELF_KEY, "left")
        .withColumn("pace_qty", null_to_zero("pace_qty"))
        .withColumn(
            "days_left", F.greatest(F.datediff("expirydate", F.lit(as_of)), F.lit(0))
        )
        .withColumn("lead", F.sum(stock).over(in_order) - demand)
        .withColumn("lost_so_far", F.greatest(F.max("lead").over(in_order), F.lit(0)))
        .withColumns({"sellable": stock - at_risk, "at_risk": at_risk})
        .drop("lead", "lost_so_far")
    )
