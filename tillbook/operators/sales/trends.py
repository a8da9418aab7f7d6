"""Sales totals, margins, rankings and rolling-window metrics for the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.measures import (
    safe_divide,
    to_cents,
    to_money,
    total,
    sum_money,
)
from tillbook.functions.retail import is_known_customer
from tillbook.operators.relational import lookup
from tillbook.operators.running import add_running_aggs_by_order, running_sum
from tillbook.operators.sales.cleaning import sale_lines
from tillbook.operators.sales.products import with_label_flags
from tillbook.rules import GENERIC, LabelRule
from tillbook.workspace import materialize

PRODUCT_DAY_KEY = ["billdate", "alternatestorecode", "productcode"]
NO_DEPARTMENT = "(none)"


def compute_daily_store_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line count and amount per day and store, including returns."""
    return lines.groupBy("billdate", "alternatestorecode").agg(
        F.count("*").alias("n_lines"), sum_money("amount").alias("amount")
    )


def compute_daily_product_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line count, quantity, amount and source file count per day, store and product."""
    return (
        lines.filter(F.col("productcode").isNotNull())
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            total("quantity").alias("quantity"),
            sum_money("amount").alias("amount"),
            F.count_distinct("source_file").alias("n_files"),
        )
    )


def add_product_totals(totals: DataFrame) -> DataFrame:
    """Merge :func:`compute_daily_product_totals` results from different exports."""
    return totals.groupBy(*PRODUCT_DAY_KEY).agg(
        total("n_lines").alias("n_lines"),
        total("quantity").alias("quantity"),
        sum_money("amount").alias("amount"),
        total("n_files").alias("n_files"),
    )


def margin_rollup(lines: DataFrame) -> DataFrame:
    """Roll up bill count, sales, cost and margin by month, store and department.

    Distinct bill counts are not additive across departments or stores, so each bill is
    pre-aggregated to one row per store and department, and one representative row is counted at
    each level. All subtotals are then sums over the small finest-grain aggregate, which avoids
    shuffling the lines once per level.
    """
    rollup_cols = ["month", "alternatestorecode", "department"]
    measure_cols = ["amount", "basevalue", "costofsale"]
    bill_subtotals = (
        sale_lines(lines)
        .withColumn("department", F.coalesce("department", F.lit(NO_DEPARTMENT)))
        .groupBy(*rollup_cols, "storecode", "billdate", "billnumber")
        .agg(*(total(to_cents(name)).alias(name) for name in measure_cols))
    )
    bill_window = Window.partitionBy("storecode", "billdate", "billnumber").orderBy(
        *rollup_cols
    )
    has_bill_number = F.col("billnumber").isNotNull()
    previous_store = F.col("previous_store")
    is_first_in_store = ~previous_store.eqNullSafe(F.col("alternatestorecode"))
    base_totals = (
        bill_subtotals.withColumn(
            "previous_store", F.lag("alternatestorecode").over(bill_window)
        )
        .groupBy(*rollup_cols)
        .agg(
            F.count_if(has_bill_number).alias("department_bills"),
            F.count_if(has_bill_number & is_first_in_store).alias("store_bills"),
            F.count_if(has_bill_number & previous_store.isNull()).alias("chain_bills"),
            *(total(name).alias(name) for name in measure_cols),
        )
    )
    # A rollup of empty input has no grand total, so add an all-null row to guarantee one.
    padded = base_totals.unionByName(
        lines.sparkSession.range(0, 1, 1, 1).drop("id"), True
    )
    rolled_up = padded.rollup(*rollup_cols).agg(
        (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("rollup_level"),
        *(total(name).alias(name) for name in base_totals.drop(*rollup_cols).columns),
    )
    level = F.col("rollup_level")
    margin = F.col("basevalue") - F.col("costofsale")
    bill_count = (
        F.when(level == 3, F.col("department_bills"))
        .when(level == 2, F.col("store_bills"))
        .otherwise(F.col("chain_bills"))
    )
    return rolled_up.filter((level == 0) | F.col("month").isNotNull()).select(
        level,
        *rollup_cols,
        bill_count.alias("bills"),
        *(to_money(name).alias(name) for name in measure_cols),
        to_money(margin).alias("margin"),
        safe_divide(margin, "basevalue").alias("margin_rate"),
    )


def salesperson_ranking(
    lines: DataFrame, labels: DataFrame, generic_rule: LabelRule = GENERIC
) -> DataFrame:
    """Rank salespeople by monthly sales per store and chain-wide, and add their generic share.

    A store's staff fits in one window partition. Chain-wide headcount grows with the number of
    stores, so the chain rank is computed in blocks.
    """
    attributed_lines = sale_lines(lines).filter(F.col("salesmanname").isNotNull())
    salesperson_totals = (
        with_label_flags(attributed_lines, labels, {"is_generic": generic_rule})
        .groupBy("month", "alternatestorecode", F.col("salesmanname").alias("username"))
        .agg(
            sum_money("amount").alias("amount"),
            sum_money("amount", F.col("is_generic")).alias("gensale"),
        )
    )
    salesperson_totals = materialize(salesperson_totals, "salespeople")
    tie_counts = salesperson_totals.groupBy("month", "amount").count()
    rank_offsets = add_running_aggs_by_order(
        tie_counts,
        ["month"],
        [F.desc("amount")],
        {"ahead": running_sum("count")},
        include_current=False,
    )
    store_window = Window.partitionBy("month", "alternatestorecode").orderBy(
        F.desc("amount")
    )
    return lookup(salesperson_totals, rank_offsets, ["month", "amount"]).select(
        *salesperson_totals.columns,
        safe_divide("gensale", "amount").alias("generic_share"),
        F.rank().over(store_window).alias("store_rank"),
        (F.col("ahead") + 1).cast("int").alias("chain_rank"),
    )


def compute_rolling_store_sales(
    lines: DataFrame, sales_days: int = 7, active_days: int = 28
) -> DataFrame:
    """Compute daily, trailing and month-to-date sales and the active customer count per store.

    Each customer visit emits a +1 event, followed by a -1 event at the next visit or after
    ``active_days``, whichever comes first. The running sum of these deltas is an exact sliding
    distinct count that avoids exploding each visit to every day it covers. Window partitions hold
    at most one row per calendar day.
    """
    store_col = "alternatestorecode"
    day = F.col("billdate")
    visits = (
        sale_lines(lines)
        .groupBy(
            store_col,
            day,
            F.when(is_known_customer(), F.col("customercode")).alias("customer"),
        )
        .agg(total(to_cents("amount")).alias("cents"))
    )
    next_visit = F.lead(day).over(
        Window.partitionBy("customer", store_col).orderBy(day)
    )
    customer_delta = F.col("customer").isNotNull().cast("long")
    events = F.array(
        F.struct(day, customer_delta.alias("change"), "cents"),
        F.struct(F.col("until"), -customer_delta, F.lit(None).cast("long")).cast(
            "struct<billdate: date, change: long, cents: long>"
        ),
    )
    daily_totals = (
        visits.withColumn("until", F.least(next_visit, F.date_add(day, active_days)))
        .select(store_col, F.inline(events))
        .groupBy(store_col, day)
        .agg(F.sum("change").alias("change"), F.sum("cents").alias("cents"))
    )
    cumulative_window = Window.partitionBy(store_col).orderBy(F.unix_date(day))
    trailing_window = cumulative_window.rangeBetween(1 - sales_days, 0)
    mtd_window = Window.partitionBy(store_col, truncate_to_month(day)).orderBy(day)
    return daily_totals.select(
        store_col,
        day,
        to_money("cents").alias("amount"),
        to_money(F.sum("cents").over(trailing_window)).alias(f"amount_{sales_days}d"),
        to_money(F.sum("cents").over(mtd_window)).alias("amount_mtd"),
        F.sum("change").over(cumulative_window).alias(f"customers_{active_days}d"),
    ).filter(F.col("amount").isNotNull())
