"""Live sales tables built from raw streams. Results are independent of arrival order and batching.

``span`` sets the partition granularity of the stored table: ``day``, ``week`` or ``month``.
Late-arriving rows cause only the affected partitions to be rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import among, combine_date_and_time, truncate_date
from tillbook.functions.measures import total, sum_money
from tillbook.functions.retail import hour_bucket_label
from tillbook.operators import distinct
from tillbook.operators.sales import hourly, repeat
from tillbook.operators.sales.cleaning import (
    BILL_KEY,
    clean_lines,
    sale_lines,
    filter_valid_headers,
)
from tillbook.periods import expand_months
from tillbook.rules import NEW_CUSTOMER, RepeatRules
from tillbook.schemas import POSITION_COLUMNS
from tillbook.sinks.stored_table import MergedTable
from tillbook.streaming.live import LiveTable, build_merged_live_table


def live_bill_headers(
    raw_headers: DataFrame, folder: str, span: str = "day"
) -> LiveTable:
    """Build a live table of deduplicated bill headers, with occurrence counts in ``copies``.

    Each bill keeps its first header in export order, even if that header arrives last.
    """
    header = F.struct(*POSITION_COLUMNS, "customercode", "newcustomertype", "amount")
    stream_df = filter_valid_headers(raw_headers).select(
        *BILL_KEY, header.alias("first"), F.lit(1).alias("copies")
    )

    def combine(headers: DataFrame) -> DataFrame:
        by_bill = headers.groupBy(*BILL_KEY)
        return by_bill.agg(
            F.min("first").alias("first"), total("copies").alias("copies")
        )

    def finalize(bills: DataFrame) -> DataFrame:
        return bills.select(*BILL_KEY, "first.*", "copies").drop(*POSITION_COLUMNS)

    return build_merged_live_table(
        stream_df, folder, truncate_date("billdate", span), combine, finalize
    )


def live_new_customer_bills(
    raw_lines: DataFrame, raw_headers: DataFrame, folder: str, span: str = "day"
) -> LiveTable:
    """Build a live table of bills that have sale lines and whose first header flags a new customer.

    Both streams are merged into one row per bill, so lines and headers match however far apart
    they arrive. A late header that is earlier in export order can still invalidate a match.
    """
    lines = sale_lines(clean_lines(raw_lines)).dropna(subset="billnumber")
    lines = lines.select(
        *BILL_KEY,
        "customercode",
        F.lit(1).alias("n_lines"),
        F.col("amount").alias("newcustsale"),
    )
    header = F.struct(
        *POSITION_COLUMNS, (F.col("newcustomertype") == NEW_CUSTOMER).alias("is_new")
    )
    headers = filter_valid_headers(raw_headers).select(
        *BILL_KEY, header.alias("header")
    )

    def combine(partial_bills: DataFrame) -> DataFrame:
        return partial_bills.groupBy(*BILL_KEY).agg(
            F.min("customercode").alias("customercode"),
            total("n_lines").alias("n_lines"),
            sum_money("newcustsale").alias("newcustsale"),
            F.min("header").alias("header"),
        )

    def finalize(bills: DataFrame) -> DataFrame:
        return bills.filter(F.col("header.is_new") & (F.col("n_lines") > 0)).drop(
            "header"
        )

    stream_df = lines.unionByName(headers, allowMissingColumns=True)
    return build_merged_live_table(
        stream_df, folder, truncate_date("billdate", span), combine, finalize
    )


def live_hourly_sales(
    raw_lines: DataFrame, folder: str, span: str = "day"
) -> LiveTable:
    """Build a live table of distinct bill counts and revenue for each hour with sales.

    Bill numbers are stored as bitmaps to avoid double counting across batches.
    """

    def combine(bills: DataFrame) -> DataFrame:
        return distinct.union_bitmaps(
            bills, hourly.STORE_HOUR_KEY, sum_money("amount").alias("amount")
        )

    def finalize(bills: DataFrame) -> DataFrame:
        hourly_totals = bills.groupBy(*hourly.STORE_HOUR_KEY).agg(
            hour_bucket_label("cat_order").alias("cat"),
            distinct.count().alias("billnumber"),
            sum_money("amount").alias("amount"),
        )
        return hourly_totals.drop("cat_order")

    stream_df = hourly.assign_hour_buckets(clean_lines(raw_lines))
    partition_col = truncate_date("billdate", span)
    stream_df = stream_df.select(
        *hourly.STORE_HOUR_KEY, *distinct.encode_bitmap("billnumber"), "amount"
    )
    return build_merged_live_table(stream_df, folder, partition_col, combine, finalize)


def live_repeat_customers(
    raw_lines: DataFrame, folder: str, rules: RepeatRules = RepeatRules()
) -> LiveTable:
    """Build a live table of monthly repeat customers per store.

    A late-arriving line also updates the results for subsequent months.
    """
    stream_df = repeat.filter_visit_lines(clean_lines(raw_lines))
    stream_df = stream_df.select(*repeat.STORE_CUSTOMER_KEY, "month", "cents")
    finalize = partial(repeat.monthly_repeat_customers, rules=rules)
    live_table = build_merged_live_table(
        stream_df, folder, F.col("month"), repeat.customer_months, finalize
    )

    def read(months: Sequence[date] | None = None) -> DataFrame:
        if months is None:
            return live_table.read()
        required_months = expand_months(months, before=rules.lookback_months)
        return live_table.read(required_months).filter(among("month", months))

    return replace(live_table, read=read)


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_break", F.col("started_at") > max_previous_end + F.lit(max_gap)
        )
        .withColumn("spell", F.count_if("after_break").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            total("n_lines").alias("n_lines"),
            sum_money("amount").alias("amount"),
        )
        .drop("spell")
    )


def live_counter_sessions(
    raw_lines: DataFrame,
    folder: str,
    span: str = "day",
    max_gap: timedelta = timedelta(hours=1),
) -> LiveTable:
    """Build a live table of billing sessions per store and salesperson.

    A late-arriving line may merge two sessions. Stored sessions are split at midnight, so a batch
    needs only its own dates and each window partition covers at most one day of minute-level rows.
    Sessions that cross midnight are merged on read.
    """
    salesperson_key = ["storecode", "salesmanname"]
    bucketed_lines = hourly.assign_hour_buckets(clean_lines(raw_lines)).filter(
        F.col("salesmanname").isNotNull()
    )
    billed_at = combine_date_and_time("billdate", "billtime")
    stream_df = bucketed_lines.select(
        *salesperson_key, billed_at.alias("started_at"), "amount"
    )

    def aggregate_by_minute(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*salesperson_key, "started_at").agg(
            F.col("started_at").alias("ended_at"),
            F.count("*").alias("n_lines"),
            sum_money("amount").alias("amount"),
        )

    def combine(sessions: DataFrame) -> DataFrame:
        daily_sessions = sessions.withColumn("day", F.to_date("started_at"))
        return merge_sessions(daily_sessions, [*salesperson_key, "day"], max_gap).drop(
            "day"
        )

    partition_col = truncate_date("started_at", span)
    table = MergedTable.like(
        aggregate_by_minute(stream_df), f"{folder}/table", partition_col, combine
    )
    return LiveTable(
        stream_df,
        folder,
        apply=lambda batch_df, batch_id: table.merge(
            batch_id, aggregate_by_minute(batch_df)
        ),
        read=lambda: merge_sessions(table.read(), salesperson_key, max_gap),
    )
