"""Validation and parsing of the tills' detail (bill line) and abstract (bill header) exports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    parse_clock_hour,
    is_clock_time,
    truncate_to_month,
    parse_date,
    parse_till_date,
    is_in_period,
)
from tillbook.functions.retail import is_known_customer, salesperson, store_number
from tillbook.functions.text import any_of, is_filled
from tillbook.operators.relational import first_per_key, parse_or_drop, lookup
from tillbook.operators.till_dates import parse_and_filter_dates
from tillbook.periods import MONTH_NAMES, Period, detail_export_name
from tillbook.rules import NEW_CUSTOMER, RETURN, SALE, StoreRules
from tillbook.schemas import POSITION_COLUMNS

# Bill numbers restart and are assigned per sales counter, so the key needs all three columns.
BILL_KEY = ["storecode", "billdate", "billnumber"]

_MAX_PREFILTER_MONTHS = 24


def _with_bill_date(raw_rows: DataFrame, period: Period | None) -> DataFrame:
    """Parse ``billdate`` and keep the rows where it is valid and within the period.

    Rows are prefiltered on the date string's month/year suffix. Parquet can apply that predicate to
    whole row groups, and it avoids parsing dates from other months.
    """
    if period and len(period.months) <= _MAX_PREFILTER_MONTHS:
        suffixes = (f"{month.month}/{month.year:04d}" for month in period.months)
        raw_rows = raw_rows.filter(
            any_of(F.col("billdate").endswith(suffix) for suffix in suffixes)
        )
    parsed = parse_and_filter_dates(raw_rows, "billdate")
    return parsed.filter(is_in_period("billdate", period)) if period else parsed


def typed_lines(
    raw_lines: DataFrame,
    period: Period | None = None,
    stores: StoreRules = StoreRules(),
) -> DataFrame:
    """Parse sale and return lines with a valid reporting store and date. ``storecode`` may be null."""
    transactions = _with_bill_date(
        raw_lines.filter(F.col("billseries").isin(SALE, RETURN)), period
    )
    valid_lines = parse_or_drop(
        transactions, alternatestorecode=store_number("alternatestorecode", stores)
    )
    return valid_lines.withColumns(
        {
            "month": truncate_to_month("billdate"),
            "billhour": parse_clock_hour("billtime"),
            "quantity": F.col("quantity").cast("long"),
        }
    )


def clean_lines(
    raw_lines: DataFrame,
    period: Period | None = None,
    stores: StoreRules = StoreRules(),
) -> DataFrame:
    """Return the valid lines used in reports. Duplicates and amounts of any sign are kept.

    A missing salesperson stays null, because some reports exclude such lines and others show them
    under a placeholder.
    """
    return typed_lines(raw_lines.filter(F.col("storecode").isNotNull()), period, stores)


def format_report_lines(lines: DataFrame, *first_cols: str) -> DataFrame:
    """Move store and time columns to the front and use a placeholder for a missing salesperson."""
    store_cols = ["alternatestorecode", "storecode"]
    time_cols = ["billdate", "month", "billhour"]
    leading_cols = [*first_cols, *POSITION_COLUMNS, *store_cols, *time_cols]
    formatted = lines.withColumn("salesmanname", salesperson())
    return formatted.select(
        *leading_cols, *lines.drop(*leading_cols, "billtime").columns
    )


def line_rejection_reason(stores: StoreRules = StoreRules()) -> Column:
    """Return the first reason :func:`clean_lines` would drop a raw line, or null if it is valid."""
    store = F.col("alternatestorecode")
    series = F.col("billseries")
    return (
        F.when(F.col("storecode").isNull() | ~is_filled(store), "missing_store")
        .when(store.isin(*stores.excluded), "excluded_store")
        .when(store_number(store, stores).isNull(), "bad_store")
        .when(series.isNull() | ~series.isin(SALE, RETURN), "other_series")
        .when(parse_till_date("billdate").isNull(), "bad_date")
    )


def get_rejected_lines(
    raw_lines: DataFrame, stores: StoreRules = StoreRules(), need_time: bool = False
) -> DataFrame:
    """Return rejected raw lines with a ``reason``. ``need_time`` also rejects invalid times."""
    time_reason = F.when(F.lit(need_time) & ~is_clock_time("billtime"), "bad_time")
    return parse_or_drop(
        raw_lines, reason=F.coalesce(line_rejection_reason(stores), time_reason)
    )


def filter_by_period(lines: DataFrame, period: Period | None) -> DataFrame:
    """Filter clean lines to a period, pruning the fact table's other month partitions."""
    if period is None:
        return lines
    return lines.filter(
        is_in_period("month", Period(period.months[0], period.end))
    ).filter(is_in_period("billdate", period))


def filter_by_export_months(df: DataFrame, months: Iterable[date]) -> DataFrame:
    """Keep rows from the detail exports for the given months, regardless of bill date."""
    return df.filter(
        any_of(F.col("source_file").endswith(detail_export_name(m)) for m in months)
    )


def export_month() -> Column:
    """Parse the month from a detail export's file name. Returns null for any other file."""
    pattern = rf"WS_((?:{'|'.join(MONTH_NAMES)})_[0-9]{{4}})_Detail\.csv\z"
    month = F.translate(F.regexp_extract("source_file", pattern, 1), "_", "-")
    return parse_date(F.concat(F.lit("1-"), month), "d-MMM-yyyy")


def filter_on_time_lines(lines: DataFrame) -> DataFrame:
    """Keep lines delivered in their own month's export, excluding late-arriving lines."""
    expected_file = F.date_format("month", "'WS_'MMM'_'yyyy'_Detail.csv'")
    return lines.filter(F.col("source_file").endswith(expected_file))


def sale_lines(lines: DataFrame) -> DataFrame:
    """Keep sale lines with a positive amount."""
    return lines.filter((F.col("billseries") == SALE) & (F.col("amount") > 0))


def filter_known_customer_sales(lines: DataFrame) -> DataFrame:
    return sale_lines(lines).filter(is_known_customer())


def filter_valid_headers(
    raw_headers: DataFrame, period: Period | None = None
) -> DataFrame:
    """Keep complete sale headers with a positive amount. A bill may still have multiple headers."""
    complete_headers = sale_lines(raw_headers).filter(
        F.col("storecode").isNotNull()
        & F.col("billnumber").isNotNull()
        & is_filled("alternatestorecode")
        & is_filled("storename")
    )
    return _with_bill_date(complete_headers, period).select(
        *BILL_KEY, "customercode", "newcustomertype", "amount", *POSITION_COLUMNS
    )


def deduplicate_headers(headers: DataFrame) -> DataFrame:
    """Keep the first valid header for each bill, in export order."""
    return first_per_key(headers, BILL_KEY, POSITION_COLUMNS)


def with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Left join sale lines to the new-customer flag and amount from their bill's first header."""
    header_cols = *BILL_KEY, "newcustomertype", F.col("amount").alias("bill_amount")
    sale_lines = lines.filter(F.col("billseries") == SALE)
    return lookup(
        sale_lines, deduplicate_headers(headers).select(*header_cols), BILL_KEY
    ).select(
        *POSITION_COLUMNS,
        *BILL_KEY,
        "customercode",
        "amount",
        "newcustomertype",
        "bill_amount",
    )


def get_new_customer_bills(headers: DataFrame) -> DataFrame:
    """Return the keys of bills whose first header has the new-customer flag."""
    is_flagged = F.col("newcustomertype") == NEW_CUSTOMER
    flags = deduplicate_headers(
        headers.select(*BILL_KEY, *POSITION_COLUMNS, is_flagged.alias("marked"))
    )
    return flags.filter("marked").select(*BILL_KEY)
