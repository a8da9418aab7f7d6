"""Operators for spreadsheet registers, where only a voucher's first row contains its number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.measures import sum_money
from tillbook.functions.text import blank_to_null, is_filled
from tillbook.operators.relational import lookup
from tillbook.operators.running import BLOCK_ROWS, forward_fill
from tillbook.schemas import MONEY, POSITION_COLUMNS

VOUCHER_KEYS = ["source_file", "vch_no"]
LIST_COLUMNS = ["particulars", "vch_type", "debit", "credit", "vch_date"]


def _drop_opening_balances(sheets: DataFrame) -> DataFrame:
    opening_balances = sheets.groupBy("source_file").agg(
        F.min("row_pos").alias("row_pos")
    )
    return lookup(sheets, opening_balances, POSITION_COLUMNS, "left_anti")


def voucher_rows(sheets: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Forward-fill voucher numbers, dropping opening balances and rows before the first voucher."""
    entries = _drop_opening_balances(sheets).withColumn(
        "vch_no", blank_to_null("vch_no")
    )
    filled = forward_fill(entries, ["source_file"], "row_pos", "vch_no", block_rows)
    return filled.filter(F.col("vch_no").isNotNull())


def unbalanced_vouchers(rows: DataFrame) -> DataFrame:
    """Return vouchers whose debits and credits differ, grouping rows by file and voucher number."""
    vouchers = rows.groupBy(*VOUCHER_KEYS).agg(
        F.min("row_pos").alias("first_pos"),
        F.count("*").alias("n_rows"),
        sum_money("debit").alias("debit"),
        sum_money("credit").alias("credit"),
    )
    difference = (F.col("debit") - F.col("credit")).cast(MONEY)
    return vouchers.withColumn("difference", difference).filter(
        F.col("difference") != 0
    )


def voucher_lists(rows: DataFrame) -> DataFrame:
    """Collect each column into an array per voucher, preserving row order and nulls."""
    sorted_rows = F.sort_array(F.collect_list(F.struct("row_pos", *LIST_COLUMNS)))
    vouchers = rows.groupBy(*VOUCHER_KEYS).agg(
        F.count("*").alias("n_rows"), sorted_rows.alias("rows")
    )
    return vouchers.select(
        *VOUCHER_KEYS, "n_rows", *(f"rows.{name}" for name in LIST_COLUMNS)
    )


def trial_balance(sheets: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compute each account's monthly debits and credits, with opening and closing balances.

    A row is assigned to the month of its voucher's first row. Vouchers without a date sort last.
    """
    voucher_header = F.when(
        is_filled("vch_no"), F.struct(truncate_to_month("vch_date").alias("month"))
    )
    entries = _drop_opening_balances(sheets).withColumn("head", voucher_header)
    filled = forward_fill(entries, ["source_file"], "row_pos", "head", block_rows)
    monthly_totals = (
        filled.filter(
            F.col("head").isNotNull() & F.coalesce("debit", "credit").isNotNull()
        )
        .groupBy(blank_to_null("particulars").alias("account"), "head.month")
        .agg(
            F.count("*").alias("n_rows"),
            *(sum_money(name).alias(name) for name in ("debit", "credit")),
        )
    )
    net_change = F.col("debit") - F.col("credit")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("account").orderBy(F.asc_nulls_last("month"))
    )
    return monthly_totals.select(
        "account",
        "month",
        "n_rows",
        (closing_balance - net_change).cast(MONEY).alias("opening"),
        "debit",
        "credit",
        closing_balance.cast(MONEY).alias("closing"),
    )
