"""Data quality checks on the exports: completeness, consistency and data entry accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import fiscal_year, is_clock_time, truncate_to_month
from tillbook.functions.measures import (
    null_to_zero,
    to_cents,
    to_money,
    total,
    sum_money,
)
from tillbook.functions.retail import is_known_customer
from tillbook.functions.text import parse_digits
from tillbook.operators.relational import (
    as_of_join,
    parse_or_drop,
    last_per_key,
    lookup,
    bloom_prefilter,
)
from tillbook.operators.running import (
    BLOCK_COL,
    BLOCK_ROWS,
    add_running_aggs_by_order,
    running_max,
)
from tillbook.operators.sales.cleaning import (
    BILL_KEY,
    deduplicate_headers,
    filter_known_customer_sales,
    line_rejection_reason,
)
from tillbook.operators.till_dates import parse_and_filter_dates
from tillbook.rules import NEW_CUSTOMER, RETURN, SALE, StoreRules
from tillbook.schemas import MONEY, POSITION_COLUMNS
from tillbook.workspace import materialize

ROWS_PER_TASK = 1 << 19


def build_quality_report(
    raw_lines: DataFrame,
    stores: StoreRules = StoreRules(),
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Report row count, amount, invalid times and exact duplicates per export and verdict.

    Rows are aggregated map-side. Only rows with a duplicate hash are shuffled and compared in full.
    Each task counts about ``task_rows`` distinct rows regardless of input size.
    """
    columns = raw_lines.drop("row_pos").columns
    parallelism = raw_lines.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(raw_lines.count() // task_rows + 1, parallelism)
    hashed = raw_lines.withColumn("_hash", F.xxhash64(*columns))
    duplicate_hashes = materialize(
        _count_duplicates(hashed, ["_hash"], n_partitions).select("_hash"),
        "shared-hashes",
    )
    duplicates = _count_duplicates(
        bloom_prefilter(hashed, duplicate_hashes, "_hash"), columns, n_partitions
    )

    is_raw_line = F.isnull("_repeats")
    verdict = F.coalesce(line_rejection_reason(stores), F.lit("kept"))
    unioned = raw_lines.unionByName(duplicates, allowMissingColumns=True)
    return unioned.groupBy("source_file", verdict.alias("verdict")).agg(
        F.count_if(is_raw_line).alias("n_rows"),
        to_money(total(to_cents("amount"), is_raw_line)).alias("amount"),
        F.count_if(is_raw_line & ~is_clock_time("billtime")).alias("n_bad_times"),
        total("_repeats").alias("n_repeats"),
    )


def _count_duplicates(
    df: DataFrame, columns: Sequence[str], n_partitions: int
) -> DataFrame:
    """Return duplicated values of ``columns``, with the number of extra occurrences as ``_repeats``.

    Counts are pre-aggregated per block of row positions, so frequent values do not cause skew.
    """
    with_blocks = df.withColumn(BLOCK_COL, F.floor(F.col("row_pos") / BLOCK_ROWS))
    block_counts = (
        with_blocks.repartition(n_partitions, *columns, BLOCK_COL)
        .groupBy(*columns, BLOCK_COL)
        .count()
    )
    grouped = block_counts.repartition(n_partitions, *columns).groupBy(*columns)
    return grouped.agg((F.sum("count") - 1).alias("_repeats")).filter(
        F.col("_repeats") > 0
    )


def reconcile_bills(raw_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Reconcile each sale bill's line total, for any store and sign, against its header amount."""
    sale_lines = raw_lines.filter(
        (F.col("billseries") == SALE)
        & F.col("storecode").isNotNull()
        & F.col("billnumber").isNotNull()
    )
    line_totals = (
        parse_and_filter_dates(sale_lines, "billdate")
        .groupBy(*BILL_KEY)
        .agg(F.count("*").alias("n_lines"), sum_money("amount").alias("line_amount"))
    )
    header_amounts = deduplicate_headers(
        headers.select(*BILL_KEY, *POSITION_COLUMNS, "amount")
    )
    difference = (F.col("amount") - F.col("line_amount")).cast(MONEY)
    outcome = (
        F.when(F.col("amount").isNull(), "no_header")
        .when(F.col("line_amount").isNull(), "no_lines")
        .when(difference == 0, "matched")
        .otherwise("amount_differs")
    )
    return line_totals.join(header_amounts, BILL_KEY, "full").select(
        *BILL_KEY,
        null_to_zero("n_lines").alias("n_lines"),
        "line_amount",
        F.col("amount").alias("header_amount"),
        difference.alias("difference"),
        outcome.alias("outcome"),
    )


def find_bill_number_gaps(raw_headers: DataFrame) -> DataFrame:
    """Find gaps in each sales counter's bill number series, which restarts every fiscal year.

    Each gap is one row regardless of length, so a mistyped huge number adds no cost. Each series is
    split into balanced blocks regardless of how its numbers are distributed.
    """
    series_keys = ["storecode", "billseries", "fiscal_year"]
    eligible_headers = raw_headers.filter(
        F.col("storecode").isNotNull() & F.col("billseries").isin(SALE, RETURN)
    )
    numbers = (
        parse_or_drop(
            parse_and_filter_dates(eligible_headers, "billdate"),
            number=parse_digits("billnumber"),
        )
        .withColumn("fiscal_year", fiscal_year("billdate"))
        .select(*series_keys, "number")
        .distinct()
    )
    with_previous = add_running_aggs_by_order(
        numbers,
        series_keys,
        ["number"],
        {"previous": running_max("number")},
        include_current=False,
    )
    number = F.col("number")
    previous = F.col("previous")
    return with_previous.filter(number - previous > 1).select(
        *series_keys,
        (previous + 1).alias("gap_start"),
        (number - 1).alias("gap_end"),
        (number - previous - 1).alias("n_missing"),
    )


def audit_new_customer_flags(headers: DataFrame) -> DataFrame:
    """Compare new-customer flags with first purchase dates, per sales counter and month."""
    is_flagged = F.col("marked")
    flags = headers.select(
        *BILL_KEY,
        *POSITION_COLUMNS,
        F.when(is_known_customer(), F.col("customercode")).alias("customercode"),
        F.col("newcustomertype").eqNullSafe(NEW_CUSTOMER).alias("marked"),
    )
    daily_counts = (
        deduplicate_headers(flags)
        .groupBy("storecode", "billdate", "customercode", is_flagged)
        .count()
    )
    daily_counts = materialize(daily_counts, "customer-days")
    first_dates = daily_counts.groupBy("customercode").agg(
        F.min("billdate").alias("first_day")
    )
    is_first_day = F.col("billdate") == F.col("first_day")
    return (
        lookup(daily_counts, first_dates, ["customercode"])
        .groupBy("storecode", truncate_to_month("billdate").alias("month"))
        .agg(
            total("count").alias("bills"),
            total("count", is_flagged).alias("marked"),
            total("count", is_flagged & F.col("customercode").isNull()).alias(
                "anonymous"
            ),
            total("count", is_flagged & is_first_day).alias("confirmed"),
            total("count", is_flagged & ~is_first_day).alias("seen_before"),
            total("count", ~is_flagged & is_first_day).alias("unmarked_first"),
        )
    )


def match_returns_to_sales(lines: DataFrame) -> DataFrame:
    """As-of join each return line to the latest sale for the same store, customer and product."""
    join_keys = ["alternatestorecode", "customercode", "productcode"]
    columns = [*join_keys, "billdate", *POSITION_COLUMNS, "amount"]
    returns = materialize(
        lines.filter(F.col("billseries") == RETURN).select(*columns), "returns"
    )
    return_keys = returns.select(*join_keys).distinct()
    candidates = lookup(
        filter_known_customer_sales(lines), return_keys, join_keys, "left_semi"
    )
    sales = last_per_key(
        candidates.select(*columns), [*join_keys, "billdate"], POSITION_COLUMNS
    ).select(
        *join_keys,
        "billdate",
        F.col("source_file").alias("sale_file"),
        F.col("row_pos").alias("sale_pos"),
        F.col("billdate").alias("sale_date"),
        F.col("amount").alias("sale_amount"),
    )
    return as_of_join(returns, sales, join_keys, "billdate").select(
        *POSITION_COLUMNS,
        "billdate",
        "amount",
        "sale_file",
        "sale_pos",
        "sale_date",
        "sale_amount",
        F.datediff("billdate", "sale_date").alias("days_after"),
    )
