"""Sales metrics for repeat customers of the same store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_literal, month_index
from tillbook.functions.measures import to_cents, to_money, total
from tillbook.operators.relational import lookup
from tillbook.operators.sales.months import (
    explode_month_masks,
    merge_masks,
    build_month_masks,
)
from tillbook.operators.sales.products import with_label_flags, with_product_class
from tillbook.rules import SALE, RepeatRules
from tillbook.workspace import materialize

STORE_CUSTOMER_KEY = ["alternatestorecode", "customercode"]
REPORT_KEY = ["billdate", "alternatestorecode", "username", "month"]

DEFAULT_RULES = RepeatRules()


def filter_visit_lines(lines: DataFrame) -> DataFrame:
    """Keep sale bill lines that have both a salesperson and a customer, regardless of amount."""
    has_identifiers = (
        F.col("salesmanname").isNotNull() & F.col("customercode").isNotNull()
    )
    return lines.filter((F.col("billseries") == SALE) & has_identifiers).withColumns(
        {"username": F.col("salesmanname"), "cents": to_cents("amount")}
    )


def flag_lookback(
    df: DataFrame,
    keys: Sequence[str],
    lookback_months: int,
    flag: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Flag rows whose key also occurs in the previous ``lookback_months`` calendar months.

    Keys are looked up in ``history`` if given, otherwise in ``df``. Each key's months are collected
    into a set, bounded by the number of calendar months, and joined back. A window would cause skew
    by putting all of a busy store's walk-in visits in one task.
    """
    row_month = month_index("month")
    months_by_key = (df if history is None else history).groupBy(*keys)
    months_by_key = months_by_key.agg(F.collect_set(row_month).alias("_months"))
    lookback_range = F.sequence(row_month - lookback_months, row_month - 1)
    return (
        lookup(df, months_by_key.filter(F.size("_months") > 1), keys)
        .withColumn(
            flag, F.coalesce(F.arrays_overlap("_months", lookback_range), F.lit(False))
        )
        .drop("_months")
    )


def get_months_with_history(df: DataFrame, lookback_months: int) -> DataFrame:
    """Return the months whose previous ``lookback_months`` months all occur in ``df``."""
    next_months = F.array(
        *(F.add_months("month", offset) for offset in range(1, lookback_months + 1))
    )
    candidates = (
        df.select("month").distinct().select(F.explode(next_months).alias("month"))
    )
    return (
        candidates.groupBy("month")
        .count()
        .filter(F.col("count") == lookback_months)
        .select("month")
    )


def _filter_reportable_months(
    flagged: DataFrame, visits: DataFrame, rules: RepeatRules
) -> DataFrame:
    """Drop months with incomplete history, which would understate the repeat rate."""
    reportable_months = get_months_with_history(visits, rules.lookback_months)
    return lookup(flagged, reportable_months, ["month"], "left_semi")


def visit_masks(lines: DataFrame) -> DataFrame:
    """Build bitmasks of purchase months per source file, store and customer."""
    return build_month_masks(
        filter_visit_lines(lines), ["source_file", *STORE_CUSTOMER_KEY]
    )


def build_customer_history(
    masks: DataFrame, month: date, rules: RepeatRules = DEFAULT_RULES
) -> DataFrame:
    """Collect the visit ``months`` and ``repeat_months`` for each store and customer.

    ``repeat_now`` indicates whether a visit in ``month`` would count as a repeat.
    """

    def is_repeat(visit_month: Column) -> Column:
        lookback_start = F.add_months(visit_month, -rules.lookback_months)
        return F.exists("months", lambda m: (m >= lookback_start) & (m < visit_month))

    visit_months = explode_month_masks(
        merge_masks(masks, STORE_CUSTOMER_KEY), STORE_CUSTOMER_KEY
    )
    return (
        visit_months.groupBy(*STORE_CUSTOMER_KEY)
        .agg(F.sort_array(F.collect_list("month")).alias("months"))
        .withColumn("repeat_months", F.filter("months", is_repeat))
        .withColumn("repeat_now", is_repeat(date_literal(month.replace(day=1))))
    )


def repeat_customers(
    lines: DataFrame,
    labels: DataFrame,
    rules: RepeatRules = DEFAULT_RULES,
    masks: DataFrame | None = None,
) -> DataFrame:
    """Compute daily sales per salesperson, plus repeat-customer visits, sales and generic sales.

    A visit is one customer with one salesperson on one day, regardless of the number of bills. If
    stored ``masks`` of earlier visits are given, ``lines`` only needs to cover the reported months.
    """
    labelled = with_label_flags(
        filter_visit_lines(lines), labels, {"is_generic": rules.generic}
    )
    visits = labelled.groupBy(*REPORT_KEY, "customercode").agg(
        total("cents").alias("cents"),
        total("cents", F.col("is_generic")).alias("generic"),
    )
    visits = materialize(visits, "visits")
    history = visits.select(*STORE_CUSTOMER_KEY, "month")
    if masks is not None:
        history = history.union(explode_month_masks(masks, STORE_CUSTOMER_KEY))
    flagged = flag_lookback(
        visits, STORE_CUSTOMER_KEY, rules.lookback_months, "is_repeat", history
    )
    is_repeat = F.col("is_repeat")
    return (
        _filter_reportable_months(flagged, history, rules)
        .groupBy(*REPORT_KEY)
        .agg(
            to_money(total("cents")).alias("amount"),
            to_money(total("cents", is_repeat)).alias("repeatsale"),
            F.count_if(is_repeat).alias("repeatbills"),
            to_money(total("generic", is_repeat)).alias("repeatgenericsale"),
        )
    )


def repeat_acute_chronic(
    lines: DataFrame, chronic: DataFrame, rules: RepeatRules = DEFAULT_RULES
) -> DataFrame:
    """Break down the repeat-customer report by product class. Amounts reconcile with that report.

    ``repeat_customers`` counts customers returning to the store. ``refill_customers`` is the subset
    who previously bought the same class there, which indicates retention for chronic patients.
    """
    classified = with_product_class(filter_visit_lines(lines), chronic)
    visits = classified.groupBy(*REPORT_KEY, "acutechronic", "customercode").agg(
        total("cents").alias("cents")
    )
    visits = materialize(visits, "visits")
    refill_key = [*STORE_CUSTOMER_KEY, "acutechronic"]
    flagged = flag_lookback(
        visits, STORE_CUSTOMER_KEY, rules.lookback_months, "is_repeat"
    )
    flagged = flag_lookback(flagged, refill_key, rules.lookback_months, "is_refill")
    is_repeat = F.col("is_repeat")
    is_refill = F.col("is_refill")
    return (
        _filter_reportable_months(flagged, visits, rules)
        .groupBy(*REPORT_KEY, "acutechronic")
        .agg(
            F.count("*").alias("customers"),
            to_money(total("cents")).alias("amount"),
            F.count_if(is_repeat).alias("repeat_customers"),
            to_money(total("cents", is_repeat)).alias("repeatsale"),
            F.count_if(is_refill).alias("refill_customers"),
            to_money(total("cents", is_refill)).alias("refillsale"),
        )
    )


def customer_months(visits: DataFrame) -> DataFrame:
    """Sum spending per store, customer and month. Can be reapplied to merge partial results."""
    return visits.groupBy(*STORE_CUSTOMER_KEY, "month").agg(
        total("cents").alias("cents")
    )


def monthly_repeat_customers(
    spending: DataFrame, rules: RepeatRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up ``customer_months`` to total and repeat customers and sales per store and month."""
    is_repeat = F.col("is_repeat")
    return (
        flag_lookback(spending, STORE_CUSTOMER_KEY, rules.lookback_months, "is_repeat")
        .groupBy("alternatestorecode", "month")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(is_repeat).alias("repeat_customers"),
            to_money(total("cents")).alias("amount"),
            to_money(total("cents", is_repeat)).alias("repeatsale"),
        )
    )
