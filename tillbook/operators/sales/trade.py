"""Daily lines, bills, customers and revenue per store, mergeable with late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import to_cents, to_money, total
from tillbook.operators import distinct
from tillbook.operators.sales.cleaning import export_month
from tillbook.schemas import DATE, LONG, MONEY, make_schema

STORE_DAY_KEY = ["billdate", "alternatestorecode"]
REPORT_SCHEMA = make_schema(
    billdate=DATE,
    alternatestorecode=LONG,
    export_month=DATE,
    n_lines=LONG,
    bills=LONG,
    customers=LONG,
    amount=MONEY,
)

# Bill numbers are scoped to a counter and series, so each pair has its own set, as do customers.
_SET_KEY = [*STORE_DAY_KEY, "numbering"]
_CUSTOMERS = "customers"


def summarize(lines: DataFrame) -> DataFrame:
    """Aggregate cleaned lines into bill and customer bitmaps, with totals on the bill rows."""
    bill_scope = F.concat_ws("/", "storecode", "billseries").alias("numbering")
    customer_scope = F.lit(_CUSTOMERS).alias("numbering")
    bitmap_entries = F.array(
        F.struct(bill_scope, *distinct.encode_bitmap("billnumber")),
        F.struct(customer_scope, *distinct.encode_bitmap("customercode")),
    )
    is_bill = F.col("numbering") != _CUSTOMERS
    bitmaps = distinct.union_bitmaps(
        lines.select(*STORE_DAY_KEY, "source_file", "amount", F.inline(bitmap_entries)),
        [*_SET_KEY, "source_file"],
        F.count_if(is_bill).alias("n_lines"),
        total(to_cents("amount"), is_bill).alias("cents"),
    )
    return bitmaps.withColumn("export_month", export_month()).drop("source_file")


def merge(summaries: DataFrame) -> DataFrame:
    """Merge summaries from any set of exports. The result is independent of their order."""
    sums = (total(name).alias(name) for name in ("n_lines", "cents"))
    return distinct.union_bitmaps(
        summaries, _SET_KEY, *sums, F.max("export_month").alias("export_month")
    )


def build_report(merged: DataFrame) -> DataFrame:
    """Build ``REPORT_SCHEMA`` rows, each with the latest export month that contributed lines."""
    is_customer = F.col("numbering") == _CUSTOMERS
    return merged.groupBy(*STORE_DAY_KEY).agg(
        F.max("export_month").alias("export_month"),
        total("n_lines").alias("n_lines"),
        distinct.count(~is_customer).alias("bills"),
        distinct.count(is_customer).alias("customers"),
        to_money(total("cents")).alias("amount"),
    )
