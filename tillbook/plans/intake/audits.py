"""Data quality and audit jobs for the sales exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.sales import audit, prices
from tillbook.plans.inputs import Tables


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's valid lines, and its rejected lines by reason."""
    return audit.build_quality_report(Tables(spark, data_dir)["sales_detail"])


def bill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sale bill's line total with its header."""
    tables = Tables(spark, data_dir)
    return audit.reconcile_bills(tables["sales_detail"], tables.headers())


def bill_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each counter's bill number sequence."""
    return audit.find_bill_number_gaps(Tables(spark, data_dir)["sales_abstract"])


def new_customer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new-customer flags per counter that are confirmed by purchase history."""
    return audit.audit_new_customer_flags(Tables(spark, data_dir).headers())


def returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to its most likely original sale."""
    return audit.match_returns_to_sales(Tables(spark, data_dir).lines())


def price_outliers(spark: SparkSession, data_dir: str, *, factor: int = 3) -> DataFrame:
    """Find sale lines whose unit price is an outlier for that product and month."""
    return prices.find_price_outlier_lines(
        Tables(spark, data_dir)["sales_detail"], factor
    )
