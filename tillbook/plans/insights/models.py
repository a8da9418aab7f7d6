"""Model training and scoring jobs. ``month`` is the first day of the month to predict."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.learning import demand, labels, propensity, recommendations, segments
from tillbook.periods import month_label, month_start
from tillbook.plans.inputs import REPORT_MONTH, Tables


def repeat_propensity(
    spark: SparkSession, data_dir: str, *, month: date = REPORT_MONTH
) -> DataFrame:
    """Predict each recent customer's probability of buying again at the same store in ``month``."""
    lines = Tables(spark, data_dir).lines(propensity.period_needed(month))
    return propensity.repeat_propensity(lines, month)


def demand_forecast(
    spark: SparkSession, data_dir: str, *, month: date = REPORT_MONTH
) -> DataFrame:
    """Forecast the month's units per store and product, alongside actual and prior-month units."""
    lines = Tables(spark, data_dir).lines(demand.get_required_period(month))
    column_renames = {
        "last_qty": f"{month_label(month_start(month, -1))}_qty",
        "actual_qty": f"{month_label(month)}_qty",
    }
    return demand.demand_forecast(lines, month).withColumnsRenamed(column_renames)


def product_label_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category label for every sold product, to fill gaps in the label master."""
    tables = Tables(spark, data_dir)
    return labels.predict_labels(tables.lines(), tables["product_labels"])


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group known customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(Tables(spark, data_dir).lines())


def product_recommendations(
    spark: SparkSession, data_dir: str, *, month: date = REPORT_MONTH
) -> DataFrame:
    """Recommend five products to each known customer, based on sales before ``month``."""
    return recommendations.recommend(
        Tables(spark, data_dir).lines().filter(F.col("month") < month)
    )
