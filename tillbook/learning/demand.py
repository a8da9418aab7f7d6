"""Forecast next month's unit sales per store and product."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import total
from tillbook.learning.linear import linear_predictor
from tillbook.operators.relational import lookup
from tillbook.operators.sales.cleaning import filter_by_period
from tillbook.operators.stock.movement import (
    STORE_PRODUCT_KEY,
    filter_lines_with_units_sold,
)
from tillbook.periods import Period
from tillbook.workspace import materialize

HISTORY_MONTHS = 3


def get_required_period(month: date) -> Period:
    """Return the period covering the forecast month, the prior (training) month and its lookback."""
    return Period.months_until(month, HISTORY_MONTHS + 2)


def _build_examples(series_df: DataFrame, target_index: int) -> DataFrame:
    """Build features and labels at month ``target_index`` for recently sold store-product pairs.

    Most pairs have too sparse a history to forecast from alone. So in addition to its own mean
    monthly sales, each gets the rate expected if the store sold the chain-wide product mix.
    """
    units = F.col("units")
    sales_rate = (
        sum(units[target_index - lag] for lag in range(1, HISTORY_MONTHS + 1))
        / HISTORY_MONTHS
    )
    pairs_df = series_df.select(
        *STORE_PRODUCT_KEY,
        sales_rate.alias("pace"),
        units[target_index - 1].alias("last_qty"),
        units[target_index].alias("actual_qty"),
    ).filter(F.col("pace") > 0)
    product_rates_df = pairs_df.groupBy("productcode").agg(
        F.sum("pace").alias("product_pace")
    )
    store_rates_df = pairs_df.groupBy("alternatestorecode").agg(
        F.sum("pace").alias("store_pace")
    )
    expected_rate = (
        F.col("product_pace")
        * F.col("store_pace")
        / pairs_df.agg(F.sum("pace")).scalar()
    )
    enriched_df = lookup(
        lookup(pairs_df, product_rates_df, ["productcode"]),
        store_rates_df,
        ["alternatestorecode"],
    )
    return enriched_df.withColumn("inputs", F.array("pace", "last_qty", expected_rate))


def demand_forecast(lines_df: DataFrame, month: date) -> DataFrame:
    """Return ``forecast_qty`` for ``month``, with prior and actual units, per recently sold pair.

    A ridge regression is trained on the same features shifted back one month, so no data from
    ``month`` leaks into the forecast. If the training set is empty or its labels are constant,
    the forecast falls back to the store-product pair's recent monthly mean.
    """
    period = get_required_period(month)
    monthly_totals = [
        total("quantity", F.col("month") == month_start)
        for month_start in period.months
    ]
    series = filter_lines_with_units_sold(filter_by_period(lines_df, period)).groupBy(
        *STORE_PRODUCT_KEY
    )
    series = materialize(
        series.agg(F.array(*monthly_totals).alias("units")), "monthly-units"
    )
    training_df = materialize(_build_examples(series, HISTORY_MONTHS), "examples")
    scoring_df = _build_examples(series, HISTORY_MONTHS + 1)

    min_label, max_label = training_df.agg(
        F.min("actual_qty"), F.max("actual_qty")
    ).first()
    if min_label == max_label:
        forecast = F.col("pace")
    else:
        regression = LinearRegression(
            labelCol="actual_qty", regParam=0.1, solver="normal"
        )
        model = regression.fit(
            training_df.withColumn("features", array_to_vector(F.col("inputs")))
        )
        forecast = F.greatest(linear_predictor(model, "inputs"), F.lit(0.0))
    return scoring_df.select(
        *STORE_PRODUCT_KEY, "last_qty", "actual_qty", forecast.alias("forecast_qty")
    )
