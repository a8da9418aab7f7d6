"""Predict which recent customers will make a repeat purchase at the same store."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import to_cents, total
from tillbook.learning.linear import linear_predictor
from tillbook.operators.sales.cleaning import (
    filter_by_period,
    filter_known_customer_sales,
)
from tillbook.operators.sales.repeat import STORE_CUSTOMER_KEY
from tillbook.periods import Period, month_start
from tillbook.workspace import materialize

HISTORY_MONTHS = 3


def period_needed(month: date) -> Period:
    """Return the period covering ``month``, the preceding training month and its lookback window."""
    return Period.months_until(month, HISTORY_MONTHS + 2)


def _build_examples(visits: DataFrame, month: date) -> DataFrame:
    """Build recent customers' features as of the start of ``month``, with that month's outcome."""
    bill_date = F.col("billdate")
    cutoff_date = F.lit(month)
    in_lookback = (bill_date >= month_start(month, -HISTORY_MONTHS)) & (
        bill_date < cutoff_date
    )
    last_date = F.max(F.when(in_lookback, bill_date))
    recency_days = F.datediff(cutoff_date, last_date)
    features = F.array(
        recency_days / 30,
        F.log1p(recency_days),
        F.datediff(last_date, F.min(F.when(in_lookback, bill_date))) / 30,
        F.log1p(F.count_if(in_lookback)),
        F.log1p(F.count_if(F.col("month") == month_start(month, -1))),
        F.log1p(total("cents", in_lookback)),
    )
    customers = visits.groupBy(*STORE_CUSTOMER_KEY).agg(
        last_date.alias("last_date"),
        F.max(F.col("month") == month).alias("came_back"),
        features.alias("inputs"),
    )
    return customers.dropna(subset="last_date")


def repeat_propensity(lines: DataFrame, month: date) -> DataFrame:
    """Return each recent customer's same-store repeat probability and actual outcome for ``month``.

    A logistic regression is trained on the previous month's outcomes, so no data from ``month``
    leaks into the scores. If either class is missing from the training set, every customer gets
    the Laplace-smoothed repeat rate.
    """
    visits = (
        filter_known_customer_sales(filter_by_period(lines, period_needed(month)))
        .groupBy(*STORE_CUSTOMER_KEY, "month", "billdate")
        .agg(total(to_cents("amount")).alias("cents"))
    )
    visits = materialize(visits, "visits")
    train_df = materialize(_build_examples(visits, month_start(month, -1)), "examples")

    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("came_back")
    ).first()
    if 0 < num_positives < num_examples:
        labelled_df = train_df.withColumns(
            {
                "features": array_to_vector(F.col("inputs")),
                "label": F.col("came_back").cast("int"),
            }
        )
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(labelled_df)
        score = 1 / (1 + F.exp(-linear_predictor(model, "inputs")))
    else:
        score = F.lit((num_positives + 1) / (num_examples + 2))
    return _build_examples(visits, month).withColumn("score", score).drop("inputs")
