"""Evaluate a fitted linear model as a column expression, to avoid serialising it with each task."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features_col: str
) -> Column:
    """Return the intercept plus the dot product of the coefficients and the ``features_col`` array."""
    terms = (
        F.get(features_col, i) * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
