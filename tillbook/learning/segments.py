"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import sum_money
from tillbook.operators.sales.cleaning import filter_known_customer_sales
from tillbook.workspace import materialize

RFM_FEATURES = ["recency_days", "visit_days", "amount"]


def customer_segments(
    lines: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each known customer's RFM features and k-means ``segment``.

    Segments are numbered from 0 in ascending order of spend. Recency is relative to the latest
    visit of any customer. The features are heavy-tailed and in different units, so they are
    log-transformed and standardised before clustering.
    """
    customers = (
        filter_known_customer_sales(lines)
        .groupBy("customercode")
        .agg(
            F.max("billdate").alias("last_date"),
            F.count_distinct("billdate").alias("visit_days"),
            sum_money("amount").alias("amount"),
        )
    )
    customers = materialize(customers, "customers")
    latest_date = customers.agg(F.max("last_date").cast("string")).first()[0]
    customers = customers.withColumn(
        "recency_days", F.datediff(F.lit(latest_date), "last_date")
    )
    if latest_date is None:
        return customers.select(
            "customercode", *RFM_FEATURES, F.lit(0).alias("segment")
        )

    log_features = [F.log1p(feature) for feature in RFM_FEATURES]
    stats = customers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.005, solver="row").fit(
        features_df
    )
    centroid_spend = [
        centroid[RFM_FEATURES.index("amount")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        "customercode", *RFM_FEATURES, segment.alias("segment")
    )
