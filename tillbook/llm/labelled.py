"""Binary labels and size-limited samples of labelled documents for training classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Texts larger than the per-class byte budget divided by this factor are sampled last.
_PARTITION_QUOTA_FACTOR = 16


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``: true if any label is true. Nulls are ignored."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("boolean")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max(label_col).alias("label"))


def sample(texts: DataFrame, labels: DataFrame, documents: int, size: int) -> pa.Table:
    """Sample the ``label`` and full ``text`` of up to ``documents`` ids per class.

    Ids are selected in hash order until the class reaches ``size`` bytes. Texts are deduplicated
    within each class and never truncated.
    """
    id_hash = F.xxhash64("doc_id")
    positives, negatives = (
        labels.filter(F.col("label") == label).orderBy(id_hash).limit(documents)
        for label in (True, False)
    )
    length = F.length("text")
    label_window = Window.partitionBy("label").orderBy(
        length > size // _PARTITION_QUOTA_FACTOR, "draw", "text"
    )
    return (
        texts.join(F.broadcast(positives.union(negatives)), "doc_id")
        .groupBy("label", "text")
        .agg(F.min(id_hash).alias("draw"))
        .withColumn("taken_before", F.sum(length).over(label_window) - length)
        .filter(F.col("taken_before") < size)
        .select("label", "text")
        .toArrow()
        .sort_by([("text", "ascending"), ("label", "ascending")])
    )
