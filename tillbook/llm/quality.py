"""Text quality classification with a byte-level convolutional network.

The network needs no tokenizer or vocabulary, so it works for any language. It is trained on a
bounded sample of labelled documents. Its weights, about 130 kB, are sent to the executors in the
task closure, and scoring requires no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import storage
from tillbook.llm import byte_network, labelled
from tillbook.llm.texts import corpus_bytes, text_bytes, text_slices

# Dropping good text costs more than keeping some low-quality text, so the threshold is below 0.5.
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    network: byte_network.Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        network = self.network

        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for batch_slice in text_slices(texts):
                    yield pa.array(network.probabilities(texts[batch_slice]))

        return F.arrow_udf(predict_probabilities, "double")(text_bytes(text))


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 3000,
    sample_bytes: int = 8 << 20,
    steps: int = 800,
) -> QualityModel:
    """Train a model on the ``quality`` column of ``labels``, where 1 means high quality.

    Sampling takes at most ``sample_documents`` whole documents per class, and stops once a class
    reaches ``sample_bytes``. Class priors are estimated from all labels. Null labels and ids are
    ignored, and an id with several labels is positive if any of them is. Unless both classes have
    examples, every text gets the same score, which is 0.5 if there are no labels at all.
    """
    binary_labels = labelled.get_binary_labels(labels, "quality")
    sample = labelled.sample(
        corpus_bytes(docs), binary_labels, sample_documents, sample_bytes
    )
    network = byte_network.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps
    )
    num_positive, num_negative = binary_labels.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    return QualityModel(
        network.with_odds_times((num_positive + 1) / (num_negative + 1))
    )


def save(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write the weights to a new JSON file, so that later corpora are scored consistently."""
    layers = model.network._asdict().items()
    serialized = {
        name: {"type": layer.dtype.name, "weights": layer.tolist()}
        for name, layer in layers
    }
    storage.write_new(spark, path, json.dumps(serialized))


def load(spark: SparkSession, path: str) -> QualityModel:
    serialized = json.loads(storage.read_text(spark, path)).items()
    layers = {
        name: np.array(layer["weights"], layer["type"]) for name, layer in serialized
    }
    return QualityModel(byte_network.Network(**layers))


def classify(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``).

    Texts are never truncated, and null text is treated as empty. Duplicate rows and null ids are
    scored normally. Other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that :func:`classify` rates high quality, preserving all columns and duplicates."""
    return docs.filter(model.score("text") >= threshold)
