"""Compression-based toxicity classification.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each document is split
into overlapping windows of about ten words, and each window is compressed with both dictionaries.
A window is flagged if the toxic dictionary's output is smaller by at least a margin in bytes.
Compression matches both subwords and phrases, so it can flag unseen word forms as well as passages
whose individual words are harmless.

A document is scored on its most heavily flagged passages. The margin and the number of flags that
make a passage toxic are calibrated on all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import labelled
from tillbook.llm.arrays import to_list_array, reduce_lists, release_spare_memory
from tillbook.llm.dictionaries import (
    Dictionaries,
    make_compressor,
    extract_padded_words,
    fit,
)
from tillbook.llm.texts import corpus_bytes, text_bytes, text_slices
from tillbook.operators.relational import bloom_prefilter

# At 64 bytes and above, zstandard also entropy-codes literals, which obscures dictionary matches.
WINDOW_BYTES = 60
WINDOW_STEP = 40
MARGINS = (2, 3, 4, 6, 10)
PASSAGE_WINDOWS = (32, 160)

# Windowing allocates many small objects, whose memory a worker never fully releases.
_BATCH_BYTES = 512 << 10
_RIDGE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    margin: int
    weights: tuple[float, ...]
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is scored as empty text."""
        features = _extract_margin_features(self.dictionaries, text, [self.margin])[0]
        logit = (
            sum(features[i] * weight for i, weight in enumerate(self.weights))
            + self.intercept
        )
        return 1 / (1 + F.exp(-logit))


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 4000,
    sample_bytes: int = 6 << 20,
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in the ``toxic`` column of ``labels``.

    The dictionaries are fitted on at most ``sample_documents`` documents per class, and sampling
    of a class stops once it reaches ``sample_bytes``. Text is never truncated. Null labels and ids
    are ignored, and an id with multiple labels is toxic if any of them is. Without toxic examples,
    the model flags nothing and scores every text below 0.5.
    """
    binary_labels = labelled.get_binary_labels(labels, "toxic")
    texts = corpus_bytes(docs)
    sample = labelled.sample(texts, binary_labels, sample_documents, sample_bytes)
    dictionaries = fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy().astype(bool)
    )
    release_spare_memory()
    return _calibrate(dictionaries, texts, binary_labels)


def classify(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5).

    Text is scored without truncation, and null is treated as empty text. Duplicate rows and null
    ids are scored normally. Extra columns are ignored, and empty input produces no rows.
    """
    scored_df = docs.select("doc_id", model.score("text").alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows :func:`classify` predicts as non-toxic, preserving columns and duplicates."""
    return docs.filter(model.score("text") < 0.5)


def _windows(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return sliding windows over each text's space-joined words, and the window count per text."""
    words = extract_padded_words(texts)
    windows = []
    counts = []
    for text in pc.binary_join(
        to_list_array(words.vocabulary.take(words.codes), words.lengths), b" "
    ):
        padded = b" %b " % text.as_py()
        starts = range(0, max(len(padded) - WINDOW_BYTES + WINDOW_STEP, 1), WINDOW_STEP)
        windows += [padded[start : start + WINDOW_BYTES] for start in starts]
        counts.append(len(starts))
    return windows, np.array(counts)


def _extract_margin_features(
    dictionaries: Dictionaries, text: Column | str, margins: Sequence[int]
) -> Column:
    """For each margin, compute the log-scaled text length and maximum flag counts per passage."""

    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        toxic_compressor = make_compressor(dictionaries.toxic)
        ordinary_compressor = make_compressor(dictionaries.ordinary)
        for texts in batches:
            for batch_slice in text_slices(texts, _BATCH_BYTES):
                windows, counts = _windows(texts[batch_slice])
                bytes_saved = ordinary_compressor(windows) - toxic_compressor(windows)
                margin_features = [
                    _features(bytes_saved >= margin, counts) for margin in margins
                ]
                yield pa.array(np.stack(margin_features, axis=1).tolist())

    return F.arrow_udf(compute_features, "array<array<double>>")(text_bytes(text))


def _features(flagged: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build features, capping length at the longest passage so clean text cannot mask toxicity."""
    flag_counts = reduce_lists(np.add, flagged, lengths)
    flag_positions = np.flatnonzero(flagged)
    text_ends = np.repeat(np.cumsum(lengths), flag_counts)
    features = [np.minimum(lengths, max(PASSAGE_WINDOWS)) / min(PASSAGE_WINDOWS)]
    for passage_size in PASSAGE_WINDOWS:
        end_indices = np.searchsorted(
            flag_positions, np.minimum(flag_positions + passage_size, text_ends)
        )
        features.append(
            reduce_lists(
                np.maximum, end_indices - np.arange(len(flag_positions)), flag_counts
            )
        )
    return np.log1p(np.column_stack(features))


def _calibrate(
    dictionaries: Dictionaries, texts: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Fit a logistic regression for each margin and return the model with the lowest loss.

    Fitting uses a histogram of all labelled texts. The log-scaled features are rounded to the
    nearest 1/8, which bounds the histogram's size.
    """
    margin_features = _extract_margin_features(dictionaries, "text", MARGINS).alias(
        "evidence"
    )
    features_df = (
        bloom_prefilter(texts, labels, "doc_id")
        .select("doc_id", margin_features)
        .join(labels, "doc_id")
    )
    # A non-outer explode would add a filter on the features, making Spark evaluate the UDF twice.
    histogram = (
        features_df.select(
            "label", F.posexplode_outer("evidence").alias("choice", "features")
        )
        .withColumn(
            "features", F.transform("features", lambda value: F.round(value * 8) / 8)
        )
        .groupBy("choice", "label", "features")
        .count()
        .collect()
    )
    fits = []
    for margin_index, margin in enumerate(MARGINS):
        bins = [
            (row.label, row["count"], *row.features, 1)
            for row in histogram
            if row.choice == margin_index
        ]
        # Always include one empty text as a non-toxic example.
        examples = np.array([(False, 1, 0, 0, 0, 1), *sorted(bins)], float)
        fits.append(
            (*_logistic_fit(examples[:, 2:], examples[:, 0], examples[:, 1]), margin)
        )
    _, (*weights, intercept), margin = min(fits)
    return ToxicityModel(dictionaries, margin, tuple(weights), intercept)


def _logistic_fit(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, list[float]]:
    """Fit a ridge logistic regression with damped Newton steps and return the loss and weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + _RIDGE / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (counts * (probs - labels)) + _RIDGE * weights
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        weights = min((weights - step / 4**n for n in range(4)), key=loss)
    return float(loss(weights)), weights.tolist()
