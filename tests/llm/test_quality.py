from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import values
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tillbook.llm import byte_network, jobs, labelled, quality
from tillbook.llm.byte_network import (
    CHUNK_BYTES,
    CHUNK_STEP,
    FILTER_BYTES,
    PADDING,
    Network,
)
from tillbook.llm.texts import corpus_bytes


def reference_score(network: Network, text: str | None) -> float:
    """Score a text with a naive chunk-by-chunk forward pass over one-hot encoded bytes."""
    data = list((text or "").encode())
    activations = []
    last_start = max(len(data) - CHUNK_BYTES, 0)
    for start in [*range(0, last_start, CHUNK_STEP), last_start]:
        chunk = data[start : start + CHUNK_BYTES]
        one_hot = np.eye(PADDING + 1)[chunk + [PADDING] * (CHUNK_BYTES - len(chunk))]
        offsets = range(CHUNK_BYTES - FILTER_BYTES + 1)
        conv_outputs = [
            np.tensordot(one_hot[n : n + FILTER_BYTES], network.filters)
            for n in offsets
        ]
        inputs = [*np.max(conv_outputs, axis=0), len(chunk) / CHUNK_BYTES, 1]
        activations.append(np.tanh(inputs @ network.hidden))
    logit = [
        *np.mean(activations, axis=0),
        *np.max(activations, axis=0),
        1,
    ] @ network.output
    return 1 / (1 + math.exp(-logit))


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(1)
    filters, hidden, output = Network.untrained(rng)
    return Network(filters.astype(float), hidden, rng.normal(size=len(output)))


def make_quality_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_scores_match_reference_on_edge_cases(spark, network):
    rows = make_edge_case_rows(
        [prose(1, 700), *("é" * 50 + "x" * n for n in (27, 28, 29, 140, 141))]
    )
    actual = quality.classify(
        documents(spark, rows), quality.QualityModel(network)
    ).collect()
    assert sorted(str(row.doc_id) for row in actual) == sorted(
        str(doc_id) for doc_id, _ in rows
    )
    for doc_id, score, predicted in actual:
        assert score == pytest.approx(reference_score(network, dict(rows)[doc_id]))
        assert predicted == (score >= 0.3)


@pytest.mark.parametrize("most", [1, 3, 10])
def test_scores_are_independent_of_chunk_batch_size(network, monkeypatch, most):
    monkeypatch.setattr(byte_network, "_CHUNKS_IN_MEMORY", most)
    texts = ["", prose(1, 300), "short", "", "", prose(2, 150), ""]
    scores = network.probabilities(pa.array(["left out", *texts], pa.binary())[1:])
    assert scores == pytest.approx([reference_score(network, text) for text in texts])


def test_peak_memory_does_not_grow_with_text_length():
    network = Network.untrained(np.random.default_rng(1))
    peaks = []
    for size in (2 << 20, 12 << 20):
        texts = pa.array([b"a word. " * (size // 8)])
        tracemalloc.start()
        network.probabilities(texts)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.2 * peaks[0]


def test_reloaded_model_produces_identical_scores(spark, tmp_path):
    docs_df = documents(
        spark, [(1, prose(1, 80)), (2, "$$$ | ###"), (3, prose(3, 50)), (4, None)]
    )
    model = quality.train(
        docs_df, make_quality_labels_df(spark, [(1, 1), (2, 0)]), steps=5
    )
    quality.save(spark, model, path := f"{tmp_path}/quality.json")
    scores = values(quality.classify(docs_df, quality.load(spark, path)))
    assert (
        scores == values(quality.classify(docs_df, model))
        and scores[0][1] > scores[1][1]
    )
    with pytest.raises(OSError):
        quality.save(spark, model, path)


def test_gradient_matches_finite_differences(network):
    texts = pa.array([prose(2, 90).encode(), b"", b"ab" * 300, b"short"])
    labels = np.array([1, 0, 0, 1])
    rng = np.random.default_rng(2)

    def compute_loss(weights: Network) -> float:
        return -np.log(np.abs(1 - labels - weights.probabilities(texts))).mean()

    for name, gradient in network.gradient(texts, labels)._asdict().items():
        step = rng.normal(0, 1e-8, gradient.shape)
        perturbed = (
            network._replace(**{name: getattr(network, name) + delta})
            for delta in (step, -step)
        )
        central_difference = np.subtract(*map(compute_loss, perturbed)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_model_learns_to_detect_junk_at_end_of_long_texts(spark):
    def make_text(doc_id: int, num_words: int) -> str:
        return prose(doc_id, num_words) + ("" if doc_id % 2 else " $$$ | ### | $$$")

    docs_df = documents(spark, [(n, make_text(n, 30 + n % 5 * 700)) for n in range(60)])
    labels = [(n, n % 2) for n in range(60)] + [(1, 0), (2, None), (None, 1)]
    model = quality.train(docs_df, make_quality_labels_df(spark, labels), steps=120)
    rows = [
        (n, make_text(n, num_words))
        for n, num_words in enumerate([50, 50, 40_000, 40_000], 100)
    ]
    filtered_df = quality.drop_low_quality(documents(spark, [*rows, rows[1]]), model)
    assert values(filtered_df) == values(documents(spark, [rows[1], rows[1], rows[3]]))


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, make_edge_case_rows(["some text"]))
    model = quality.train(docs_df, make_quality_labels_df(spark, labels))
    assert all(
        row.score == pytest.approx(score)
        for row in quality.classify(docs_df, model).collect()
    )


def test_empty_input_produces_no_scores(spark):
    docs_df = documents(spark, [])
    assert (
        quality.classify(
            docs_df,
            quality.train(docs_df, make_quality_labels_df(spark, [(1, 1), (2, 0)])),
        ).count()
        == 0
    )


def test_sample_respects_limits_without_truncating_texts(spark):
    texts = {n: prose(n, 5000 if n < 2 else 20).encode() for n in range(200)}
    docs_df = corpus_bytes(
        documents(spark, [(n, text.decode()) for n, text in texts.items()] * 2)
    )
    labels_df = labelled.get_binary_labels(
        make_quality_labels_df(spark, [(n, int(n > 0)) for n in texts]), "quality"
    )
    sample = labelled.sample(docs_df, labels_df, documents=500, size=4000).to_pylist()
    negatives, positives = (
        [row["text"] for row in sample if row["label"] == label] for label in (0, 1)
    )
    assert negatives == [texts[0]]
    assert len(set(positives)) == len(positives) and set(positives) < set(
        texts.values()
    )
    assert 4000 <= sum(map(len, positives)) < 4200


def test_model_predicts_held_out_labels(spark, large_data):
    labels_df = jobs.read_corpus_table(spark, large_data, "labels")
    held_out_df = (
        jobs.quality_scores(spark, large_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(held_out_df.groupBy("quality").agg(F.avg("predicted")).collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
