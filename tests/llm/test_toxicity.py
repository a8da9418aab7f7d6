from __future__ import annotations

import math
import random
import re
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows, prose
from tillbook.llm import jobs, toxicity
from tillbook.llm.dictionaries import make_compressor

# These insults are made up for the test.
INSULTS = ["grumpwit", "zzyfflop", "quorchbag", "snurgly"]


def insulting(seed: int, words: int, insults=INSULTS) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 40):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


def make_toxicity_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [(insulting if n % 4 == 0 else prose)(n, 20 + n) for n in range(240)]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (240, 0),
    ]
    return toxicity.train(
        documents(spark, make_edge_case_rows(texts)),
        make_toxicity_labels_df(spark, labels),
    )


def test_model_classifies_unseen_texts_regardless_of_insult_position(spark, model):
    long_text = prose(1000, 60_000)
    toxic_texts = [
        insulting(1001, 50),
        insulting(1002, 50, ["GRUMPWITS!", "quorchbaggery"]),
        f"{long_text} {insulting(1003, 200)}",
    ]
    clean_texts = [prose(1004, 50), long_text, *EDGE_CASE_TEXTS]
    scores_df = toxicity.classify(
        documents(spark, enumerate(toxic_texts + clean_texts)), model
    )
    assert [row[2] for row in values(scores_df)] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert all(0 <= score <= 1 for (score,) in values(scores_df, "score"))


def reference_score(model: toxicity.ToxicityModel, text: str | None) -> float:
    """Score a text by compressing each sliding window and counting flagged windows per passage."""
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    remaining, windows = b" %b " % b" ".join(word.ljust(4, b"_") for word in words), []
    while len(remaining) > 60:
        windows, remaining = [*windows, remaining[:60]], remaining[40:]
    toxic_sizes, clean_sizes = (
        make_compressor(d)([*windows, remaining]) for d in astuple(model.dictionaries)
    )
    flags = [
        clean_size - toxic_size >= model.margin
        for toxic_size, clean_size in zip(toxic_sizes, clean_sizes)
    ]
    max_flag_counts = [
        max(sum(flags[n : n + size]) for n in range(len(flags))) for size in (32, 160)
    ]
    features = map(math.log1p, [min(len(flags), 160) / 32, *max_flag_counts])
    return 1 / (1 + math.exp(-math.sumprod(features, model.weights) - model.intercept))


def test_scores_match_reference_on_edge_cases(spark, model):
    rows = make_edge_case_rows(
        [insulting(1, 9), f"{insulting(2, 300)} {prose(3, 2000)} {insulting(4, 900)}"]
    )
    scores_df = toxicity.classify(documents(spark, rows), model).drop("predicted")
    assert_same_rows(
        scores_df, [(doc_id, reference_score(model, text)) for doc_id, text in rows]
    )


def count_holdout_errors(spark, texts: list[str], **train_kwargs) -> int:
    """Label every third text toxic, hold out the last twelve, and count errors on the holdout set."""
    docs_df = documents(spark, enumerate(texts))
    train_size = len(texts) - 12
    labels_df = make_toxicity_labels_df(
        spark, [(n, int(n % 3 == 0)) for n in range(train_size)]
    )
    predictions = values(
        toxicity.classify(docs_df, toxicity.train(docs_df, labels_df, **train_kwargs))
    )
    return sum(
        predicted != (doc_id % 3 == 0)
        for doc_id, _, predicted in predictions[train_size:]
    )


def test_model_learns_from_ends_of_long_texts_when_sample_is_capped(spark):
    texts = [
        f"{prose(n, 3000)} {(prose if n % 3 else insulting)(-n, 200)}"
        for n in range(132)
    ]
    assert count_holdout_errors(spark, texts, sample_bytes=500_000) == 0


def test_model_learns_toxic_phrase_made_of_benign_words(spark):
    toxic_phrase = "nobody here wants people like you around".split()
    texts = []
    for n in range(240):
        rng = random.Random(n)
        words = prose(n, 80).split()
        for fragment in toxic_phrase if n % 3 else [" ".join(toxic_phrase)]:
            words.insert(rng.randrange(len(words)), fragment)
        texts.append(" ".join(words))
    assert count_holdout_errors(spark, texts) == 0


def test_drop_toxic_preserves_clean_rows_with_duplicate_and_null_ids(spark, model):
    clean_rows = make_edge_case_rows([prose(1005, 40)])
    docs_df = documents(spark, [*clean_rows, (0, insulting(1006, 40))])
    assert values(toxicity.drop_toxic(docs_df, model)) == values(
        documents(spark, clean_rows)
    )
    assert toxicity.classify(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, marks):
    docs_df = documents(spark, make_edge_case_rows([insulting(1, 40)]))
    scores_df = toxicity.classify(
        docs_df, toxicity.train(docs_df, make_toxicity_labels_df(spark, marks))
    )
    assert {row[0] for row in values(scores_df, "predicted")} == {0}


def test_model_predicts_held_out_labels(spark, large_data):
    labels_df = jobs.read_corpus_table(spark, large_data, "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, large_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    flag_rates = dict(held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.01
