from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, values
from tests.llm.corpus import documents, make_edge_case_rows
from tillbook.llm import jobs, katz, word_ids


class ReferenceKatzModel:
    """In-memory Katz back-off model, implemented directly from the definition."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.ngrams(text)):
            for start in range(order):
                self.followers[ngram[start:-1]][ngram[-1]] += 1
        self.seen = Counter(
            (len(h), n) for h, c in self.followers.items() for n in c.values()
        )
        n1, n2 = self.seen[0, 1], self.seen[0, 2]
        self.unknown_words = max(
            n1 * (n1 - 1) // (2 * n2 + 2), len(self.followers[()]), 1
        )

    def ngrams(self, text):
        tokens = (
            ["start"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return list(zip(*(tokens[n:] for n in range(self.order))))

    def discounted(self, context, count):
        n = [self.seen[len(context), freq] for freq in range(7)]
        if count > 5 or not n[count] or (correction := 6 * n[6] / max(n[1], 1)) >= 1:
            return count
        ratio = ((count + 1) * n[count + 1] / n[count] / count - correction) / (
            1 - correction
        )
        return count * ratio if 0 < ratio < 1 else count

    @cache
    def total_and_weight(self, context):
        word_counts = self.followers[context]
        discount = sum(
            count - self.discounted(context, count) for count in word_counts.values()
        )
        total = word_counts.total() + (discount == 0)
        if not context:
            return total, (discount or 1) / total / self.unknown_words
        lower_order_mass = sum(
            self.probability(context[1:], word) for word in word_counts
        )
        return total, (discount or 1) / total / (1 - lower_order_mass)

    def probability(self, context, word):
        total, weight = self.total_and_weight(context)
        if count := self.followers[context][word]:
            return self.discounted(context, count) / total
        return weight * self.probability(context[1:], word) if context else weight

    def row(self, text):
        unigram_counts = self.followers[()]
        ngrams = self.ngrams(text)
        counts = [unigram_counts[ngram[-1]] for ngram in ngrams]
        smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        probabilities = {
            ngram: self.probability(ngram[:-1], ngram[-1]) for ngram in set(ngrams)
        }
        score = math.fsum(math.log10(probabilities[ngram]) for ngram in ngrams)
        return len(ngrams), sum(map(bool, counts)), base_score, score


def chatter(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(25)))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference(spark, order):
    rows = make_edge_case_rows(
        [*map(chatter, range(120)), "w1 w2 " * 30_000, "always together " * 9]
    )
    is_training = {doc_id: doc_id is not None and doc_id % 4 != 0 for doc_id, _ in rows}
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if is_training[doc_id]], order
    )
    assert any(
        reference.discounted(("w",) * (order - 1), count) < count
        for count in range(1, 6)
    )

    corpus = word_ids.encode(
        documents(spark, rows), F.col("doc_id") % 4 != 0, block_bytes=400
    )
    actual = katz.score(corpus, katz.train(corpus, order, shard_tokens=9000))
    assert_same_rows(
        actual, [(n, is_training[n], *reference.row(text)) for n, text in rows]
    )


def test_limited_fan_out_preserves_scores_on_training_and_new_corpora(spark):
    texts = list(map(chatter, range(90)))
    new_texts = list(map(chatter, range(70, 130)))
    reference = ReferenceKatzModel(texts[:80], 4)
    docs = documents(spark, enumerate(texts))
    corpus = word_ids.encode(docs, F.col("doc_id") < 80, block_bytes=1500, fan_out=3)
    model = katz.train(corpus, 4, shard_tokens=100, fan_out=3)
    assert model.vocabulary.shards > 3 and model.layout.shards > 9

    expected = [(n, n < 80, *reference.row(text)) for n, text in enumerate(texts)]
    assert_same_rows(katz.score(corpus, model), expected)
    new_corpus = word_ids.encode(
        documents(spark, enumerate(new_texts)), False, model.vocabulary, 900, 3
    )
    expected_new = [
        (n, False, *reference.row(text)) for n, text in enumerate(new_texts)
    ]
    assert_same_rows(katz.score(new_corpus, model), expected_new)
    with pytest.raises(ValueError, match="own vocabulary"):
        katz.train(new_corpus)


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKatzModel(
        [*map(chatter, range(30)), "always together " * 9], 3
    )
    for context in [
        (),
        (b"w1",),
        (b"always",),
        ("start", "start"),
        (b"w1", b"w2"),
        (b"?", b"w1"),
    ]:
        known_mass = sum(
            reference.probability(context, word) for word in reference.followers[()]
        )
        assert known_mass + reference.unknown_words * reference.probability(
            context, b"?"
        ) == pytest.approx(1)


def test_saved_model_scores_new_corpus(spark, tmp_path):
    texts = list(map(chatter, range(60)))
    new_texts = ["w1 w1 w2", "never seen words"]
    katz.save(
        katz.train(word_ids.encode(documents(spark, enumerate(texts)))), str(tmp_path)
    )
    model = katz.load(spark, str(tmp_path))
    corpus = word_ids.encode(
        documents(spark, enumerate(new_texts)), False, model.vocabulary
    )
    actual = values(katz.score(corpus, model))
    reference = ReferenceKatzModel(texts, len(model.discounts))
    assert_same_rows(
        actual, [(n, False, *reference.row(text)) for n, text in enumerate(new_texts)]
    )
    assert actual[0][-1] > actual[1][-1]


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_log_probability_is_zero_without_training_data(spark, rows):
    corpus = word_ids.encode(documents(spark, rows), training=False)
    assert values(katz.score(corpus, katz.train(corpus))) == [
        (1, False, 3, 0, 0, 0)
    ] * len(rows)


def test_model_beats_unigram_baseline_on_most_held_out_documents(spark, large_data):
    held_out = jobs.language_model_scores(spark, large_data).filter("held_out")
    win_rate = held_out.agg(
        F.avg((F.col("score") > F.col("base_score")).cast("int"))
    ).first()[0]
    assert win_rate > 0.9
