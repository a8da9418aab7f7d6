from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tillbook.llm import de_bruijn, sieve
from tillbook.llm.collocations import CollocationRules, collocations, rank_phrases
from tillbook.llm.texts import WHITE_SPACE, corpus_bytes, hash_words, split_words


def reference_phrase_counts(rows: list[tuple], max_words: int) -> Counter:
    """Count phrases up to ``max_words`` long per language. The empty phrase has the word total."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            counts.update(
                ("und" if lang is None else lang, *words[start:stop])
                for start in range(len(words))
                for stop in range(start, min(start + max_words, len(words)) + 1)
            )
    return counts


def reference_collocations(
    rows: list[tuple], rules: CollocationRules = CollocationRules()
) -> list:
    counts = reference_phrase_counts(rows, rules.most_words)
    candidates = {
        key: a for key, a in counts.items() if len(key) > 2 and a >= rules.least_count
    }
    nested = {
        subphrase
        for (lang, *words), a in candidates.items()
        for size in range(2, len(words))
        for subphrase in (
            (lang, *words[n : n + size]) for n in range(len(words) - size + 1)
        )
        if 100 * a >= rules.nested_percent * counts[subphrase]
    }
    scored = []
    for lang, *words in candidates.keys() - nested:
        a, n = counts[lang, *words], counts[lang,]
        splits = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * a * n // (split[0] * split[1])
        )
        score = 1000 * a * n // (left * right)
        scored.append((lang, -score, -a, b" ".join(words), left, right, n))
    ranks, ranked = Counter(), []
    for lang, score, a, phrase, *rest in sorted(scored):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], phrase.decode(), -a, *rest, -score))
    return [row for row in ranked if row[1] <= rules.top]


def make_multilingual_docs_df(spark, rows):
    rows_with_ids = [(n % 7 or None, *row) for n, row in enumerate(rows)]
    docs = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, text string"
    ).coalesce(3)
    return with_conflicting_columns(docs).withColumns(
        dict.fromkeys(["phrase", "size", "weight"], F.lit(0))
    )


PASSAGE = " ".join(f"w{n}" for n in range(40))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = "a|A|b|c|É|é|d d|\x00|b,|c!\t|\r|\U0001f469|\uffff".split("|")
    texts = [" ".join(rng.choices(words, range(13, 0, -1), k=150)) for _ in range(60)]
    texts += [
        f"{prose(n, 30)} {PASSAGE}; {prose(n, 3)}" for n in range(30)
    ] + EDGE_CASE_TEXTS * 15
    random_rows = [(rng.choice(["en", "en", "und", None, ""]), text) for text in texts]
    return [*random_rows, ("de", "ja " * 200_000), ("fr", "x y"), ("it", None)]


@pytest.mark.parametrize(
    "rules",
    [
        CollocationRules(least_count=4),
        CollocationRules(3, 1, nested_percent=60, top=25),
    ],
    ids=["sieved", "every phrase"],
)
def test_ranking_matches_reference(spark, rows, rules):
    actual = collocations(make_multilingual_docs_df(spark, rows), rules).drop(
        "path_words"
    )
    assert_same_rows(actual, reference_collocations(rows, rules))


def test_graph_recovers_subphrase_counts_and_compacts_shared_passage_into_one_path(
    spark, rows
):
    graph = de_bruijn.build(make_multilingual_docs_df(spark, rows), 5, 6)
    counts = reference_phrase_counts(rows, 5)
    frequent = [
        (key[0], b" ".join(key[1:]).decode(), n) for key, n in counts.items() if n >= 6
    ]
    actual = graph.phrases().select("lang", "phrase", "weight")
    assert_same_rows(actual, [row for row in frequent if row[1]])
    assert_same_rows(
        graph.totals, [(*key, n) for key, n in counts.items() if len(key) == 1]
    )
    passages = graph.paths.filter(
        F.array_contains("words", "w20") & (F.col("lang") == "en")
    )
    assert values(passages, "words") == [(PASSAGE.split(),)]


def test_saved_graph_supports_stricter_rules_and_rejects_looser_rules(
    spark, rows, tmp_path
):
    de_bruijn.save(
        de_bruijn.build(make_multilingual_docs_df(spark, rows), 4, 3), str(tmp_path)
    )
    graph = de_bruijn.load(spark, str(tmp_path))
    for rules in (CollocationRules(4, 12), CollocationRules(3, 3, nested_percent=80)):
        ranked = rank_phrases(graph, rules).drop("path_words")
        assert_same_rows(ranked, reference_collocations(rows, rules))
    for rules in (CollocationRules(5, 3), CollocationRules(4, 2)):
        with pytest.raises(ValueError, match="lacks phrases"):
            rank_phrases(graph, rules)


def test_scores_are_exact_beyond_64_bits(spark):
    n = 10**15 + 7
    a = 10**12 + 1
    left = 3 * 10**13 + 1
    right = 7 * 10**12 + 3
    graph = de_bruijn.PhraseGraph(
        2,
        spark.createDataFrame([("en", ["x", "y"], a)], ["lang", "words", "weight"]),
        spark.createDataFrame(
            [("en", 1, "x", left), ("en", 1, "y", right)],
            "lang string, size int, phrase string, weight long",
        ),
        spark.createDataFrame([("en", n)], ["lang", "n"]),
    )
    score = 1000 * a * n // (left * right)
    expected = [("en", 1, "x y", a, left, right, n, score, 2)]
    assert values(rank_phrases(graph, CollocationRules(most_words=2))) == expected


@pytest.mark.parametrize("empty", [[], [("en", None), (None, " ,")]])
def test_tables_without_words_have_no_phrases(spark, empty):
    assert collocations(make_multilingual_docs_df(spark, empty)).count() == 0


def test_frequency_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    def hash_batch(batch):
        words = split_words(batch["text"], WHITE_SPACE)
        return hash_words(words.vocabulary)[words.codes]

    monkeypatch.setattr(sieve, "_SHARD_TEXT_BYTES", 50_000)
    texts = corpus_bytes(documents(spark, [(n, prose(n, 1000)) for n in range(30)]))
    is_frequent = sieve.build_frequency_filter(texts, hash_batch, 20)
    corpus_batch = texts.toArrow().combine_chunks().to_batches()[0]
    hashes, counts = np.unique(hash_batch(corpus_batch), return_counts=True)
    assert (
        is_frequent(hashes[counts >= 20]).all()
        and is_frequent(hashes[counts < 20]).mean() < 0.01
    )
