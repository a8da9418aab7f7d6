from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, values
from tests.llm.corpus import (
    documents,
    reference_connected_components,
    make_edge_case_rows,
    prose,
)
from tillbook.llm import near_duplicates as dedup
from tillbook.llm import prefix_join
from tillbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tillbook.llm.superminhash import signatures
from tillbook.llm.texts import corpus_bytes


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def reference_similar_pairs(rows, size: int) -> set[tuple[int, int]]:
    shingle_sets = [
        (doc_id, shingles(text, size)) for doc_id, text in rows if doc_id is not None
    ]
    return {
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in itertools.combinations(
            shingle_sets, 2
        )
        if left_set
        and 100 * len(left_set & right_set) >= 80 * len(left_set | right_set)
    }


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["one", "two", f"new{seed}"])
    return " ".join(words)


def make_near_duplicates(seed: int, num_texts: int) -> list[str]:
    """Generate texts by editing earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [prose(seed, 80)]
    for edit_seed in range(1, num_texts):
        texts.append(
            apply_random_edits(rng.choice(texts), edit_seed, rng.randint(1, 3))
        )
    return rng.sample(texts, num_texts)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of distinct document pairs, then block pairs, that a run compares."""
    counts = []
    verify = dedup._verify
    block_pairs = prefix_join.block_pairs

    def record_count(pairs):
        counts.append(pairs.distinct().count())
        return pairs

    monkeypatch.setattr(
        dedup, "_verify", lambda pairs, *args: verify(record_count(pairs), *args)
    )
    monkeypatch.setattr(
        prefix_join, "block_pairs", lambda *args: record_count(block_pairs(*args))
    )
    return counts


def test_groups_match_reference(spark):
    base_words = prose(7, 13).split()
    texts = [
        *make_near_duplicates(1, 120),
        *make_near_duplicates(2, 5),
        " ".join(base_words),
        " ".join(base_words[:11]),
        "A b",
        "a\tB ",
    ]
    texts += [
        long_text := prose(8, 50_000),
        apply_random_edits(long_text, 1, 500),
        None,
        "",
        texts[3].upper(),
    ]
    rows = make_edge_case_rows(texts)
    components = reference_connected_components(
        range(len(rows)), reference_similar_pairs(rows, 4)
    )
    assert components[126] == 125
    expected = [
        (n, len(shingles(t, 4)), components.get(n), components.get(n) == n)
        for n, t in rows
    ]
    assert_same_rows(
        near_duplicates(documents(spark, rows), SimilarityConfig(shingle_words=4)),
        expected,
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_prefix_join_connects_all_similar_components(spark, monkeypatch, crowd):
    monkeypatch.setattr(prefix_join, "_CROWD", crowd)
    monkeypatch.setattr(prefix_join, "_BLOCK_SHINGLES", 1500)
    monkeypatch.setattr(prefix_join, "_COLUMNS_AT_ONCE", 50)
    rows = list(
        enumerate(
            [
                *make_near_duplicates(3, 80),
                *(apply_random_edits(prose(4, 100), n, 2) for n in range(80)),
            ]
        )
    )
    docs = corpus_bytes(documents(spark, rows)).withColumn(
        "component_id", F.col("doc_id") % 150
    )
    known_edges = [(doc_id, doc_id % 150) for doc_id, _ in rows]
    new_edges = values(prefix_join.links_between_components(docs, 5, 80))
    expected = reference_connected_components(
        dict(rows), [*known_edges, *reference_similar_pairs(rows, 5)]
    )
    assert (
        new_edges
        and reference_connected_components(dict(rows), [*known_edges, *new_edges])
        == expected
    )


def test_large_cluster_matching_only_its_last_document_is_compared_in_blocks(
    spark, compared
):
    original = prose(5, 250)
    rows = list(
        enumerate(
            [*(apply_random_edits(original, n, 4) for n in range(1500)), original]
        )
    )
    assert near_duplicates(documents(spark, rows)).filter("kept").count() == 1
    assert compared[0] <= 32 * len(rows) and compared[1] < 2 * len(rows)


def test_near_duplicates_and_boilerplate_need_few_comparisons(spark, compared):
    texts = [apply_random_edits(prose(1, 200), n, 1) for n in range(400)]
    texts += [f"{prose(2, 100)} {prose(n + 10, 16)}" for n in range(400)]
    assert (
        near_duplicates(documents(spark, enumerate(texts))).filter("kept").count()
        == 401
    )
    assert sum(compared) < 10 * len(texts)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = prose(1, 100)
    rows = make_edge_case_rows([text, apply_random_edits(text, 1, 1), prose(2, 100)])
    expected = documents(spark, {row for row in rows if row[0] != 1})
    assert values(drop_near_duplicates(documents(spark, rows))) == values(expected)


def test_empty_table_has_no_groups(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_early_termination_preserves_signatures():
    elements = np.random.default_rng(1).integers(0, 2**64, 1203, np.uint64)
    singleton_signatures = signatures(elements, np.ones(len(elements), int), 64)
    assert (np.sort(singleton_signatures >> 55, axis=1) == np.arange(64)).all()
    set_signatures = signatures(elements, np.array([3, 200, 1000]), 64)
    assert (
        set_signatures == np.minimum.reduceat(singleton_signatures, [0, 3, 203])
    ).all()


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    elements = np.random.default_rng(2).integers(0, 2**64, (2000, 40), np.uint64)
    left_signatures, right_signatures = (
        signatures(subset.ravel(), np.full(2000, 30), 128)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.65 * 0.25 / 128
