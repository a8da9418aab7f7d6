from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_connected_components
from tillbook.llm import ngram_tables, varints
from tillbook.llm.arrays import MemoCache, iter_batch_slices
from tillbook.llm.texts import NON_ALPHANUMERIC, WHITE_SPACE, split_words
from tillbook.llm.union_find import spanning_stars

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varints_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    lengths = np.array(list(map(len, rows)), np.int64)
    actual = varints.unpack(varints.pack(values, lengths))
    assert [part.tolist() for part in actual] == [values.tolist(), lengths.tolist()]


@no_deadline
@given(st.lists(st.binary(), min_size=1))
def test_split_words_matches_regex_tokenization(texts):
    patterns = {
        WHITE_SPACE: rb"[^\x20\x09-\x0d]+",
        NON_ALPHANUMERIC: rb"[0-9a-z\x80-\xff]+",
    }
    for separators, pattern in patterns.items():
        vocabulary, codes, lengths = split_words(
            pa.array([b"cut off", *texts])[1:], separators
        )
        expected = [re.findall(pattern, text.lower()) for text in texts]
        assert vocabulary.take(codes).to_pylist() == [
            word for words in expected for word in words
        ]
        assert lengths.tolist() == list(map(len, expected))


@no_deadline
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_union_find_maps_nodes_to_min_id_in_component(edges):
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    expected = reference_connected_components(endpoints.ravel().tolist(), edges)
    assert dict(zip(*spanning_stars(*endpoints.T))) == {
        a: b for a, b in expected.items() if a != b
    }


@no_deadline
@given(*[st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 2**35])] * 3))] * 2)
def test_ngram_table_lookup_returns_exact_counts(stored, queries):
    ngrams, inverse = ngram_tables.distinct(np.array(stored, np.int64).reshape(-1, 3).T)
    table = np.vstack([ngrams, np.bincount(inverse)])
    table, _ = ngram_tables.unpack(ngram_tables.pack(table), 4)
    actual = ngram_tables.lookup_values(
        table, np.array(queries, np.int64).reshape(-1, 3).T
    )
    assert actual[0].tolist() == [stored.count(ngram) for ngram in queries]


def test_batch_slices_respect_limit_and_isolate_oversized_items():
    slices = iter_batch_slices(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_memo_cache_computes_each_key_once_and_is_correct_after_eviction():
    computed_keys = []

    def compute_lengths(keys):
        computed_keys.extend(keys)
        return pa.array(map(len, keys), pa.int64())

    cache = MemoCache(compute_lengths, capacity=200)
    assert cache(pa.array([b"a", b"bb", b"a"])).to_pylist() == [1, 2, 1]
    assert cache(pa.array([b"bb", b"c" * 500])).to_pylist() == [2, 500]
    assert computed_keys == [b"a", b"bb", b"c" * 500]
    assert cache(pa.array([b"c" * 500, b"a", b"bb"])).to_pylist() == [500, 1, 2]
