from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, values
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tillbook.llm import periodic
from tillbook.llm.jobs import periodic_run_report
from tillbook.llm.periodic import RunThresholds, find_runs, scan


def reference_runs(
    words: list, rules: RunThresholds = RunThresholds()
) -> list[tuple[int, int, int]]:
    """Find periodic runs by brute force, comparing the text with itself at every lag."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // rules.least_turns + 1):
        matches = symbols[period:] == symbols[:-period]
        boundaries = np.flatnonzero(
            np.diff(matches, prepend=False, append=False)
        ).tolist()
        for start, stop in zip(boundaries[0::2], boundaries[1::2]):
            run = words[start : stop + period]
            if len(run) >= max(rules.least_words, rules.least_turns * period):
                if not any(run[lag:] == run[:-lag] for lag in range(1, period)):
                    runs.append((start, len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_report(doc_id: int | None, words: list[bytes]) -> tuple:
    runs = reference_runs(words)
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    collapsed = b" ".join(word for n, word in enumerate(words) if n not in dropped)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    runs_csv = b"".join(b"%d,%d,%d\n" % run for run in runs)
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(b).hexdigest() for b in (runs_csv, collapsed)),
    )


repetitive_words_strategy = st.lists(
    st.tuples(st.lists(st.integers(2, 4), min_size=1, max_size=6), st.integers(1, 8)),
    max_size=5,
).map(lambda parts: [word for unit, repeats in parts for word in unit * repeats])


@settings(max_examples=400, deadline=None)
@given(
    repetitive_words_strategy,
    st.integers(1, 4),
    st.integers(1, 26),
    st.integers(2, 4),
    st.data(),
)
def test_scan_matches_reference_for_any_seed_length(
    unit, repeats, min_words, min_repeats, data
):
    words = [0, *unit * repeats, 1]
    rules = RunThresholds(min_words, min_repeats)
    seed_length = data.draw(st.sampled_from([1, rules.seed_words]))
    actual = list(scan(np.array(words), rules, seed_length))
    assert sorted(actual) == sorted(reference_runs(words, rules))
    ends = [start + length for start, length, _ in actual]
    assert ends == sorted(ends)


def scan_sorted_runs(
    words: list[int], rules: RunThresholds = RunThresholds()
) -> list[tuple[int, int, int]]:
    """Scan word ids (2 and above) and return runs in the same order as :func:`reference_runs`."""
    runs = scan(np.array([0, *words, 1]), rules, rules.seed_words)
    return sorted(
        ((start - 1, *rest) for start, *rest in runs), key=lambda run: run[::2]
    )


@pytest.mark.parametrize("least_turns", [2, 3, 5])
@pytest.mark.parametrize("period", [63, 64, 65, 255, 256, 257, 1023, 1024])
def test_finds_minimum_length_run_around_band_boundaries(period, least_turns):
    rules = RunThresholds(24, least_turns)
    unit = random.Random(period).choices([2, 3], k=period)
    words = unit * least_turns
    assert (0, len(words), period) in scan_sorted_runs(words, rules)
    for text in (words, words[:-1], [*words, 4, *words, *unit[:9]]):
        assert scan_sorted_runs(text, rules) == reference_runs(text, rules)


def fibonacci_words(length: int) -> list[int]:
    """A text with overlapping runs at every scale."""
    previous, current = [2], [2, 3]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def test_finds_nested_runs_in_every_band():
    words = fibonacci_words(9000)
    actual = scan_sorted_runs(words)
    assert actual == reference_runs(words)
    assert {8, 89, 377, 1597} <= {period for _, _, period in actual}


@pytest.mark.parametrize(
    "words",
    [
        pytest.param(
            [w for n in range(5000) for w in (*range(2, 22), 30 + n)],
            id="numbered line",
        ),
        pytest.param(
            [w for n in range(2000) for w in (*[2] * 50, 3 + n)], id="many short runs"
        ),
        pytest.param(fibonacci_words(100_000), id="runs at every scale"),
    ],
)
def test_candidate_lag_count_is_linear_in_text_length(monkeypatch, words):
    original_add = periodic._SeedIndex.add
    candidate_lags = []

    def record_lags(*args):
        candidate_lags.extend(lags := original_add(*args))
        return lags

    monkeypatch.setattr(periodic._SeedIndex, "add", record_lags)
    scan_sorted_runs(words)
    assert 0 < len(candidate_lags) < 5 * len(words)


def test_report_matches_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        "a " * 24,
        "a " * 23,
        "a " * 12,
        "a A\t" * 12,
        f"{'x ' * 30}y\n" * 3,
        f"{'a b ' * 12}c {'d e ' * 12}",
        f"{prose(1, 9)} " * 3,
        f"{prose(2, 40)} {f'{prose(3, 70)} ' * 4}{prose(3, 11)} {prose(4, 5)}",
        " ".join(rng.choices("ab", [9, 1], k=900)),
        "é e " * 30,
    ]
    rows = make_edge_case_rows(texts)
    expected = [reference_report(n, (text or "").encode().split()) for n, text in rows]
    assert_same_rows(periodic_run_report(documents(spark, rows)), expected)
    assert [row[1] for row in expected[:8]] == [1, 0, 0, 1, 4, 2, 1, 1]


def test_very_long_text_is_scanned_in_linear_time_without_truncation(spark):
    prefix, unit = prose(5, 50_000), prose(6, 20_000)
    text = f"{prefix} {'again ' * 300_000}{f'{unit} ' * 3}"
    ((n_words, runs, collapsed),) = values(
        find_runs(documents(spark, [(1, text)])).drop("doc_id")
    )
    assert list(map(tuple, runs)) == [(50_000, 300_000, 1), (350_000, 60_000, 20_000)]
    assert (n_words, collapsed) == (410_000, f"{prefix} again {unit}")


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, " "), (2, "")]])
def test_tables_without_words_have_no_runs(spark, rows):
    assert values(find_runs(documents(spark, rows))) == [
        (n, 0, [], "") for n, _ in rows
    ]
