"""Detect periodic runs of words (tandem repeats) and collapse each to a single period.

Each text is scanned once from left to right, using dynamic programming over the diagonals of its
word match matrix. Every earlier occurrence of the current word increments the match length for its
lag. When a lag's diagonal ends, it is immediately emitted as a run if the match is long enough.

Three optimizations keep the computation sparse without changing the result.

- Match lengths are stored as diagonal start positions, so advancing the scan implicitly increments
  all active lengths. Work is only needed at words where a diagonal starts or ends.
- Every run contains a match of some minimum length, the *seed*, so only earlier occurrences that
  end the same seed are considered.
- Longer lags require longer matches. Lags are therefore grouped into *bands* with proportional seed
  lengths, and an occurrence is evicted once it is beyond the band's maximum lag.

For any text, a word starts or ends only a few diagonals per band on average, and the number of
bands is logarithmic in the length of the longest repeated passage.
"""

from __future__ import annotations

import heapq
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    dense_ranks,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    reduce_lists,
)
from tillbook.llm.texts import WHITE_SPACE, Words, chunks, corpus_bytes, split_words

RUN_FIELDS = ("start", "length", "period")

_RUNS_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, "
    "collapsed binary"
)
_FIRST_BAND = range(1, 64)
_BAND_GROWTH = 4


@dataclass(frozen=True)
class RunThresholds:
    """A run must span at least ``least_words`` words and ``least_turns`` full periods."""

    least_words: int = 24
    least_turns: int = 3

    def __post_init__(self) -> None:
        if self.least_words < 1 or self.least_turns < 2:
            raise ValueError("a run needs some words, and two turns or more")

    @property
    def seed_words(self) -> int:
        """Minimum number of words in any run that match the word one period earlier."""
        return self.least_words - self.least_words // self.least_turns


def find_runs(docs: DataFrame, rules: RunThresholds = RunThresholds()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text per row, without a shuffle.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run is maximal
    and uses its smallest period. ``runs`` lists their ``start``, ``length`` and ``period``, sorted
    by start and then period. ``collapsed`` drops the words after the first period of every run and
    joins the remaining words with single spaces.

    A null or empty text has no words and collapses to an empty string. Texts are never truncated.
    Duplicate rows and null ids get no special handling, extra columns are ignored, and empty input
    returns no rows.
    """

    def analyze_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = split_words(chunk["text"], WHITE_SPACE, keep_case=True)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **_analyze_texts(words, rules)}
            )

    runs_df = corpus_bytes(docs).mapInArrow(analyze_batches, _RUNS_SCHEMA)
    return runs_df.withColumn("collapsed", F.col("collapsed").cast("string"))


def strongest_run(runs: Column | str) -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there is none."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        has_higher_ratio = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_higher_ratio, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_ratio)


def scan(
    symbols: np.ndarray, rules: RunThresholds, seed: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, length, period)`` for each run as soon as it ends.

    The first and last symbols must be unique sentinels. Any ``seed`` length from 1 to
    ``rules.seed_words`` produces the same runs.
    """
    runs_by_band = (
        _diagonals(symbols, *band, rules) for band in _bands(symbols, rules, seed)
    )
    # Multiples of a period share its end and length; keep the smallest, which sorts first.
    for (end, length), group in groupby(
        heapq.merge(*runs_by_band), lambda run: run[:2]
    ):
        yield end - length, length, next(group)[2]


class _Seeds(NamedTuple):
    """Repeated n-grams of ``width`` words, ordered by position.

    ``places`` holds their positions and ``numbers`` their ids. Only identical n-grams share an id.
    """

    width: int
    places: np.ndarray
    numbers: np.ndarray

    @classmethod
    def among(cls, width: int, positions: np.ndarray, seed_ids: np.ndarray) -> _Seeds:
        is_repeated = np.bincount(seed_ids)[seed_ids] > 1
        return cls(width, positions[is_repeated], seed_ids[is_repeated])

    def widened(self, width: int) -> _Seeds:
        """Extend the seeds to ``width`` words by prefix doubling.

        An n-gram repeats only if all its sub-n-grams do, and is identified by its prefix and suffix.
        """
        if width <= self.width:
            return self
        step = min(self.width, width - self.width)
        extendable = np.flatnonzero(self.places[step:] - self.places[:-step] == step)
        pair_keys = (
            self.numbers[extendable] * (self.numbers.max(initial=0) + 1)
            + self.numbers[extendable + step]
        )
        return self.among(
            self.width + step, self.places[extendable], dense_ranks(pair_keys)
        ).widened(width)

    def have_rivals(self, neighbours: np.ndarray, lag_limit: int) -> np.ndarray:
        """Flag seeds that also occur with a different neighbour under ``lag_limit`` words away."""
        order = np.argsort(self.numbers, kind="stable")
        positions = self.places[order]
        seed_ids = self.numbers[order]
        neighbours = neighbours[order]
        # The nearest mismatches are just before and after each consecutive group of equal neighbours.
        group_starts = np.flatnonzero(
            np.diff(seed_ids, prepend=-1) | np.diff(neighbours, prepend=-1)
        )
        group_sizes = np.diff(group_starts, append=len(order))
        mask = np.zeros(len(order), bool)
        for adjacent in (group_starts - 1, group_starts + group_sizes):
            other = adjacent.repeat(group_sizes) % len(order)
            is_mismatch = (seed_ids[other] == seed_ids) & (
                neighbours[other] != neighbours
            )
            mask[
                order[is_mismatch & (np.abs(positions[other] - positions) < lag_limit)]
            ] = True
        return mask


def _bands(
    symbols: np.ndarray, rules: RunThresholds, seed: int
) -> Iterator[tuple[range, _Seeds]]:
    """Yield increasing lag ranges and the seeds their runs must match, until no seed repeats."""
    lags = _FIRST_BAND
    seeds = _Seeds.among(1, np.arange(len(symbols)), symbols).widened(seed)
    while len(seeds.places):
        yield lags, seeds
        lags = range(lags.stop, lags.stop * _BAND_GROWTH)
        seeds = seeds.widened((rules.least_turns - 1) * lags.start)


def _diagonals(
    symbols: np.ndarray, lags: range, seeds: _Seeds, rules: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Yield sorted ``(end, length, lag)`` tuples for a band's diagonals that meet the thresholds."""
    before = symbols[seeds.places - 1]
    after = symbols[seeds.places + seeds.width]
    start_mask, end_mask = (
        seeds.have_rivals(neighbours, lags.stop) for neighbours in (before, after)
    )
    columns = seeds.places, seeds.numbers, before, after, start_mask, end_mask
    event_columns = (column[start_mask | end_mask].tolist() for column in columns)

    prev_index = _SeedIndex(lags)
    next_index = _SeedIndex(lags)
    start_by_lag = {}
    for position, seed, prev_symbol, next_symbol, may_start, may_end in zip(
        *event_columns
    ):
        if may_start:
            start_by_lag.update(
                dict.fromkeys(prev_index.add(seed, prev_symbol, position), position)
            )
        if may_end:
            end, ending_lags = position + seeds.width, next_index.add(
                seed, next_symbol, position
            )
            for length, lag in sorted(
                (lag + end - start_by_lag.pop(lag), lag) for lag in ending_lags
            ):
                if length >= max(rules.least_turns * lag, rules.least_words):
                    yield end, length, lag


class _SeedIndex:
    """Sliding-window index of a band's seed positions, keyed by seed and the word on one side."""

    def __init__(self, lags: range) -> None:
        self._lags = lags
        self._places: dict[int, dict[int, deque[int]]] = defaultdict(dict)
        self._by_age: deque[tuple[int, int, int]] = deque()

    def add(self, seed: int, neighbour: int, place: int) -> list[int]:
        """Add an occurrence and return in-band lags to earlier ones with a different neighbour."""
        self._forget_up_to(place - self._lags.stop)
        by_neighbour = self._places[seed]
        by_neighbour.setdefault(neighbour, deque()).append(place)
        self._by_age.append((place, seed, neighbour))
        mismatches = (
            pos
            for word, positions in by_neighbour.items()
            if word != neighbour
            for pos in positions
        )
        return [place - pos for pos in mismatches if place - pos in self._lags]

    def _forget_up_to(self, place: int) -> None:
        while self._by_age and self._by_age[0][0] <= place:
            _, seed, neighbour = self._by_age.popleft()
            by_neighbour = self._places[seed]
            by_neighbour[neighbour].popleft()
            if not by_neighbour[neighbour]:
                del by_neighbour[neighbour]
            if not by_neighbour:
                del self._places[seed]


def _analyze_texts(
    words: Words, rules: RunThresholds
) -> dict[str, np.ndarray | pa.Array]:
    """Scan a batch of texts as one sequence, with disjoint symbols and sentinels around each text."""
    n_texts = len(words.lengths)
    word_text_indices = parent_indices(words.lengths)
    boundaries = lengths_to_offsets(words.lengths + 1)
    word_positions = np.arange(len(words.codes)) + word_text_indices + 1
    symbols = np.empty(boundaries[-1] + 1, np.int64)
    symbols[boundaries] = np.arange(n_texts + 1)
    per_text_codes = dense_ranks(
        word_text_indices * len(words.vocabulary) + words.codes
    )
    symbols[word_positions] = n_texts + 1 + per_text_codes

    raw_runs = np.array(list(scan(symbols, rules, rules.seed_words)), np.int64).reshape(
        -1, 3
    )
    start, length, period = raw_runs[np.lexsort((raw_runs[:, 2], raw_runs[:, 0]))].T
    run_text_indices = np.searchsorted(boundaries, start) - 1
    runs = pa.StructArray.from_arrays(
        [start - boundaries[run_text_indices] - 1, length, period], RUN_FIELDS
    )

    drop_starts, drop_ends = (
        np.bincount(start + n, minlength=len(symbols)) for n in (period, length)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[word_positions] == 0
    collapsed_words = words.vocabulary.take(words.codes[keep_mask])
    collapsed_lists = to_list_array(
        collapsed_words, reduce_lists(np.add, keep_mask, words.lengths)
    )
    return {
        "n_words": words.lengths,
        "runs": to_list_array(runs, np.bincount(run_text_indices, minlength=n_texts)),
        "collapsed": pc.binary_join(collapsed_lists, b" "),
    }
