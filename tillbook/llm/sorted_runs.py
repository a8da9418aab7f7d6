"""Front coding and k-way merging for sorted runs of byte strings.

The merge tracks longest common prefix (LCP) lengths so that it never compares a prefix twice.
See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np

T = TypeVar("T")

# (string, LCP length with the previous string, payload)
Entry = tuple[bytes, int, T]

_EXHAUSTED = (b"", -1, None)
_STRING_BATCH_SIZE = 8192


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return the LCP array: the number of leading bytes each string shares with its predecessor."""
    lcps = np.zeros(len(strings), np.int64)
    for start in range(1, len(strings), _STRING_BATCH_SIZE):
        batch = strings[start - 1 : start + _STRING_BATCH_SIZE]
        lengths = np.fromiter(map(len, batch), np.int64, len(batch))
        rows = (
            np.array(batch, f"S{lengths.max() + 1}")
            .view(np.uint8)
            .reshape(len(batch), -1)
        )
        differs = rows[1:] != rows[:-1]
        differs[np.arange(len(differs)), np.minimum(lengths[1:], lengths[:-1])] = True
        lcps[start : start + len(differs)] = differs.argmax(axis=1)
    return lcps


def front_code(strings: Sequence[bytes], lcps: Iterable[int]) -> bytes:
    """Concatenate the strings, omitting the prefix each one shares with its predecessor."""
    return b"".join([string[lcp:] for string, lcp in zip(strings, lcps)])


def front_decode(
    encoded: bytes, lcps: Iterable[int], lengths: Iterable[int], payloads: Iterable[T]
) -> Iterator[Entry[T]]:
    string, start = b"", 0
    for lcp, length, payload in zip(lcps, lengths, payloads):
        stop = start + length - lcp
        string = string[:lcp] + encoded[start:stop]
        start = stop
        yield string, lcp, payload


def merge(runs: Sequence[Iterator[Entry[T]]]) -> Iterator[Entry[T]]:
    """Merge sorted runs using an LCP-aware loser tree.

    Each node stores the losing run and its LCP with the winner. On the path from the last winner's
    leaf to the root, all LCPs are therefore relative to the last emitted string. The longer LCP
    wins without a string comparison; only ties compare bytes, starting at that offset.
    """
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, _EXHAUSTED) for run in runs] + [_EXHAUSTED] * (
        n_leaves - len(runs)
    )
    losers: list[int | None] = [None] * n_leaves
    loser_lcps = [0] * n_leaves

    def sift_up(run: int) -> tuple[int, int]:
        lcp, node = heads[run][1], (n_leaves + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node] = run, lcp
                run, lcp = other_run, other_lcp
            elif other_lcp == lcp >= 0:
                head = heads[run][0]
                other_head = heads[other_run][0]
                pos, end = lcp, min(len(head), len(other_head))
                while pos < end and head[pos] == other_head[pos]:
                    pos += 1
                loser_lcps[node] = pos
                if other_head[pos] < head[pos] if pos < end else len(other_head) == end:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    for leaf in range(n_leaves):
        winner, lcp = sift_up(leaf)
    while lcp >= 0:
        string, _, payload = heads[winner]
        yield string, lcp, payload
        heads[winner] = next(runs[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner)
