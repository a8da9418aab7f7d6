"""Select the suffixes that must be sorted to find every repeated fixed-length window.

Sorting all suffixes would shuffle many times the corpus size. Instead, each window picks a
content-defined *anchor*: the start of its minimizer, the key (substring of ``KEY_BYTES``) with the
lowest hash. Identical windows pick the same offset, and adjacent windows usually share an anchor.
It is therefore enough to sort the suffixes at anchors, each with its *lead*: the left context that
its windows cover. Two windows are equal if and only if their suffixes match far enough forwards
and their leads match far enough backwards.

Suffixes with the same key must go to the same task. To limit skew, windows with a hot key (see
``SortPlan.crowded``) use nearer anchors and thus longer keys, until the key is the whole window
and identical windows are deduplicated.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from tillbook.llm.arrays import run_start_mask
from tillbook.llm.sorted_runs import common_prefix_lengths

KEY_BYTES = 32

_SPLIT_WAYS = 6
_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_BITS = 20


@dataclass(frozen=True)
class SortPlan:
    """Plan for partitioning suffixes into buckets. It affects load balance, never the result.

    The ``splitters`` range-partition the sorted keys. Where that would take too many splitters,
    each range is further hash-partitioned by key into ``lanes`` buckets.
    """

    window: int
    crowded: frozenset[bytes] = frozenset()
    splitters: tuple[bytes, ...] = ()
    lanes: int = 1

    @cached_property
    def reaches(self) -> tuple[int, ...]:
        """Maximum number of windows per anchor, initially and after each hot-key split."""
        reaches = [max(self.window - KEY_BYTES, self.window // 2) + 1]
        while reaches[-1] > 1:
            reaches.append(-(-reaches[-1] // _SPLIT_WAYS))
        return tuple(reaches)

    @cached_property
    def key_sizes(self) -> tuple[int, ...]:
        return tuple(self.window - reach + 1 for reach in self.reaches)

    def bucket(self, key: bytes) -> int:
        return (
            bisect_right(self.splitters, key) * self.lanes
            + zlib.crc32(key) % self.lanes
        )


def iter_anchored_suffixes(
    data: bytes, offsets: np.ndarray, plan: SortPlan
) -> Iterator[tuple[bytes, int, int, int]]:
    """Yield ``(key, start, anchor, stop)`` for each anchored suffix and its lead.

    ``data`` holds texts at ``offsets``, each followed by one separator byte. Every window that lies
    within a text belongs to exactly one of the results.
    """
    window = plan.window
    hot_keys = plan.crowded
    key_size = plan.key_sizes[0]

    def split_hot_key(start: int, anchor: int, stop: int, level: int):
        reach = plan.reaches[level]
        size = plan.key_sizes[level]
        for sub_anchor in range(anchor, start - 1, -reach):
            first = max(start, sub_anchor - reach + 1)
            last = min(stop - window, sub_anchor)
            if first > last:
                continue
            if (key := data[sub_anchor : sub_anchor + size]) in hot_keys:
                yield from split_hot_key(first, sub_anchor, last + window, level + 1)
            else:
                yield key, first, sub_anchor, last + window

    for batch_start in range(0, len(data) - window, _WINDOW_BATCH_SIZE):
        batch = np.frombuffer(data, np.uint8)[
            batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1
        ]
        anchors = batch_start + _minimizers(batch, key_size, plan.reaches[0])
        low, high = offsets.searchsorted(
            [batch_start, batch_start + len(batch)], "right"
        )
        for text_start in (offsets[low:high] - batch_start).tolist():
            anchors[max(text_start - window, 0) : text_start] = -1
        first_idx = np.flatnonzero(run_start_mask(anchors))
        last_idx = np.append(first_idx[1:], len(anchors)) - 1
        spans = np.stack(
            [
                batch_start + first_idx,
                anchors[first_idx],
                batch_start + last_idx + window,
            ]
        )
        for start, anchor, stop in zip(*spans[:, spans[1] >= 0].tolist()):
            if (key := data[anchor : anchor + key_size]) in hot_keys:
                yield from split_hot_key(start, anchor, stop, 1)
            else:
                yield key, start, anchor, stop


def _minimizers(data: np.ndarray, key_size: int, reach: int) -> np.ndarray:
    """Return the leftmost minimum-hash key position among each window's first ``reach`` offsets."""
    hashes = data.astype(np.uint32)
    for step in _doubling_shifts(key_size):
        mixed = hashes[:-step] * np.uint32(0x9E3779B1 + 2 * step)
        hashes = (mixed ^ mixed >> 15) + hashes[step:]
    rolling_min = hashes.astype(np.int64) << _POSITION_BITS | np.arange(len(hashes))
    for step in _doubling_shifts(reach):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    return rolling_min & ((1 << _POSITION_BITS) - 1)


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that build a rolling aggregate over ``width`` elements by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def repeated_windows(
    lcps: np.ndarray, leads: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far before each anchor its nearest and farthest repeated windows start, or -1.

    ``lcps`` is the longest common prefix array of the sorted suffixes. For each distance, suffixes
    are grouped by the window's bytes after and before the anchor; a group of two or more repeats.
    """
    reversed_leads = [lead[::-1] for lead in leads]
    order = sorted(range(len(leads)), key=reversed_leads.__getitem__)
    lead_lcps = common_prefix_lengths([reversed_leads[n] for n in order])
    lead_ranks = np.argsort(order)
    nearest, farthest = np.full((2, len(leads)), -1)
    for distance in range(lead_lcps.max(initial=-1) + 1):
        suffix_groups = np.cumsum(lcps < window - distance)
        lead_groups = np.cumsum(lead_lcps < distance)[lead_ranks]
        is_repeated = pd.Index(
            suffix_groups * (len(leads) + 1) + lead_groups
        ).duplicated(keep=False)
        nearest[is_repeated & (nearest < 0)] = distance
        farthest[is_repeated] = distance
    return nearest, farthest
