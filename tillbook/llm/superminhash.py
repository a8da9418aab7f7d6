"""SuperMinHash signatures of word shingles (Ertl, "SuperMinHash", 2017).

Each element generates its own permutation of the signature slots and assigns ``j`` plus a random
fraction to the slot at rank ``j``. Each slot keeps its minimum value. Since an element uses each
rank only once, the slots are negatively correlated and estimate similarity with lower variance than
independent hashes. A set stops early once all its slots are filled, as no later rank can lower one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    reduce_lists,
    run_start_mask,
)
from tillbook.llm.texts import WHITE_SPACE, hash_words, split_words

MAX_SLOTS = 256
EMPTY_SLOT = np.iinfo(np.uint64).max

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FRACTION_BITS = 55


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, flattened, and the count per text.

    A non-empty text with fewer than ``size`` words produces a single shingle of all its words.
    """
    vocabulary, codes, lengths = split_words(texts, WHITE_SPACE)
    word_hashes = np.insert(
        hash_words(vocabulary)[codes], np.repeat(np.cumsum(lengths), size - 1), 0
    )

    rolling_hashes = word_hashes.copy()
    for offset in range(1, size):
        rolling_hashes[:-offset] = (
            rolling_hashes[:-offset] * np.uint64(_GOLDEN_GAMMA) + word_hashes[offset:]
        )
    counts = np.maximum(lengths - size + 1, lengths > 0)
    starts = lengths_to_offsets(lengths + size - 1).tolist()
    shingles = np.concatenate(
        [np.sort(rolling_hashes[s : s + n]) for s, n in zip(starts, counts.tolist())]
    )
    is_first = run_start_mask(shingles) | run_start_mask(parent_indices(counts))
    return shingles[is_first], reduce_lists(np.add, is_first, counts)


def signatures(elements: np.ndarray, set_sizes: np.ndarray, n_slots: int) -> np.ndarray:
    """Return one row of ``n_slots`` values per set, processing each rank for all sets at once."""
    signature = np.full((len(set_sizes), n_slots), EMPTY_SLOT)
    set_idx = parent_indices(set_sizes)

    def draw(rank: int) -> tuple[np.ndarray, np.ndarray]:
        random_bits = mix64(elements + np.uint64(_GOLDEN_GAMMA * rank % 2**64))
        swap_idx = rank + ((random_bits & 0xFFFFFFFF) * (n_slots - rank) >> 32)
        return (
            swap_idx.astype(np.int64),
            random_bits >> (64 - _FRACTION_BITS) | rank << _FRACTION_BITS,
        )

    def update_slots(slot: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Update the slot minima and return a mask of elements whose set has an empty slot left."""
        np.minimum.at(signature.ravel(), set_idx * n_slots + slot, value)
        return (signature.max(axis=1) == EMPTY_SLOT)[set_idx]

    # Large sets finish after the first rank, so they never allocate permutation state.
    first_slot, value = draw(0)
    active = update_slots(first_slot, value)
    elements, set_idx = elements[active], set_idx[active]
    permutations = np.tile(np.arange(n_slots, dtype=np.uint8), len(elements))
    offsets = np.arange(len(elements)) * n_slots
    permutations[offsets + first_slot[active]] = 0

    rank = 1
    while len(elements):
        swap_idx, value = draw(rank)
        slot = permutations[offsets + swap_idx]
        permutations[offsets + swap_idx] = permutations[offsets + rank]
        active = update_slots(slot, value)
        elements, set_idx, offsets, rank = (
            elements[active],
            set_idx[active],
            offsets[active],
            rank + 1,
        )
    return signature


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per LSH band of consecutive slots. Each band uses a different seed."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for slot in np.moveaxis(signature.reshape(len(signature), n_bands, -1), 2, 0):
        keys = mix64(keys + slot)
    return keys.view(np.int64)
