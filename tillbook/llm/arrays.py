"""NumPy and Arrow helpers for vectorised operations on batches of short lists."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEMO_CACHE_BYTES = 16 << 20

_KEY_BATCH_SIZE = 1 << 15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Reduce each list with a ufunc such as ``np.add``, returning 0 for empty lists."""
    result = np.zeros(len(lengths), np.result_type(values, np.int64))
    is_nonempty = lengths > 0
    result[is_nonempty] = ufunc.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], dtype=result.dtype
    )
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    NumPy's stable sort is fast only up to 16 bits. Wider keys are sorted by value with their index
    packed into the low bits, or in two 32-bit passes if key and index together exceed 64 bits.
    """
    index_bits = max(len(keys) - 1, 0).bit_length()
    key_bits = int(keys.max(initial=0)).bit_length()
    if key_bits <= 16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    if key_bits + index_bits > 64:
        low_half_order = stable_argsort(keys & 0xFFFFFFFF)
        return low_half_order[stable_argsort(keys[low_half_order] >> 32)]
    packed = keys.astype(np.uint64) << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return packed.view(np.int64) & ((1 << index_bits) - 1)


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each non-negative integer key."""
    order = stable_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
    return ranks


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 mixing function."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def one_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(values, np.array([len(values)]))


def iter_single_row_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (
        pa.table(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array of the slices between consecutive offsets, without copying ``data``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's bytes and offsets. The inverse of :func:`to_binary_array`."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class MemoCache:
    """Cache the results of an expensive function of byte strings, evaluating only cache misses."""

    def __init__(
        self,
        function: Callable[[list[bytes]], pa.Array],
        capacity: int = MEMO_CACHE_BYTES,
    ):
        self._function = function
        self._capacity = capacity
        self._keys = pa.array([], pa.binary())
        self._values = function([])

    def __call__(self, keys: pa.BinaryArray) -> pa.Array:
        while self._keys.nbytes + self._values.nbytes > self._capacity:
            # Frequent keys tend to appear early, so evict the newer half.
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        encoded = keys.dictionary_encode()
        # Building the hash table on the few distinct input keys is far cheaper than on all cached keys.
        positions = pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        missing_keys = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
            len(missing_keys)
        )
        self._learn(missing_keys)
        return self._values.take(cache_indices).take(encoded.indices)

    def _learn(self, keys: pa.BinaryArray) -> None:
        batches = (
            keys.slice(start, _KEY_BATCH_SIZE)
            for start in range(0, len(keys), _KEY_BATCH_SIZE)
        )
        new_values = [
            self._function(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        ]
        self._values = pa.concat_arrays([self._values, *new_values])
        self._keys = pa.concat_arrays([self._keys, keys])


def release_spare_memory() -> None:
    """Return unused Arrow pool memory to the OS, so that the process does not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
