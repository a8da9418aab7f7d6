"""Varint encoding for lists of non-negative integers, with seven data bits per byte."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    flatten_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
)

_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.BinaryArray:
    """Encode big-endian varints: one byte string per list, or a single one without ``lengths``."""
    byte_counts = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_counts += values >= 1 << bits
    offsets = lengths_to_offsets(byte_counts)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[1:] - 1
    data[positions] = values.astype(np.uint8) & (_CONTINUATION_BIT - 1)
    while len(remaining := np.flatnonzero(values >= _CONTINUATION_BIT)):
        values = values[remaining] >> 7
        positions = positions[remaining] - 1
        data[positions] = values.astype(np.uint8) | _CONTINUATION_BIT
    return to_binary_array(
        data, offsets[[0, -1] if lengths is None else lengths_to_offsets(lengths)]
    )


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into values and list lengths."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    data, offsets = flatten_binary_array(packed)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[ends].astype(np.int64)
    # Index -1 wraps around to the last byte, which is safe because it always terminates a varint.
    remaining = np.flatnonzero(data[ends - 1] >= _CONTINUATION_BIT)
    byte_index = 1
    while len(remaining):
        positions = ends[remaining] - byte_index
        values[remaining] |= (data[positions] & (_CONTINUATION_BIT - 1)).astype(
            np.int64
        ) << (7 * byte_index)
        remaining = remaining[data[positions - 1] >= _CONTINUATION_BIT]
        byte_index = byte_index + 1
    return values, np.diff(np.searchsorted(ends, offsets))


def pack_columns(
    columns: Sequence[np.ndarray], lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Encode each row group as one byte string per column, which compresses better than by row."""
    return zip_columns([pack(column, lengths) for column in columns])


def zip_columns(columns: Sequence[pa.BinaryArray]) -> pa.ListArray:
    packed = pa.concat_arrays(columns)
    group_indices = np.arange(len(packed)).reshape(len(columns), -1).T
    return to_list_array(
        packed.take(group_indices.ravel()), np.full(len(group_indices), len(columns))
    )


def unpack_columns(
    packed: pa.ChunkedArray, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_columns` into a matrix of columns and the group lengths."""
    cells = pc.list_flatten(packed)
    decoded = [
        unpack(cells.take(np.arange(i, len(cells), num_columns)))
        for i in range(num_columns)
    ]
    return np.stack([values for values, _ in decoded]), decoded[0][1]


def delta_encode(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Delta-encode ascending lists so that they pack into fewer bytes."""
    deltas = np.diff(values, prepend=0)
    list_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    deltas[list_starts] = values[list_starts]
    return deltas


def delta_decode(deltas: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
