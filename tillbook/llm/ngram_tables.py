"""N-gram tables stored as columnar integer matrices, with key columns before value columns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm import varints
from tillbook.llm.arrays import mix64, stable_argsort
from tillbook.llm.routing import MergedRows


@dataclass(frozen=True)
class CountTableSpec:
    """Layout of a sorted table with ``keys`` key columns and ``sums`` summed value columns.

    Rows are sharded by the first ``sharded_by`` key columns.
    """

    keys: int
    sums: int
    sharded_by: int

    def hashes(self, rows: np.ndarray) -> np.ndarray:
        row_hashes = np.uint64(1)
        for column in rows[: self.sharded_by]:
            row_hashes = mix64(row_hashes + column.view(np.uint64))
        return row_hashes

    def pack(
        self, rows: np.ndarray, order: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        return pack(rows.take(order, axis=1), lengths)

    def merge(self, packed: pa.ChunkedArray) -> MergedRows:
        rows, lengths = unpack(packed, self.keys + self.sums)
        return MergedRows(*self.add_up(rows), lengths)

    def add_up(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum values by key, returning the aggregated rows and each input row's index into them."""
        keys, inverse = distinct(rows[: self.keys])
        sums = (
            np.bincount(inverse, values).astype(np.int64)
            for values in rows[self.keys :]
        )
        return np.vstack([keys, *sums]), inverse


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    least_significant, *remaining = sort_keys = list(_packed_sort_keys(keys))
    order = stable_argsort(least_significant)
    for sort_key in remaining:
        order = order[stable_argsort(sort_key[order])]
    is_new_key = flag_key_changes([sort_key[order] for sort_key in sort_keys])
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_new_key) - 1
    return keys.take(order[is_new_key], axis=1), inverse


def _packed_sort_keys(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Bit-pack the key columns, last to first, to minimize the number of sort passes."""
    available_bits = 63 - keys.shape[1].bit_length()
    sort_key, used_bits = 0, 0
    for column in keys[::-1]:
        column_bits = int(column.max(initial=0)).bit_length()
        if used_bits and used_bits + column_bits > available_bits:
            yield sort_key
            sort_key, used_bits = 0, 0
        sort_key = column << used_bits | sort_key
        used_bits = used_bits + column_bits
    yield sort_key


def flag_key_changes(keys: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Return a mask of the rows whose key differs from the previous row's."""
    is_new_key = np.zeros(len(keys[0]), bool)
    is_new_key[:1] = True
    for column in keys:
        is_new_key[1:] |= column[1:] != column[:-1]
    return is_new_key


def lookup_values(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's values in ``table``, returning zeros for missing keys."""
    unique_keys, inverse = distinct(np.hstack([table[: len(keys)], keys]))
    table_indices, query_indices = np.split(inverse, [table.shape[1]])
    values = np.zeros((len(table) - len(keys), unique_keys.shape[1]), np.int64)
    values[:, table_indices] = table[len(keys) :]
    return values.take(query_indices, axis=1)


def pack(rows: np.ndarray, lengths: np.ndarray | None = None) -> pa.ListArray:
    """Encode each table partition as one cell. Each must be sorted ascending by its first column."""
    lengths = np.array([rows.shape[1]]) if lengths is None else lengths
    return varints.pack_columns(
        [varints.delta_encode(rows[0], lengths), *rows[1:]], lengths
    )


def unpack(packed: pa.ChunkedArray, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    rows, lengths = varints.unpack_columns(packed, n_columns)
    rows[0] = varints.delta_decode(rows[0], lengths)
    return rows, lengths
