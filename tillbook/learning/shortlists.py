"""Score a partition of customers against one block of an item-to-item model.

Products are identified by ``popularity``, a unique, contiguous rank starting at 1.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTLIST_SCHEMA = pa.schema(
    {
        "customercode": pa.int64(),
        "score": pa.float32(),
        "precedence": pa.int32(),
        "productcode": pa.int64(),
        "popularity": pa.int32(),
    }
)

# Weights are stored as a dense matrix up to this many cells, and in sparse form above it.
MAX_DENSE_CELLS = 1 << 24
_STEP_CELLS, _STEP_CUSTOMERS = 1 << 22, 128


class _WeightBlock:
    """Weight matrix with a column per candidate, a row per neighbour and a zero row for unlinked products."""

    def __init__(self, model: pa.Table, max_dense_cells: int):
        model = model.sort_by("popularity")
        self.codes = model["productcode"].to_numpy()
        self.popularity = model["popularity"].to_numpy()
        self.width = len(model)
        neighbours = model["companions"].combine_chunks()
        sources, weights = (
            field.to_numpy() for field in neighbours.flatten().flatten()
        )
        lengths = neighbours.value_lengths().to_numpy()
        columns = np.repeat(np.arange(self.width, dtype=np.int32), lengths)
        unique_sources, counts = np.unique(sources, return_counts=True)
        self.row_of = np.full(unique_sources[-1] + 2, len(unique_sources))
        self.row_of[unique_sources] = np.arange(len(unique_sources))
        self.matrix = None
        if (len(unique_sources) + 1) * self.width <= max_dense_cells:
            self.matrix = np.zeros((len(unique_sources) + 1, self.width))
            self.matrix[self.row_of[sources], columns] = weights
        else:
            source_order = np.argsort(sources)
            self.columns = columns[source_order]
            self.weights = weights[source_order]
            self.counts = np.append(counts, 0)
            self.ends = self.counts.cumsum()

    def sums(self, purchases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted column indices covering all links of ``purchases``, and their sums per customer."""
        rows = self.row_of.take(purchases, mode="clip")
        if self.matrix is not None:
            sums = self.matrix[rows[:, 0]]
            for row in rows.T[1:]:
                sums += self.matrix[row]
            return np.arange(self.width), sums
        counts = self.counts[rows]
        link_indices = np.repeat(
            self.ends[rows.ravel()] - counts.cumsum(), counts.ravel()
        )
        link_indices += np.arange(len(link_indices))
        columns = self.columns[link_indices]
        is_active = np.zeros(self.width, bool)
        is_active[columns] = True
        active_columns = np.flatnonzero(is_active)
        positions = np.empty(self.width, int)
        positions[active_columns] = np.arange(len(active_columns))
        flat_indices = (
            np.repeat(np.arange(len(rows)) * len(active_columns), counts.sum(axis=1))
            + positions[columns]
        )
        sums = np.bincount(
            flat_indices, self.weights[link_indices], len(rows) * len(active_columns)
        )
        return active_columns, sums.reshape(len(rows), len(active_columns))


def _iter_customer_batches(
    customers: pa.RecordBatch, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(customer codes, purchase matrix)`` for small batches of customers with equal product counts."""
    codes = customers["customercode"].to_numpy()
    purchases = customers["owned"]
    products = purchases.flatten().to_numpy()
    lengths = purchases.value_lengths().to_numpy()
    starts = lengths.cumsum() - lengths
    for length in np.unique(lengths).tolist():
        group_indices = np.flatnonzero(lengths == length)
        batch_size = min(_STEP_CELLS // (length * width) + 1, _STEP_CUSTOMERS)
        for batch_indices in np.split(
            group_indices, range(batch_size, len(group_indices), batch_size)
        ):
            yield codes[batch_indices], products[
                starts[batch_indices, None] + np.arange(length)
            ]


def _select_top_products(
    block: _WeightBlock, customers: np.ndarray, purchases: np.ndarray, top_k: int
) -> list[np.ndarray]:
    """Return the top unpurchased products for one customer batch, as ``SHORTLIST_SCHEMA`` columns."""
    active_columns, sums = block.sums(purchases)
    scores, popularity = sums.astype(np.float32), block.popularity[active_columns]
    positions = popularity.searchsorted(purchases)
    is_purchased = np.append(popularity, 0)[positions] == purchases
    scores[is_purchased.nonzero()[0], positions[is_purchased]] = 0

    threshold = np.finfo(np.float32).tiny
    if len(active_columns) > top_k:
        threshold = np.partition(scores, -top_k)[:, -top_k, None].clip(min=threshold)
    row, col = np.divmod(np.flatnonzero(scores >= threshold), len(active_columns))
    score, code, popularity = (
        scores[row, col],
        block.codes[active_columns[col]],
        popularity[col],
    )
    precedence = popularity.clip(max=purchases.shape[1] + top_k + 1)
    sort_order = np.lexsort((code, precedence, -score, row))
    top_indices = sort_order[np.arange(len(row)) - row.searchsorted(row) < top_k]
    return [
        field[top_indices]
        for field in (customers[row], score, precedence, code, popularity)
    ]


def shortlist(
    batches: Iterable[pa.RecordBatch],
    top_k: int,
    max_dense_cells: int = MAX_DENSE_CELLS,
) -> Iterator[pa.RecordBatch]:
    """Yield each customer's ``top_k`` candidates among the neighbours of their ``owned`` products.

    Model rows, which have a null ``customercode``, must precede customer rows.
    Scores are rounded to single precision to mask differences due to summation order. Ties are
    broken by ``precedence``, which puts best sellers first, and then by product code.
    """
    model_batches, block = [], None
    for batch in batches:
        num_model_rows = batch["customercode"].null_count
        # An empty block arrives as a single row with null ``companions``.
        if num_model_rows and batch["companions"][0].is_valid:
            model_batches.append(batch[:num_model_rows])
        if model_batches and len(customers := batch[num_model_rows:]):
            block = block or _WeightBlock(
                pa.Table.from_batches(model_batches), max_dense_cells
            )
            results = (
                _select_top_products(block, *chunk, top_k)
                for chunk in _iter_customer_batches(customers, block.width)
            )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*results))), schema=SHORTLIST_SCHEMA
            )
