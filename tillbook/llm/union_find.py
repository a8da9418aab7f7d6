"""Group linked ids into connected components using union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.graphs import connected_components
from tillbook.operators.relational import estimated_bytes

_STORED_BYTES_PER_TASK = 8 << 20
_LINK_BATCH_SIZE = 1 << 20
_ROW_BATCH_SIZE = 128


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find and return the non-root ids and their roots (each component's minimum id)."""
    ids, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = parent != np.arange(len(ids))
    return ids[non_root_mask], ids[parent[non_root_mask]]


def stars_of_matrix(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`spanning_stars` to a boolean adjacency matrix, processing rows in batches."""
    stars = row_ids[:0], column_ids[:0]
    for start in range(0, len(adjacency), _ROW_BATCH_SIZE):
        rows, columns = np.nonzero(adjacency[start : start + _ROW_BATCH_SIZE])
        stars = spanning_stars(
            *map(np.append, stars, (row_ids[start + rows], column_ids[columns]))
        )
    return stars


def components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its root, the ``lowest`` node in its component.

    ``edges`` is a materialized table with columns ``one`` and ``other``. Union-find reduces each
    partition to star graphs, then iterative joins merge the stars that share a node.
    """

    def reduce_to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (column.to_numpy() for column in pa.Table.from_batches(buffer))
        return pa.record_batch(list(spanning_stars(*endpoints)), ["one", "other"])

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _LINK_BATCH_SIZE:
                yield reduce_to_stars(buffer)
                buffer = []
        if buffer:
            yield reduce_to_stars(buffer)

    num_partitions = estimated_bytes(edges) // _STORED_BYTES_PER_TASK + 1
    coalesced_df = edges.select("one", "other").coalesce(num_partitions)
    return connected_components(
        coalesced_df.mapInArrow(reduce_partition, "one long, other long")
    )


def with_component(df: DataFrame, components_df: DataFrame, key: str) -> DataFrame:
    """Add the ``component_id`` of each row's key, defaulting to the key itself if unlinked."""
    joined_df = df.join(components_df.toDF(key, "component_id"), key, "left")
    return joined_df.withColumn("component_id", F.coalesce("component_id", key))
