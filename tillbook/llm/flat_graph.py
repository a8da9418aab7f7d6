"""Build and search a robust-pruned neighbour graph over one shard of unit vectors.

See Subramanya et al., "DiskANN" (2019). A graph is a matrix with one row of neighbours per point,
padded with ``NO_NODE``. Searches are vectorised across queries.
"""

from __future__ import annotations

import numpy as np

from tillbook.llm.arrays import run_start_mask, stable_argsort
from tillbook.llm.centres import cluster

NO_NODE = -1

_NUM_ENTRY_POINTS = 12
_POINT_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 1 << 14
# Prune a candidate if it is closer to a selected neighbour than to the node by this factor.
_PRUNE_ALPHA = 1.2


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return cluster medoid indices, using farthest-first seeds so one dense region cannot dominate."""
    seeds = points[:1]
    for _ in range(_NUM_ENTRY_POINTS - 1):
        seeds = np.vstack([seeds, points[(points @ seeds.T).max(axis=1).argmin()]])
    return np.unique((points @ cluster(points, seeds).T).argmax(axis=0))


def build(
    points: np.ndarray, entry_points: np.ndarray, degree: int, beam: int
) -> np.ndarray:
    """Build the graph in growing batches: search for candidates, prune them and add reverse edges."""
    graph = np.full((len(points), degree), NO_NODE)
    graph[entry_points] = _prune(
        points, entry_points, np.tile(entry_points, (len(entry_points), 1)), degree
    )
    pending = np.setdiff1d(np.arange(len(points)), entry_points)
    while len(pending):
        batch, pending = np.split(
            pending, [min(len(points) - len(pending), _POINT_BATCH_SIZE)]
        )
        candidates, _ = _beam_search(
            points, graph, points[batch], np.tile(entry_points, (len(batch), 1)), beam
        )
        # Points in the same batch are not yet reachable through the graph, so compare them directly.
        batch_neighbours = batch[
            np.argsort(-points[batch] @ points[batch].T, axis=1)[:, :4]
        ]
        graph[batch] = _prune(
            points, batch, np.hstack([candidates, batch_neighbours]), degree
        )

        sources = np.repeat(batch, degree)
        targets = graph[batch].ravel()
        incoming = build_adjacency(
            targets[targets != NO_NODE], sources[targets != NO_NODE], len(points)
        )
        for chunk in np.hsplit(incoming, range(degree, incoming.shape[1], degree)):
            nodes = np.flatnonzero(chunk[:, 0] != NO_NODE)
            graph[nodes] = _prune(
                points, nodes, np.hstack([graph[nodes], chunk[nodes]]), degree
            )
    return graph


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Convert edges to deduplicated adjacency lists, padded to the maximum out-degree."""
    sources, targets = np.divmod(np.unique(sources * num_nodes + targets), num_nodes)
    slots = np.arange(len(sources))
    slots -= np.maximum.accumulate(slots * run_start_mask(sources))
    graph = np.full((num_nodes, slots.max(initial=0) + 1), NO_NODE)
    graph[sources, slots] = targets
    return graph


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Find (query, point) index pairs with a cosine similarity of at least ``min_cosine``.

    A greedy search from each query's row of ``entry_points`` finds the initial matches. Every point
    in range is then expanded, with no limit on their number. This phase follows edges in both
    directions, because pruning can leave a point in a dense cluster with no incoming edges.
    """
    nearest, cosines = _beam_search(points, graph, queries, entry_points, beam)
    query_ids, slots = np.nonzero(cosines >= min_cosine)
    matches = [(query_ids, nearest[query_ids, slots])]
    neighbours, offsets = _to_undirected_csr(graph)
    visited = np.zeros((len(points), len(queries)), bool)
    while len(matches[-1][0]):
        (query_ids, point_ids), frontier = matches[-1], np.zeros_like(visited)
        visited[point_ids, query_ids] = frontier[point_ids, query_ids] = True
        reachable = np.bitwise_or.reduceat(
            np.packbits(frontier, axis=1)[neighbours], offsets
        )
        point_ids, query_ids = np.nonzero(
            np.unpackbits(reachable, axis=1, count=len(queries)) & ~visited
        )
        visited[point_ids, query_ids] = True
        in_range = pair_cosines(queries, query_ids, points, point_ids) >= min_cosine
        matches.append((query_ids[in_range], point_ids[in_range]))
    return tuple(map(np.concatenate, zip(*matches)))


def _to_undirected_csr(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the CSR indices and row start offsets of the undirected graph, with self-loops added."""
    sources = np.nonzero(graph != NO_NODE)[0]
    targets = graph[graph != NO_NODE]
    nodes = np.arange(len(graph))
    all_sources = np.concatenate([sources, targets, nodes])
    order = stable_argsort(all_sources)
    return np.concatenate([targets, sources, nodes])[order], all_sources[
        order
    ].searchsorted(nodes)


def pair_cosines(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
):
    cosines = np.empty(len(left_indices), left.dtype)
    for start in range(0, len(left_indices), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        cosines[batch] = np.einsum(
            "ij,ij->i", left[left_indices[batch]], right[right_indices[batch]]
        )
    return cosines


def _init_visited_mask(num_queries: int, num_points: int) -> np.ndarray:
    """Create a visited mask with an extra, already visited column for the ``NO_NODE`` sentinel."""
    visited = np.zeros((num_queries, num_points + 1), bool)
    visited[:, NO_NODE] = True
    return visited


def _cosines(
    points: np.ndarray, candidates: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return (points[candidates] @ queries[:, :, None])[:, :, 0]


def _beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``beam`` approximate nearest neighbours and their cosine similarities."""
    nearest = np.full((len(queries), beam), NO_NODE)
    cosines = np.full(nearest.shape, -np.inf, points.dtype)
    visited, expanded = (
        _init_visited_mask(len(queries), len(points)) for _ in range(2)
    )
    rows = np.arange(len(queries))[:, None]
    candidates = _deduplicate_neighbours(entry_points)
    while len(rows):
        active = rows[:, 0]
        unvisited = np.where(visited[rows, candidates], NO_NODE, candidates)
        visited[rows, candidates] = True
        new_cosines = np.where(
            unvisited == NO_NODE, -np.inf, _cosines(points, unvisited, queries[active])
        )
        pool = np.hstack([nearest[active], unvisited])
        scores = np.hstack([cosines[active], new_cosines])
        top_indices = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        pool = np.take_along_axis(pool, top_indices, 1)
        scores = np.take_along_axis(scores, top_indices, 1)
        nearest[active], cosines[active] = pool, scores

        scores[expanded[rows, pool]] = -np.inf
        still_active = np.flatnonzero(scores.max(axis=1) > -np.inf)
        rows = rows[still_active]
        next_nodes = pool[still_active, scores[still_active].argmax(axis=1)]
        expanded[rows[:, 0], next_nodes] = True
        candidates = graph[next_nodes]
    return nearest, cosines


def _deduplicate_neighbours(neighbours: np.ndarray) -> np.ndarray:
    neighbours = np.sort(neighbours, axis=1)
    return np.where(
        np.diff(neighbours, axis=1, prepend=NO_NODE) == 0, NO_NODE, neighbours
    )


def _prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Apply RobustPrune: repeatedly select each node's nearest candidate and drop those it occludes."""
    selected = np.full((len(nodes), degree), NO_NODE)
    for start in range(0, len(nodes), _POINT_BATCH_SIZE):
        batch = slice(start, start + _POINT_BATCH_SIZE)
        neighbours = _deduplicate_neighbours(candidates[batch])
        rows = np.arange(len(neighbours))
        vectors = points[neighbours]
        distance = 1 - _cosines(points, neighbours, points[nodes[batch]])
        distance[(neighbours == NO_NODE) | (neighbours == nodes[batch, None])] = np.inf
        scaled_pair_distance = _PRUNE_ALPHA**2 * (
            1 - vectors @ vectors.transpose(0, 2, 1)
        )
        for slot in range(degree):
            nearest = distance.argmin(axis=1)
            has_candidate = distance[rows, nearest] < np.inf
            selected[batch, slot] = np.where(
                has_candidate, neighbours[rows, nearest], NO_NODE
            )
            distance[scaled_pair_distance[rows, nearest] < distance] = np.inf
            distance[rows, nearest] = np.inf
    return selected
