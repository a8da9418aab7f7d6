"""Partition unit vectors into shards around cluster centres fitted on a sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 4
_POINT_BATCH_SIZE = 256


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _POINT_BATCH_SIZE + 1)
    return np.concatenate([(batch @ centres.T).argmax(axis=1) for batch in batches])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, dropping zero vectors."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors[norms > 0] / norms[norms > 0, None]


def cluster(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Refine centres with spherical k-means, dropping empty clusters."""
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centres)
        np.add.at(sums, _find_nearest_centres(points, centres), points)
        centres = _l2_normalize(sums) if sums.any() else centres
    return centres


@dataclass(frozen=True)
class Centres:
    """A two-level quantizer: each ``coarse`` centre plus each of ``offsets`` (the first is zero).

    The shard count is the product of the two sizes, so a bounded sample supports many shards.
    """

    coarse: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, num_centres: int, num_offsets: int, threshold: float
    ) -> Centres:
        """Fit centres, merging any with similarity >= ``threshold`` to co-locate near-duplicates."""
        coarse = cluster(points, points[:num_centres])
        is_distinct = np.ones(len(coarse), bool)
        for i, centre in enumerate(coarse):
            if is_distinct[i]:
                is_distinct[i + 1 :] &= coarse[i + 1 :] @ centre < threshold
        coarse = _l2_normalize(cluster(points, coarse[is_distinct]).astype(float))
        offsets = np.zeros((1, points.shape[1]))

        assigned_centres = coarse[_find_nearest_centres(points, coarse)]
        projections = (points * assigned_centres).sum(axis=1, keepdims=True)
        residuals = points - projections * assigned_centres
        if num_offsets > 1 and residuals.any():
            directions = cluster(
                _l2_normalize(residuals), _l2_normalize(residuals)[-num_offsets:]
            )
            scale = (
                residuals * directions[_find_nearest_centres(residuals, directions)]
            ).sum() / np.abs(projections).sum()
            offsets = np.vstack([offsets, min(scale, 0.9) * directions])
        return cls(coarse, offsets)

    def nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and angles of up to ``k`` centres near each point, nearest first.

        With offsets, one extra centre is returned, and the second-nearest coarse centre is always
        represented. Otherwise all results could belong to the nearest coarse centre, and neighbours
        across its boundary would be missed.
        """
        coarse_scores, coarse_ids = _top_k(points @ self.coarse.T, k)
        dot_products = coarse_scores[:, :, None] + (points @ self.offsets.T)[:, None, :]
        squared_norms = (
            1
            + 2 * self.coarse[coarse_ids] @ self.offsets.T
            + (self.offsets**2).sum(axis=1)
        )
        cosines = dot_products / np.sqrt(squared_norms)
        is_required = cosines == cosines.max(axis=2, keepdims=True)
        is_required[:, 2:] = False
        _, top_indices = _top_k(
            (cosines + 2 * is_required).reshape(len(points), -1), k + 1
        )
        top_cosines = np.take_along_axis(
            cosines.reshape(len(points), -1), top_indices, axis=1
        )
        cosines, order = _top_k(top_cosines, k + 1)
        top_indices = np.take_along_axis(top_indices, order, axis=1)
        coarse_ranks, offset_ids = np.divmod(top_indices, len(self.offsets))
        centre_ids = (
            np.take_along_axis(coarse_ids, coarse_ranks, axis=1) * len(self.offsets)
            + offset_ids
        )
        return centre_ids, np.arccos(cosines.clip(-1, 1))


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argpartition(-values, range(min(k, values.shape[1])), axis=1)[:, :k]
    return np.take_along_axis(values, indices, axis=1), indices
