"""Vector index centroids and their neighbour graph, held in memory by every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPLIT_PASSES = 8
_NEAR_EDGES = 16
_ROWS_PER_BLOCK = 512


@dataclass(frozen=True)
class CentroidGraph:
    """A graph over centroids, where ``edges[i]`` holds the neighbour indices of centroid ``i``."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> CentroidGraph:
        """Partition a sample into balanced clusters and build a graph over their centroids.

        Each centroid links to its nearest neighbours and to those 1, 2, 4, ... positions away in
        split order. These skip links keep the graph connected and traversable in a few hops.
        """
        centroids = np.array(_balanced_centroids(sample, min(n_lists, len(sample))))
        centroids = centroids[
            np.sort(np.unique(centroids, axis=0, return_index=True)[1])
        ]
        nearest = [
            _smallest_k_indices(squared_distances(block, centroids), _NEAR_EDGES + 1)
            for block in _split_into_blocks(centroids)
        ]
        strides = 1 << np.arange(len(centroids).bit_length())
        skip_links = (
            np.arange(len(centroids))[:, None] + np.append(strides, -strides)
        ) % len(centroids)
        return cls(
            centroids, np.hstack([np.vstack(nearest), skip_links]).astype(np.int32)
        )

    def assign(
        self, vectors: np.ndarray, closure_ratio: float, replicas: int
    ) -> list[np.ndarray]:
        """Assign each vector to its nearest posting list, replicating boundary vectors to others.

        An additional centroid must be within ``closure_ratio`` times the distance to the nearest.
        It is pruned if its distance to an already selected centroid is less than half its distance
        to the vector, since a search that probes one of the two lists would probe both.
        """
        assignments = []
        for block in _split_into_blocks(vectors):
            distances = squared_distances(block, self.centroids)
            nearest = _smallest_k_indices(distances, replicas)
            distances = np.take_along_axis(distances, nearest, axis=1)
            selected = distances <= closure_ratio**2 * distances[:, :1]
            candidates = self.centroids[nearest]
            for rank in range(1, nearest.shape[1]):
                pair_dists = np.square(
                    candidates[:, :rank] - candidates[:, rank, None]
                ).sum(axis=2)
                redundant = selected[:, :rank] & (
                    4 * pair_dists < distances[:, rank, None]
                )
                selected[:, rank] &= ~redundant.any(axis=1)
            assignments += [
                ids[mask] for ids, mask in zip(nearest.astype(np.int32), selected)
            ]
        return assignments

    def search(self, query: np.ndarray, ratio: float, min_lists: int) -> np.ndarray:
        """Return the IDs of the posting lists to probe for ``query``.

        Selects the lists within ``ratio`` times the distance to the nearest centroid, or the
        nearest ``min_lists`` if fewer qualify. The traversal expands every current candidate until
        no unexpanded candidates remain.
        """
        distances = np.full(len(self.centroids), np.nan)
        expanded = np.zeros(len(self.centroids), bool)
        candidates = frontier = np.zeros(1, np.int32)
        while frontier.size:
            distances[frontier] = np.linalg.norm(
                self.centroids[frontier] - query, axis=1
            )
            candidates = np.union1d(candidates, frontier)
            candidates = candidates[np.argsort(distances[candidates], kind="stable")]
            n_in_range = np.count_nonzero(
                distances[candidates] <= ratio * distances[candidates[0]]
            )
            candidates = candidates[: max(n_in_range, min_lists, _NEAR_EDGES)]
            frontier = np.unique(self.edges[candidates[~expanded[candidates]]])
            frontier, expanded[candidates] = (
                frontier[np.isnan(distances[frontier])],
                True,
            )
        return candidates[: max(n_in_range, min_lists)]


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Fast but numerically inexact."""
    squared_norms = np.square(points).sum(axis=1)[:, None] + np.square(others).sum(
        axis=1
    )
    return np.maximum(squared_norms - 2 * points @ others.T, 0)


def _balanced_centroids(points: np.ndarray, k: int) -> list[np.ndarray]:
    """Compute ``k`` centroids by bisecting k-means, placing each split to balance cluster sizes."""
    if k == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (k // 2) // k
    direction = points[np.square(points - points[0]).sum(axis=1).argmax()] - points[0]
    for _ in range(_SPLIT_PASSES):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _balanced_centroids(left, k // 2) + _balanced_centroids(right, k - k // 2)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values, smallest value first."""
    k = min(k, values.shape[1])
    indices = np.argpartition(values, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices, np.take_along_axis(values, indices, 1).argsort(axis=1), 1
    )


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _ROWS_PER_BLOCK]
        for start in range(0, len(rows), _ROWS_PER_BLOCK)
    ]
