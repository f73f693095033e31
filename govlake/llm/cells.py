"""Assign unit vectors to overlapping cells using residual quantization with two small codebooks.

A cell's centre is a coarse centroid plus a residual centroid, so k centroids per codebook give k * k cells. Codebook
size and the cost of assigning a vector grow only with the square root of the number of cells.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10
_ROWS_PER_BATCH = 512


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=-1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))


def _fit_kmeans(
    points: np.ndarray, num_centroids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit k-means and return the centroids and each point's residual. The points must be in random order."""
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _squared_distances(batch, centroids).argmin(axis=1)
                for batch in _split_into_batches(points)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids, points - centroids[labels]


def _drop_near_duplicate_points(points: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicates by cosine similarity, so that a dense cluster is not split across several centroids."""
    unique_points = points[:0]
    for batch in _split_into_batches(points):
        is_duplicate = (batch @ unique_points.T >= threshold).any(axis=1) | np.tril(
            batch @ batch.T >= threshold, -1
        ).any(axis=1)
        unique_points = np.vstack([unique_points, batch[~is_duplicate]])
    return unique_points


@dataclass(frozen=True)
class CellQuantizer:
    coarse: np.ndarray
    residual: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, dedup_threshold: float
    ) -> CellQuantizer:
        coarse, residuals = _fit_kmeans(
            _drop_near_duplicate_points(sample, dedup_threshold), num_centroids
        )
        return cls(coarse, _fit_kmeans(residuals[::-1], num_centroids)[0])

    def nearest(self, points: np.ndarray, overlap: int) -> np.ndarray:
        """Return the sorted ids of each point's `overlap` nearest cells, or of all cells if there are fewer."""
        cell_ids = []
        for batch in _split_into_batches(points):
            coarse_ids = np.argsort(_squared_distances(batch, self.coarse), axis=1)[
                :, :overlap
            ]
            distances = _squared_distances(
                batch[:, None] - self.coarse[coarse_ids], self.residual
            ).reshape(len(batch), -1)
            coarse_ranks, residual_ids = np.divmod(
                np.argsort(distances, axis=1, kind="stable")[:, :overlap],
                len(self.residual),
            )
            cell_ids.append(
                np.take_along_axis(coarse_ids, coarse_ranks, axis=1)
                * len(self.residual)
                + residual_ids
            )
        return np.sort(np.vstack(cell_ids), axis=1)
