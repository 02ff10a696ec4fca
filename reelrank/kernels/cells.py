"""Voronoi partitioning: each point is assigned to the cell of its nearest centroid."""

from __future__ import annotations

import numpy as np

SAMPLE_PER_CELL = 24
_KMEANS_ITERATIONS = 5
_TILE_ENTRIES = 1 << 18


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the squared distances to the centroids, up to an additive constant per point."""
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    return distances


def assign_cells(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    tiles = np.array_split(points, 1 + len(points) * len(centroids) // _TILE_ENTRIES)
    return np.concatenate(
        [_relative_squared_distances(tile, centroids).argmin(axis=1) for tile in tiles]
    )


def fit_centroids(points: np.ndarray, n_cells: int) -> np.ndarray:
    """Fit up to ``n_cells`` distinct centroids by running k-means on a sample of the points."""
    sample = points[
        np.random.default_rng(0).permutation(len(points))[: n_cells * SAMPLE_PER_CELL]
    ]
    centroids = sample[:n_cells]
    for _ in range(_KMEANS_ITERATIONS):
        _, labels, sizes = np.unique(
            assign_cells(sample, centroids), return_inverse=True, return_counts=True
        )
        centroids = (
            np.column_stack([np.bincount(labels, column) for column in sample.T])
            / sizes[:, None]
        )
    return centroids


def compute_cell_margins(
    points: np.ndarray, cell: int, centroids: np.ndarray
) -> np.ndarray:
    """Return the margin between ``points``, which belong to ``cell``, and each centroid.

    The margin is the minimum, over the points, of the squared distance to that centroid minus that to their own.
    """
    distances = _relative_squared_distances(points, centroids)
    return np.maximum(
        (distances - distances[:, [cell]]).min(axis=0)
        - _float_error_bound(points, centroids).max(),
        0,
    )


def compute_cell_lower_bounds(
    points: np.ndarray,
    centroids: np.ndarray,
    power: int,
    margins: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cell and a lower bound on its L-``power`` distance to any member of each cell.

    The bound is the distance to the hyperplane that bisects the point's own centroid and the other cell's. If
    ``margins`` has a column from `compute_cell_margins` for each cell, the bound also includes the distance from
    that hyperplane to the cell's members.
    """
    excess = _relative_squared_distances(points, centroids)
    own_cells = excess.argmin(axis=1)
    excess -= (excess.min(axis=1) + _float_error_bound(points, centroids))[:, None]
    if margins is not None:
        excess += margins[own_cells]
    unique_cells, inverse = np.unique(own_cells, return_inverse=True)
    dual_norms = np.array(
        [
            np.linalg.norm(centroids - centroids[i], power / (power - 1), axis=1)
            for i in unique_cells
        ]
    )
    return (
        own_cells,
        np.maximum(excess, 0)
        / np.where(dual_norms > 0, 2 * dual_norms, np.inf)[inverse],
    )


def _float_error_bound(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return 1e-12 * ((points**2).sum(axis=1) + (centroids**2).sum(axis=1).max())
