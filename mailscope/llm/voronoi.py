"""Geometry helpers for a Voronoi-partitioned k-NN join: pivots, cells and pruning bounds.

Maximum inner product search is reduced to nearest-neighbour search by projecting the candidates
onto the unit sphere with one extra dimension and L2-normalizing the queries (Neyshabur and Srebro,
2015). The nearest candidates then have the highest inner product, and the triangle inequality
applies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Well above the floating-point error of a distance, so rounding never drops a neighbour or a tie.
_DISTANCE_TOLERANCE = 1e-5


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack integer vectors as matrix rows, zero-padding each to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between the rows of ``left`` and ``right``."""
    squared = (
        (left * left).sum(axis=1)[:, None]
        + (right * right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(squared.clip(min=0))


@dataclass(frozen=True)
class SphereProjection:
    """Projects vectors of up to ``width`` dimensions; ``radius`` bounds the candidate norms."""

    width: int
    radius: float

    def candidates(self, vectors: pa.Array) -> np.ndarray:
        """Project candidate vectors onto the unit sphere."""
        points = to_padded_matrix(vectors, self.width) / self.radius
        return np.column_stack(
            [points, np.sqrt((1 - (points * points).sum(axis=1)).clip(min=0))]
        )

    def queries(self, vectors: pa.Array) -> np.ndarray:
        """L2-normalize query vectors, with 0 in the extra dimension. Zero vectors stay zero."""
        points = to_padded_matrix(vectors, self.width + 1).astype(float)
        return points / np.linalg.norm(points, axis=1, keepdims=True).clip(min=1)


def choose_pivots(points: np.ndarray, max_pivots: int) -> np.ndarray:
    """Choose up to ``max_pivots`` pivots by a few k-means rounds, seeded with the first points."""
    pivots = np.unique(points[:max_pivots], axis=0)
    for _ in range(4):
        cell_ids = distances(points, pivots).argmin(axis=1)
        pivots = np.stack(
            [points[cell_ids == cell].mean(axis=0) for cell in np.unique(cell_ids)]
        )
    return pivots


@dataclass(frozen=True)
class VoronoiCells:
    """Cell ``sizes`` and ``radii`` for one side of the join, indexed by pivot."""

    sizes: np.ndarray
    radii: np.ndarray


def group_cells(
    pivot_distances: np.ndarray, query_cells: VoronoiCells, max_size: int
) -> list[list[int]]:
    """Greedily pack neighbouring query cells into groups of at most ``max_size`` queries.

    A cell larger than ``max_size`` forms its own group.
    """
    unassigned = set(np.flatnonzero(query_cells.sizes).tolist())
    groups = []
    while unassigned:
        group, group_size = [], 0
        for cell in sorted(
            unassigned, key=pivot_distances[min(unassigned)].__getitem__
        ):
            if group and group_size + query_cells.sizes[cell] > max_size:
                break
            group.append(cell)
            group_size += query_cells.sizes[cell]
        groups.append(group)
        unassigned.difference_update(group)
    return groups


def compute_pruning_bounds(
    group: list[int],
    pivot_distances: np.ndarray,
    query_cells: VoronoiCells,
    knn_distances: np.ndarray,
) -> np.ndarray:
    """Return, per candidate cell, the distance to its pivot below which ``group`` can prune.

    Row ``j`` of ``knn_distances`` holds the distances from pivot ``j`` to its k nearest candidates,
    padded with infinity. These bound the distance from any query in a cell to its k-th neighbour.
    """
    k = knn_distances.shape[1]
    lower_bounds = np.full(len(pivot_distances), np.inf)
    for cell in group:
        upper_bounds = (
            query_cells.radii[cell] + pivot_distances[cell][:, None] + knn_distances
        )
        search_radius = (
            query_cells.radii[cell]
            + np.partition(upper_bounds.ravel(), k - 1)[k - 1]
            + _DISTANCE_TOLERANCE
        )
        # Hyperplane pruning: another cell lies entirely beyond the bisector of the two pivots.
        cell_bounds = np.where(
            pivot_distances[cell] / 2 > search_radius,
            np.inf,
            pivot_distances[cell] - search_radius,
        )
        lower_bounds = np.minimum(lower_bounds, cell_bounds)
    return lower_bounds
