"""An inverted multi-index for inner-product search (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the vector's cell. A
query's distance to a centroid is their negated inner product; its distance to a cell is the sum over both centroids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from walletlens.clustering.arrays import row_chunks, squared_norms

_KMEANS_ITERATIONS = 20


class Codebooks(NamedTuple):
    """Equal-sized sets of centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int, seed: int) -> Codebooks:
        """Fit K-Means to each half of the sample vectors, whose dimension must be even."""
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _fit_kmeans(half, min(centroids, len(sample)), rng)
                for half in np.hsplit(sample, 2)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        row, column = map(_nearest_centroids, np.hsplit(vectors, 2), self)
        return row * len(self.second) + column

    def cells_by_distance(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first, using the multi-sequence algorithm.

        Both codebooks are sorted by distance, and a heap holds the frontier of the pairs yielded so far. Cells are
        generated lazily, so stopping early skips the work for the remaining ones.
        """
        first_dists, second_dists = self._distances(query)
        rows = np.argsort(first_dists, kind="stable").tolist()
        columns = np.argsort(second_dists, kind="stable").tolist()
        first_dists = first_dists[rows].tolist()
        second_dists = second_dists[columns].tolist()
        frontier = [(first_dists[0] + second_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (first_dists[row] + second_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (first_dists[row + 1] + second_dists[0], row + 1, 0)
                )

    def probed_cells(
        self, query: np.ndarray, cell_sizes: np.ndarray, num_candidates: int
    ) -> list[int]:
        """Return enough of the nearest non-empty cells to cover ``num_candidates`` entries."""
        probed = []
        for cell in self.cells_by_distance(query):
            if size := cell_sizes.item(cell):
                probed.append(cell)
                num_candidates -= size
                if num_candidates <= 0:
                    break
        return probed

    def entries_up_to(
        self, query: np.ndarray, cell_sizes: np.ndarray, cells: np.ndarray
    ) -> list[int]:
        """For each cell, return a candidate count that guarantees the query probes it."""
        distances = np.add.outer(*self._distances(query)).ravel()
        return [
            int(cell_sizes[distances <= distances[cell]].sum() - cell_sizes[cell] + 1)
            for cell in cells
        ]

    def _distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half_dim = len(query) // 2
        return -(self.first @ query[:half_dim]), -(self.second @ query[half_dim:])


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    offsets = squared_norms(centroids) / 2
    chunks = row_chunks(len(vectors), len(centroids))
    return np.concatenate(
        [(vectors[chunk] @ centroids.T - offsets).argmax(axis=1) for chunk in chunks]
    )


def _fit_kmeans(
    vectors: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit K-Means on deduplicated vectors, so that a heavily repeated vector cannot use up many centroids."""
    unique_vectors = np.unique(vectors, axis=0)
    centroids = unique_vectors[
        np.resize(rng.permutation(len(unique_vectors)), num_centroids)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(unique_vectors, centroids)
        sizes = np.bincount(labels, minlength=num_centroids)[:, None]
        sums = np.column_stack(
            [
                np.bincount(labels, coordinate, num_centroids)
                for coordinate in unique_vectors.T
            ]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
