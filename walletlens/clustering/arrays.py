"""Vectorized distance computations on in-memory batches within a task.

Distances are first estimated with a matrix multiplication. Comparisons that fall within the error bound are
recomputed from coordinate differences, so results do not depend on the multiplication's floating-point error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CELLS_PER_CHUNK = 1 << 18
_RELATIVE_ERROR = 1e-13
_PRUNING_AXES = 3


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def row_chunks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split a ``num_rows`` by ``num_columns`` computation into row slices that fit in the CPU cache."""
    chunk_size = max(1, _CELLS_PER_CHUNK // max(1, num_columns))
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _estimate_squared_distances(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query chunk's start row, estimated squared distances to all targets and per-query error bounds."""
    origin = targets.mean(axis=0)
    targets = targets - origin
    target_norms = squared_norms(targets)
    for chunk in row_chunks(len(queries), len(targets)):
        centred_queries = queries[chunk] - origin
        query_norms = squared_norms(centred_queries)[:, None]
        estimate = centred_queries @ (-2 * targets.T)
        estimate += query_norms
        estimate += target_norms
        yield chunk.start, estimate, _RELATIVE_ERROR * (
            query_norms + target_norms.max()
        )


def within_radius(
    queries: np.ndarray, targets: np.ndarray, radius: float
) -> np.ndarray:
    """Return a boolean query-by-target matrix marking pairs at most ``radius`` apart."""
    squared_radius = radius * radius
    mask = np.empty((len(queries), len(targets)), dtype=bool)
    for start, estimate, error_bound in _estimate_squared_distances(queries, targets):
        in_range = estimate < squared_radius - error_bound
        ambiguous = (estimate <= squared_radius + error_bound) & ~in_range
        if ambiguous.any():
            rows, columns = np.nonzero(ambiguous)
            in_range[rows, columns] = (
                squared_norms(queries[start + rows] - targets[columns])
                <= squared_radius
            )
        mask[start : start + len(in_range)] = in_range
    return mask


def nearest_targets(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest targets, nearest first.

    Ties are broken by lowest target index. If there are fewer than ``k`` targets, all are returned.
    """
    k = min(k, len(targets))
    indices, distances = [], []
    for start, estimate, error_bound in _estimate_squared_distances(queries, targets):
        threshold = (
            np.partition(estimate, k - 1, axis=1)[:, k - 1 : k] + 2 * error_bound
        )
        rows, columns = np.nonzero(estimate <= threshold)
        squared_distances = squared_norms(queries[start + rows] - targets[columns])
        sort_order = np.lexsort((squared_distances, rows))
        top_k = sort_order[
            np.searchsorted(rows, np.arange(len(estimate)))[:, None] + np.arange(k)
        ]
        indices.append(columns[top_k])
        distances.append(np.sqrt(squared_distances[top_k]))
    return np.concatenate(indices), np.concatenate(distances)


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre, breaking ties by lowest index."""
    labels = np.empty(len(vectors), dtype=np.intp)
    for start, estimate, error_bound in _estimate_squared_distances(vectors, centres):
        nearest = estimate.argmin(axis=1)
        candidates = (
            estimate
            <= np.take_along_axis(estimate, nearest[:, None], axis=1) + 2 * error_bound
        )
        if np.count_nonzero(candidates) > len(nearest):
            ambiguous_rows = np.flatnonzero(candidates.sum(axis=1) > 1)
            nearest[ambiguous_rows] = nearest_targets(
                vectors[start + ambiguous_rows], centres, 1
            )[0][:, 0]
        labels[start : start + len(nearest)] = nearest
    return labels


def find_boxes_in_range(
    queries: np.ndarray,
    radii: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    allowed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, box indices and squared distances for allowed pairs within each query's radius.

    Most pairs are pruned using the few axes on which box centres vary most, before full distances are computed.
    """
    squared_radii = (radii * (1 + _RELATIVE_ERROR)) ** 2
    pruning_axes = np.argsort(-(lows + highs).var(axis=0))[:_PRUNING_AXES]
    matches = []
    for chunk in row_chunks(len(queries), _PRUNING_AXES * len(lows)):
        projections = (
            (queries[chunk, axis, None], lows[:, axis], highs[:, axis])
            for axis in pruning_axes
        )
        lower_bounds = sum(
            _offsets_from_box(*projection) ** 2 for projection in projections
        )
        rows, box_indices = np.nonzero(
            allowed[chunk] & (lower_bounds <= squared_radii[chunk, None])
        )
        rows += chunk.start
        squared_distances = squared_norms(
            _offsets_from_box(queries[rows], lows[box_indices], highs[box_indices])
        )
        in_range = squared_distances <= squared_radii[rows]
        matches.append(
            (rows[in_range], box_indices[in_range], squared_distances[in_range])
        )
    return tuple(map(np.concatenate, zip(*matches)))


def _offsets_from_box(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    return np.minimum(np.maximum(values, lows), highs) - values
