"""K-Means that keeps the lowest-cost fit of multiple initializations, or refines given centres.

MLlib's estimator supports neither. Ten initializations would need ten separate fits, each making its own data passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from walletlens.clustering.arrays import nearest_centre, squared_norms, to_matrix
from walletlens.clustering.fitting import PassRunner, cached_points
from walletlens.clustering.seeding import (
    InitConfig,
    select_greedy_centres,
    sample_weighted_candidates,
)
from walletlens.domain import NOISE
from walletlens.workspace import SizedFrame

# Defaults: random seed, number of initializations and maximum iterations per initialization.
SEED = 42
STARTS = 10
MAX_ITERATIONS = 300

# A fit converges once the total squared centre shift is at most this fraction of the mean feature variance.
_TOLERANCE = 1e-4

# Squared shift that floating-point error alone can cause when no cluster assignment has changed.
_MIN_SQUARED_SHIFT = 1e-28


@dataclass(frozen=True)
class KMeans:
    """K-Means state: centres, cluster IDs and, once fitted, per-cluster wallet counts and sums of squared distances."""

    centres: np.ndarray
    numbers: np.ndarray
    tolerance: float = 0.0
    iterations: int = 0
    settled: bool = False
    sizes: np.ndarray = field(default_factory=lambda: np.empty(0))
    costs: np.ndarray = field(default_factory=lambda: np.empty(0))

    @classmethod
    def seeded(
        cls, init_config: InitConfig, candidates: np.ndarray, weights: np.ndarray
    ) -> KMeans:
        """Build an initial model by clustering the weighted candidates of one initialization."""
        centres = select_greedy_centres(init_config, candidates, weights)
        model = cls(centres, np.arange(len(centres)))
        while not model.settled:
            model = model.improved(model.statistics(candidates, weights))
        return cls(model.centres, model.numbers, _TOLERANCE)

    def statistics(self, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the total weight, cost and summed offsets of the points nearest to each centre."""
        nearest = nearest_centre(vectors, self.centres)
        offsets = vectors - self.centres[nearest]
        terms = (weights, weights * squared_norms(offsets), *(offsets.T * weights))
        return np.column_stack(
            [np.bincount(nearest, term, len(self.centres)) for term in terms]
        )

    def improved(self, statistics: np.ndarray) -> KMeans:
        """Move each centre to the mean of its points. Centres of empty clusters are unchanged.

        The final iteration skips the update so that the sizes and costs match the returned centres exactly.
        """
        cluster_stats = statistics.reshape(len(self.centres), -1)
        sizes = cluster_stats[:, 0]
        costs = cluster_stats[:, 1]
        shifts = cluster_stats[:, 2:] / np.where(sizes > 0, sizes, 1)[:, None]
        iterations = self.iterations + 1
        means = self.centres + shifts
        between_cluster_ss = sizes @ squared_norms(
            means - sizes @ means / max(sizes.sum(), 1)
        )
        variance = (
            (costs.sum() - sizes @ squared_norms(shifts) + between_cluster_ss)
            / max(sizes.sum(), 1)
            / means.shape[1]
        )
        converged = squared_norms(shifts).sum() <= max(
            self.tolerance * variance, _MIN_SQUARED_SHIFT
        )
        should_stop = bool(converged) or iterations >= MAX_ITERATIONS
        centres = self.centres if should_stop else self.centres + shifts
        return replace(
            self,
            centres=centres,
            iterations=iterations,
            settled=should_stop,
            sizes=sizes,
            costs=costs,
        )

    def without_empty_clusters(self) -> KMeans:
        """Drop empty clusters from the fitted model and renumber the rest consecutively from 0."""
        non_empty = self.sizes > 0
        cluster_ids = np.arange(non_empty.sum())
        return replace(
            self,
            centres=self.centres[non_empty],
            numbers=cluster_ids,
            sizes=self.sizes[non_empty],
            costs=self.costs[non_empty],
        )

    def cluster(self) -> Column:
        """Return the cluster ID of the centre nearest to the ``vector`` column, or noise if there are no centres."""
        centres = self.centres
        cluster_ids = self.numbers.astype(np.int32)
        if not len(centres):
            return F.lit(NOISE)

        @F.arrow_udf("int")
        def nearest_cluster(vectors: pa.Array) -> pa.Array:
            return pa.array(cluster_ids[nearest_centre(to_matrix(vectors), centres)])

        return nearest_cluster("vector")


def seed_kmeans(points: PassRunner, starts: Sequence[InitConfig]) -> list[KMeans]:
    """Build an initial model for each config in ``starts``, sampling candidates from all points."""
    return [
        KMeans.seeded(config, *sample)
        for config, sample in zip(starts, sample_weighted_candidates(points, starts))
    ]


def fit_kmeans_grid(
    points: SizedFrame, param_grid: Sequence[tuple[int, int]], starts: int = STARTS
) -> list[KMeans]:
    """Return the lowest-cost model of ``starts`` fits for each ``(k, seed)``. All fits share the same data passes."""
    if starts < 1 or any(k < 1 for k, _ in param_grid):
        raise ValueError("K-Means needs at least one cluster and one start")
    if not points.rows:
        return [
            KMeans(np.empty((0, 0)), np.arange(0), settled=True) for _ in param_grid
        ]
    init_configs = [
        InitConfig(k, (seed, init_index))
        for k, seed in param_grid
        for init_index in range(starts)
    ]
    with cached_points(points.frame) as runner:
        models = runner.refine(seed_kmeans(runner, init_configs))
    return [
        min(
            models[offset : offset + starts], key=lambda model: model.costs.sum()
        ).without_empty_clusters()
        for offset in range(0, len(models), starts)
    ]


def fit_kmeans(
    points: SizedFrame, k: int, seed: int = SEED, starts: int = STARTS
) -> KMeans:
    """Return the lowest-cost model of ``starts`` fits with ``k`` clusters, capped at one cluster per point."""
    return fit_kmeans_grid(points, [(k, seed)], starts)[0]


def refine_kmeans(
    points: SizedFrame, centres: np.ndarray, cluster_ids: np.ndarray
) -> KMeans:
    """Run K-Means deterministically from the given centres until no cluster assignment changes."""
    model = KMeans(centres, cluster_ids)
    if not (len(centres) and points.rows):
        return model
    with cached_points(points.frame) as runner:
        return runner.refine([model])[0]
