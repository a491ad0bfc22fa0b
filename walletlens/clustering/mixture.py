"""Gaussian mixtures with full covariances, fitted by expectation-maximisation (EM).

Many wallets share exact zeros (e.g. all that never borrowed), so a component's covariance is often singular.
Diagonal regularisation keeps its density defined. MLlib's mixture supports neither that nor custom initialisation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.clustering.arrays import nearest_centre, squared_norms, to_matrix
from walletlens.clustering.fitting import (
    PassRunner,
    cached_points,
    make_batch_statistic,
)
from walletlens.clustering.kmeans import SEED, seed_kmeans
from walletlens.clustering.seeding import InitConfig
from walletlens.domain import NOISE
from walletlens.workspace import SizedFrame

# EM defaults: covariance regularisation, convergence tolerance on the mean log-likelihood, and iteration limit.
RIDGE = 1e-6
TOLERANCE = 1e-3
MAX_ITERATIONS = 100

# Components with a total weight below this threshold are dropped.
_MIN_WEIGHT = 1e-9

# Bounds task memory: a task holds one value per component for this many points at a time.
_POINTS_PER_CHUNK = 1024


def _chunks(vectors: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, start + _POINTS_PER_CHUNK)
        for start in range(0, len(vectors), _POINTS_PER_CHUNK)
    )


def _moments(deviations: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted zeroth-, first- and second-order sums of the deviations as one symmetric matrix."""
    augmented = np.column_stack([np.ones(len(deviations)), deviations])
    return (augmented.T * weights) @ augmented


def _group_moments(
    vectors: np.ndarray, weights: np.ndarray, groups: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Compute `_moments` about each mean using hard assignments. ``groups`` holds each point's index into ``means``."""
    masks = (groups == group for group in range(len(means)))
    return np.array(
        [
            _moments(vectors[mask] - mean, weights[mask])
            for mask, mean in zip(masks, means)
        ]
    )


def _moments_by_nearest_centre(
    centres: np.ndarray, vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return _group_moments(vectors, weights, nearest_centre(vectors, centres), centres)


@dataclass(frozen=True)
class Mixture:
    """Gaussian components and their cluster IDs. ``log_likelihood`` is the per-wallet mean before the last EM step."""

    numbers: np.ndarray
    shares: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    tolerance: float = TOLERANCE
    max_iterations: int = MAX_ITERATIONS
    iterations: int = 0
    log_likelihood: float = -math.inf
    converged: bool = False

    @classmethod
    def from_moments(
        cls, cluster_ids: np.ndarray, origins: np.ndarray, moments: np.ndarray
    ) -> Mixture:
        """Build a mixture with one component per `_moments` matrix, each computed about its own origin."""
        moments = moments.reshape(len(origins), origins.shape[1] + 1, -1)
        active = moments[:, 0, 0] >= _MIN_WEIGHT
        weights = moments[active, 0, 0]
        normalised = moments[active] / weights[:, None, None]
        shifts = normalised[:, 0, 1:]
        covariances = normalised[:, 1:, 1:] - shifts[:, :, None] * shifts[:, None, :]
        ridge = RIDGE * np.eye(origins.shape[1])
        return cls(
            cluster_ids[active],
            weights / weights.sum(),
            origins[active] + shifts,
            covariances + ridge,
        )

    @property
    def settled(self) -> bool:
        return self.converged or self.iterations >= self.max_iterations

    @property
    def free_parameters(self) -> int:
        components, dimensions = self.means.shape
        return components * (1 + dimensions + dimensions * (dimensions + 1) // 2) - 1

    def posterior(
        self, vectors: np.ndarray, fast: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior probabilities, shaped (components, vectors), and each vector's log density.

        Identical vectors get identical results unless ``fast`` is set, which lets rounding vary with batch position.
        """
        inner_product = np.inner if fast else partial(np.einsum, "ij,kj->ik")
        cholesky = np.linalg.cholesky(self.covariances)
        log_normalisers = np.log(
            np.diagonal(cholesky, axis1=1, axis2=2) * math.sqrt(2 * math.pi)
        ).sum(axis=1)
        whitened = (
            inner_product(vectors - mean, inverse)
            for mean, inverse in zip(self.means, np.linalg.inv(cholesky))
        )
        log_joint = (np.log(self.shares) - log_normalisers)[:, None] - np.array(
            list(map(squared_norms, whitened))
        ) / 2
        max_log_joint = log_joint.max(axis=0)
        unnormalised = np.exp(log_joint - max_log_joint)
        total = unnormalised.sum(axis=0)
        return unnormalised / total, max_log_joint + np.log(total)

    def likeliest(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each vector's most likely cluster ID, that cluster's probability, and the log density."""
        predictions = []
        for chunk in _chunks(vectors):
            probabilities, log_densities = self.posterior(vectors[chunk])
            cluster_ids = self.numbers[probabilities.argmax(axis=0)].astype(np.int32)
            predictions.append((cluster_ids, probabilities.max(axis=0), log_densities))
        return tuple(map(np.concatenate, zip(*predictions)))

    def statistics(self, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Run the E-step: return the total log-likelihood, then each component's `_moments` about its current mean."""
        total = 0
        for chunk in _chunks(vectors):
            probabilities, log_densities = self.posterior(vectors[chunk], fast=True)
            responsibilities = probabilities * weights[chunk]
            moments = [
                _moments(vectors[chunk] - mean, resp)
                for mean, resp in zip(self.means, responsibilities)
            ]
            total += np.append(weights[chunk] @ log_densities, moments)
        return total

    def improved(self, statistics: np.ndarray) -> Mixture:
        """Run the M-step: re-estimate the components from the E-step's sufficient statistics."""
        components, dimensions = self.means.shape
        moments = statistics[1:].reshape(components, dimensions + 1, dimensions + 1)
        log_likelihood = float(statistics[0] / max(moments[:, 0, 0].sum(), _MIN_WEIGHT))
        return replace(
            Mixture.from_moments(self.numbers, self.means, moments),
            tolerance=self.tolerance,
            max_iterations=self.max_iterations,
            iterations=self.iterations + 1,
            log_likelihood=log_likelihood,
            converged=abs(log_likelihood - self.log_likelihood) < self.tolerance,
        )

    def only(self, cluster_ids: Sequence[int]) -> Mixture:
        """Return a mixture restricted to the given cluster IDs, with renormalised mixing weights."""
        mask = np.isin(self.numbers, cluster_ids)
        weights = self.shares[mask]
        return Mixture(
            self.numbers[mask],
            weights / weights.sum(),
            self.means[mask],
            self.covariances[mask],
        )

    def assignment(self) -> Column:
        """Return a struct column with the most likely ``cluster`` for ``vector``, its ``probability`` and
        the mixture's ``log_density``. Ties go to the lowest cluster ID."""

        @F.arrow_udf("cluster INT, probability DOUBLE, log_density DOUBLE")
        def predict_component(vectors: pa.Array) -> pa.Array:
            predictions = self.likeliest(to_matrix(vectors))
            return pa.StructArray.from_arrays(
                predictions, ["cluster", "probability", "log_density"]
            )

        return predict_component("vector")

    def cluster(self) -> Column:
        """Return the most likely cluster ID for the ``vector`` column, or `NOISE` if the mixture is empty."""
        return self.assignment()["cluster"] if len(self.numbers) else F.lit(NOISE)

    def probabilities(self) -> Column:
        """Return an array column with each component's posterior probability for ``vector``."""

        @F.arrow_udf("array<double>")
        def predict_probabilities(vectors: pa.Array) -> pa.Array:
            probabilities, _ = self.posterior(to_matrix(vectors))
            offsets = np.arange(
                0, probabilities.size + 1, len(probabilities), dtype=np.int32
            )
            return pa.ListArray.from_arrays(offsets, probabilities.T.ravel())

        return predict_probabilities("vector")


_EMPTY_MIXTURE = Mixture(
    np.arange(0), np.empty(0), np.empty((0, 0)), np.empty((0, 0, 0)), converged=True
)


def fit_mixtures(
    points: SizedFrame, component_counts: Sequence[int], seed: int = SEED
) -> list[Mixture]:
    """Fit one mixture per component count, initialised with k-means||. All fits share each pass over the points."""
    if any(count < 1 for count in component_counts):
        raise ValueError("A mixture needs at least one component")
    if not points.rows:
        return [_EMPTY_MIXTURE for _ in component_counts]
    with cached_points(points.frame) as runner:
        kmeans_models = seed_kmeans(
            runner, [InitConfig(count, (seed,)) for count in component_counts]
        )
        moments = runner.totals(
            [
                make_batch_statistic(partial(_moments_by_nearest_centre, model.centres))
                for model in kmeans_models
            ]
        )
        initial_mixtures = [
            Mixture.from_moments(model.numbers, model.centres, sums)
            for model, sums in zip(kmeans_models, moments)
        ]
        return runner.refine(initial_mixtures)


def fit_mixture(points: SizedFrame, components: int, seed: int = SEED) -> Mixture:
    """Fit a mixture with the given number of components, capped at the number of points."""
    return fit_mixtures(points, [components], seed)[0]


def log_likelihoods(points: SizedFrame, mixtures: Sequence[Mixture]) -> list[float]:
    """Compute the total log-likelihood of all wallets under each mixture in a single pass."""
    totals = PassRunner.over(points.frame.select("vector", "weight")).totals(
        [make_batch_statistic(m.statistics) for m in mixtures]
    )
    return [float(statistics[0]) for statistics in totals]


def init_mixture_from_clusters(
    labelled_df: DataFrame, means: np.ndarray, cluster_ids: np.ndarray
) -> Mixture:
    """Initialise a mixture with one Gaussian per existing cluster.

    ``labelled_df`` holds the ``(vector, cluster)`` of the clustered wallets. ``cluster_ids`` must be sorted in
    ascending order and aligned with ``means``.
    """

    def compute_cluster_moments(batch: pa.RecordBatch) -> np.ndarray:
        groups = np.searchsorted(cluster_ids, batch["cluster"].to_numpy())
        return _group_moments(
            to_matrix(batch["vector"]), np.ones(batch.num_rows), groups, means
        )

    (moments,) = PassRunner.over(labelled_df.select("vector", "cluster")).totals(
        [compute_cluster_moments]
    )
    return Mixture.from_moments(cluster_ids, means, moments)


def refine_mixture(
    points: SizedFrame, initial_mixture: Mixture, iterations: int
) -> Mixture:
    """Run exactly ``iterations`` EM steps from ``initial_mixture``. No randomness is involved."""
    with cached_points(points.frame) as runner:
        return runner.refine(
            [replace(initial_mixture, tolerance=0.0, max_iterations=iterations)]
        )[0]
