"""Cluster centre initialisation with k-means|| (Bahmani et al., "Scalable K-Means++", 2012).

Each of a few passes samples candidates in proportion to weight times squared distance to the nearest earlier
candidate. A final pass weights each candidate by the points nearest to it, and the centres are chosen from this set.

Candidates are drawn by weighted reservoir sampling, with random keys derived from a hash of each point. The result
is therefore independent of row order and partitioning, and a retried task draws the same sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from walletlens.clustering.arrays import nearest_centre, squared_norms, to_matrix
from walletlens.clustering.fitting import PassRunner, make_batch_statistic

# Oversampling factor (candidates per requested centre) for each pass after the first, which samples a single point.
_DRAWS_PER_CENTRE = (2, 4, 8)

# The multipliers of the SplitMix64 mixing function.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class InitConfig(NamedTuple):
    """The number of centres and the random seed for one initialisation."""

    k: int
    seed: tuple[int, ...]


def sample_weighted_candidates(
    runner: PassRunner, configs: Sequence[InitConfig]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sample candidates and their weights for each config, using shared passes. Requires at least one point."""
    candidates: list[np.ndarray | None] = [None] * len(configs)
    for step, oversampling_factor in enumerate((0, *_DRAWS_PER_CENTRE)):
        samplers = [
            partial(
                _sample_reservoir,
                existing,
                max(oversampling_factor * config.k, 1),
                (*config.seed, step),
            )
            for config, existing in zip(configs, candidates)
        ]
        for i, reservoir in enumerate(
            map(_unpack_reservoir, runner.totals(samplers, _merge_reservoirs))
        ):
            sampled = reservoir[np.isfinite(reservoir[:, 0]), 1:]
            candidates[i] = np.vstack([candidates[i], sampled]) if step else sampled
    return list(
        zip(
            candidates,
            runner.totals(
                [
                    make_batch_statistic(partial(_sum_candidate_weights, vectors))
                    for vectors in candidates
                ]
            ),
        )
    )


def select_greedy_centres(
    config: InitConfig, vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Select up to ``k`` centres with greedy k-means++, stopping early once every candidate coincides with a centre."""
    rng = np.random.default_rng(config.seed)
    centre_indices = [rng.choice(len(vectors), p=weights / weights.sum())]
    sq_distances = squared_norms(vectors - vectors[centre_indices[0]])
    while len(centre_indices) < config.k and (potential := weights @ sq_distances) > 0:
        trials = rng.choice(
            len(vectors),
            2 + int(math.log(config.k)),
            p=weights * sq_distances / potential,
        )
        trial_sq_distances = np.minimum(
            sq_distances, [squared_norms(vectors - vectors[trial]) for trial in trials]
        )
        best_trial = np.argmin(trial_sq_distances @ weights)
        centre_indices.append(trials[best_trial])
        sq_distances = trial_sq_distances[best_trial]
    return vectors[centre_indices]


def _sample_reservoir(
    known: np.ndarray | None, places: int, seed: tuple[int, ...], batch: pa.RecordBatch
) -> np.ndarray:
    """Return a packed reservoir: its size ``places``, then each sampled key and vector. Empty slots hold infinity."""
    vectors = to_matrix(batch["vector"])
    sampling_weights = batch["weight"].to_numpy().astype(float)
    if known is not None:
        sampling_weights *= squared_norms(
            vectors - known[nearest_centre(vectors, known)]
        )
    exponentials = -np.log(_uniform(batch["draw"].to_numpy(), seed))
    keys = np.divide(
        exponentials,
        sampling_weights,
        out=np.full(len(sampling_weights), np.inf),
        where=sampling_weights > 0,
    )
    sampled_indices = np.argsort(keys)[:places]
    reservoir = np.full((places, 1 + vectors.shape[1]), np.inf)
    reservoir[: len(sampled_indices)] = np.column_stack(
        [keys[sampled_indices], vectors[sampled_indices]]
    )
    return np.append(places, reservoir)


def _unpack_reservoir(race: np.ndarray) -> np.ndarray:
    return race[1:].reshape(int(race[0]), -1)


def _merge_reservoirs(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    samples = np.vstack([_unpack_reservoir(one), _unpack_reservoir(other)])
    return np.append(one[0], samples[np.argsort(samples[:, 0])[: int(one[0])]])


def _uniform(hashes: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    mixed = hashes.view(np.uint64) ^ np.random.SeedSequence(seed).generate_state(
        1, np.uint64
    )
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        mixed = (mixed ^ mixed >> shift) * multiplier
    return ((mixed >> 12) + 0.5) / 2**52


def _sum_candidate_weights(
    candidates: np.ndarray, vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.bincount(nearest_centre(vectors, candidates), weights, len(candidates))
