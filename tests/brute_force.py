"""Single-machine reference implementations of the models, for small inputs. They favour clarity over speed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import cache
from typing import NamedTuple

import numpy as np

from tests.comparing import run_sql
from walletlens.domain import MODEL_FEATURES
from walletlens.plans import inputs_sql


class WalletTable(NamedTuple):
    """An in-memory wallet table, sorted by ``user_wallet``."""

    names: list[str]
    features: np.ndarray
    proxies: np.ndarray
    segments: np.ndarray

    @property
    def vectors(self) -> np.ndarray:
        return self.scale(self.features)

    def scale(self, features: np.ndarray) -> np.ndarray:
        mins = self.features.min(axis=0)
        ranges = np.ptp(self.features, axis=0)
        return np.divide(
            features - mins, ranges, out=np.zeros_like(features), where=ranges > 0
        )


@cache
def wallets_of(
    data_dir: str, transactions: str, features: tuple[str, ...] = MODEL_FEATURES
) -> WalletTable:
    sql = f"SELECT * FROM {inputs_sql.segmented_wallets_sql(inputs_sql.wallets(transactions))} ORDER BY user_wallet"
    table = run_sql(sql, data_dir)
    matrix = np.column_stack(
        [table[feature].to_numpy().astype(float) for feature in features]
    )
    return WalletTable(
        table["user_wallet"].to_pylist(),
        matrix,
        table["behavior_proxy"].to_numpy(),
        table["cluster"].to_numpy(),
    )


def load_log_wallets(
    data_dir: str, features: tuple[str, ...] = MODEL_FEATURES
) -> WalletTable:
    return wallets_of(data_dir, inputs_sql.TRANSACTIONS, features)


def load_export_wallets(data_dir: str) -> WalletTable:
    return wallets_of(data_dir, inputs_sql.FILE_TRANSACTIONS)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.array([((left - vector) ** 2).sum(axis=1) for vector in right])
        .reshape(-1, len(left))
        .T
    )


def dbscan(
    vectors: np.ndarray, radius: float = 0.5, min_wallets: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Run standard DBSCAN in row order and return the cluster labels and core point flags."""
    adjacency = squared_distances(vectors, vectors) <= radius * radius
    is_core = adjacency.sum(axis=1) >= min_wallets
    labels = np.full(len(vectors), -1)
    for seed_point in np.flatnonzero(is_core):
        if labels[seed_point] < 0:
            labels[seed_point], stack = labels.max() + 1, [seed_point]
            while stack:
                neighbours = np.flatnonzero(adjacency[stack.pop()] & (labels < 0))
                labels[neighbours] = labels[seed_point]
                stack.extend(neighbours[is_core[neighbours]])
    return labels, is_core


def classify_points(labels: np.ndarray, is_core: np.ndarray) -> list[str]:
    return np.where(is_core, "core", np.where(labels >= 0, "border", "noise")).tolist()


def exact_scores(
    train_wallets: WalletTable,
    train_labels: np.ndarray,
    proxies: Sequence[float],
    labels: Sequence[int],
) -> list[Fraction]:
    """Return the scores before flooring as exact fractions, using the score bands of the training wallets."""
    cluster_order = [label for label in dict.fromkeys(train_labels) if label >= 0]
    scores = []
    for proxy, label in zip(proxies, labels):
        if label not in cluster_order:
            scores.append(Fraction(0))
            continue
        cluster_proxies = train_wallets.proxies[train_labels == label]
        low = Fraction(cluster_proxies.min())
        high = Fraction(cluster_proxies.max())
        position = (
            Fraction(1, 2)
            if low == high
            else min(max((Fraction(proxy) - low) / (high - low), 0), 1)
        )
        scores.append(
            Fraction(1000 * (cluster_order.index(label) + position), len(cluster_order))
        )
    return scores


def cluster_means(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cluster_ids = np.unique(labels[labels >= 0])
    return cluster_ids, np.array(
        [vectors[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )


def lloyd(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm and return the index of each vector's final centroid."""
    centroids = centroids.copy()
    previous_labels = None
    for _ in range(300):
        labels = squared_distances(vectors, centroids).argmin(axis=1)
        if np.array_equal(labels, previous_labels):
            break
        cluster_ids, means = cluster_means(vectors, labels)
        centroids[cluster_ids], previous_labels = means, labels
    return labels


def kmeans_cost(vectors: np.ndarray, labels: np.ndarray) -> float:
    cluster_ids, means = cluster_means(vectors, labels)
    return float(((vectors - means[np.searchsorted(cluster_ids, labels)]) ** 2).sum())


def best_kmeans_cost(vectors: np.ndarray, k: int) -> float:
    """Return the lowest cost over ten k-means++ runs."""
    rng, costs = np.random.default_rng(7), []
    for _ in range(10):
        centroids = [rng.choice(vectors)]
        while (
            len(centroids) < k
            and (
                sq_dists := squared_distances(vectors, np.array(centroids)).min(axis=1)
            ).any()
        ):
            centroids.append(rng.choice(vectors, p=sq_dists / sq_dists.sum()))
        costs.append(kmeans_cost(vectors, lloyd(vectors, np.array(centroids))))
    return min(costs)


def mixture_step(
    train_vectors: np.ndarray, memberships: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one Gaussian per column of ``memberships``; return the memberships and log densities of ``vectors``."""
    log_joint = np.full((len(vectors), memberships.shape[1]), -np.inf)
    for component, weights in enumerate(memberships.T):
        if weights.sum() >= 1e-9:
            covariance = np.cov(
                train_vectors.T, aweights=weights, ddof=0
            ) + 1e-6 * np.eye(train_vectors.shape[1])
            offsets = vectors - np.average(train_vectors, axis=0, weights=weights)
            distances = (offsets * np.linalg.solve(covariance, offsets.T).T).sum(axis=1)
            log_det = np.linalg.slogdet(2 * math.pi * covariance)[1]
            log_joint[:, component] = (
                math.log(weights.sum() / memberships.sum()) - (distances + log_det) / 2
            )
    log_densities = np.logaddexp.reduce(log_joint, axis=1)
    return np.exp(log_joint - log_densities[:, None]), log_densities


def one_hot_encode(labels: np.ndarray) -> np.ndarray:
    """Return one indicator column per non-noise label, in ascending label order."""
    return (labels[:, None] == np.unique(labels[labels >= 0])).astype(float)


def roc_auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    return float(
        (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2
    )
