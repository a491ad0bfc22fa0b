"""Configuration for the three clustering algorithms and the behaviour proxy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from walletlens.clustering.dbscan import MIN_WALLETS, RADIUS
from walletlens.clustering.kmeans import SEED, STARTS
from walletlens.functions.scores import ProxyWeights


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters with overridable defaults.

    Attributes:
        seed: random seed for K-Means and the Gaussian mixture.
        starts: number of K-Means initialisations. The run with the lowest cost is kept.
        radii: candidate DBSCAN radii. The smallest that meets ``noise_limit`` is used, falling back to the largest.
        noise_limit: maximum fraction of wallets that may be labelled as noise.
        min_wallets: minimum number of wallets within the radius of a core wallet, including itself.
        weights: behaviour proxy weights. They affect scores within a band, but never cluster assignments.
    """

    seed: int = SEED
    starts: int = STARTS
    radii: Sequence[float] = (RADIUS,)
    noise_limit: float = 0.1
    min_wallets: int = MIN_WALLETS
    weights: ProxyWeights = ProxyWeights()

    def __post_init__(self) -> None:
        if self.seed < 0 or self.starts < 1:
            raise ValueError(
                "The seed must not be negative, and K-Means needs at least one start"
            )
        if not self.radii or not min(self.radii) > 0 or self.min_wallets < 1:
            raise ValueError(
                "DBSCAN needs positive radii and a neighbourhood of at least one wallet"
            )
        if not self.weights.deposit_usd_per_point:
            raise ValueError("The deposited USD per point must not be 0")


DEFAULT_SETTINGS = ModelSettings()
