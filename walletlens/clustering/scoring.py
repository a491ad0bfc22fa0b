"""Credit scoring pipeline: scale the features, cluster the wallets, and assign each cluster a score band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.clustering import dbscan
from walletlens.clustering.blocks import BlockIndex
from walletlens.clustering.kmeans import fit_kmeans
from walletlens.clustering.mixture import fit_mixture
from walletlens.clustering.population import Population
from walletlens.clustering.settings import DEFAULT_SETTINGS, ModelSettings
from walletlens.domain import MODEL_FEATURES, NOISE, SCORE_COLUMNS
from walletlens.operators.bands import validate_band_order, with_scores
from walletlens.operators.features import with_proxy

ALGORITHMS = ("kmeans", "dbscan", "gmm")


def validate_algorithm(algorithm: str) -> None:
    """Raise `ValueError` unless the name is one of `ALGORITHMS`."""
    if algorithm not in ALGORITHMS:
        raise ValueError(
            f"Unknown algorithm {algorithm!r}; expected one of {', '.join(ALGORITHMS)}"
        )


def fit_dbscan(
    population: Population, settings: ModelSettings = DEFAULT_SETTINGS
) -> tuple[float, BlockIndex]:
    """Fit DBSCAN and return the selected radius and point labels. All candidate radii share one spatial index."""
    index, (*smaller_radii, max_radius) = population.index(), sorted(settings.radii)
    for radius in smaller_radii:
        labels = dbscan.label_points(index, radius, settings.min_wallets)
        (noise_ratio,) = (
            dbscan.label_wallets(population.wallets, labels)
            .selectExpr(f"avg(INT(cluster = {NOISE}))")
            .first()
        )
        if (noise_ratio or 0) <= settings.noise_limit:
            return radius, labels
    return max_radius, dbscan.label_points(index, max_radius, settings.min_wallets)


def cluster_wallets(
    population: Population,
    algorithm: str,
    num_clusters: int,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the wallets with ``cluster``, the configured ``behavior_proxy``, and ``radius`` (null except for DBSCAN).

    DBSCAN ignores ``num_clusters`` and determines the number of clusters from the data.
    """
    validate_algorithm(algorithm)
    wallets = with_proxy(population.wallets, settings.weights)
    radius = None
    if algorithm == "dbscan":
        radius, labels = fit_dbscan(population, settings)
        labelled_df = dbscan.label_wallets(wallets, labels)
    elif algorithm == "kmeans":
        kmeans = fit_kmeans(
            population.points, num_clusters, settings.seed, settings.starts
        )
        labelled_df = wallets.withColumn("cluster", kmeans.cluster())
    else:
        labelled_df = wallets.withColumn(
            "cluster",
            fit_mixture(population.points, num_clusters, settings.seed).cluster(),
        )
    return labelled_df.withColumn("radius", F.lit(radius).cast("double"))


def scores_from_labels(
    labelled_df: DataFrame, band_order: str = "first_seen", *extra_cols: str
) -> DataFrame:
    """Build the score table from wallets that already have ``cluster`` and ``behavior_proxy`` columns."""
    projected_df = labelled_df.select(
        *dict.fromkeys(["user_wallet", "cluster", "behavior_proxy", *extra_cols])
    )
    return with_scores(projected_df, band_order).select(*SCORE_COLUMNS, *extra_cols)


def credit_scores(
    wallets: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    algorithm: str = "kmeans",
    num_clusters: int = 5,
    band_order: str = "first_seen",
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each wallet from 0 to 1000 and return ``(user_wallet, credit_score, cluster)``.

    Features missing from the wallet table are ignored. See `walletlens.operators.bands` for the band orders.

    Raises:
        ValueError: for an unknown algorithm or band order, before any work starts.
        NonFiniteFeatureError: if a feature contains an infinite value.
    """
    validate_algorithm(algorithm)
    validate_band_order(band_order)
    labelled_df = cluster_wallets(
        Population.of(wallets, features), algorithm, num_clusters, settings
    )
    return scores_from_labels(labelled_df, band_order)
