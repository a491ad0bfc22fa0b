"""Jobs for density-based clustering and nearest-neighbour search over the log's wallets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from walletlens.clustering import dbscan, neighbours, selection
from walletlens.clustering.population import Population, scale_wallets
from walletlens.clustering.saved import ScoringModel
from walletlens.clustering.scoring import fit_dbscan, scores_from_labels
from walletlens.clustering.settings import DEFAULT_SETTINGS, ModelSettings
from walletlens.domain import MODEL_FEATURES
from walletlens.operators import reports
from walletlens.operators.bands import with_scores
from walletlens.plans.inputs import (
    AS_OF,
    load_export_wallets,
    load_log_population,
    load_log_wallets,
)
from walletlens.plans.run import export_scores
from walletlens.workspace import resolve_output_dir


def _density_labels(population: Population, settings: ModelSettings) -> DataFrame:
    _, labels = fit_dbscan(population, settings)
    return dbscan.label_wallets(population.wallets, labels)


def dbscan_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Label every wallet using exact DBSCAN.

    A wallet is ``core`` if at least five wallets, including itself, are within 0.5 of its vector. A non-core wallet
    within 0.5 of a core wallet is ``border``. The rest are ``noise``, in cluster -1.
    """
    labelled = _density_labels(load_log_population(spark, data_dir, as_of), settings)
    return labelled.select("user_wallet", "cluster", "point_kind")


def dbscan_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score every wallet using DBSCAN, and write the CSV output ``scored_wallets_dbscan``.

    One row per wallet. Noise wallets score 0 even if they are unusually good; cluster -1 distinguishes them from
    high-risk wallets.
    """
    population = load_log_population(spark, data_dir, as_of)
    return export_scores(
        population, "dbscan", resolve_output_dir(spark, output_dir), settings=settings
    )


def dbscan_cluster_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute summary statistics for each DBSCAN cluster.

    One row per cluster and one for noise, with its wallet count, score range, mean unscaled features and mean proxy.
    """
    labelled = _density_labels(
        load_log_population(spark, data_dir, as_of), DEFAULT_SETTINGS
    )
    return reports.cluster_profiles(with_scores(labelled.drop("vector")))


def dbscan_radius_sweep(
    spark: SparkSession,
    data_dir: str,
    radius_hundredths: Sequence[int] = (10, 20, 30, 50),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run a parameter sweep to help tune the DBSCAN radius.

    One row per radius, with counts of clusters and of core, border and noise wallets. Too small a radius leaves
    mostly noise, and too large a radius gives a single cluster.
    """
    return selection.radius_sweep(
        load_log_population(spark, data_dir, as_of), radius_hundredths
    )


def dbscan_place_new_wallets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score a new export against DBSCAN clusters fitted on the log, without updating the clusters.

    One row per wallet in the export, scaled with the log's scaler. Each is assigned the lowest cluster ID with a core
    wallet within the radius, or is otherwise noise. Rejected export files are listed in the CSV output
    ``rejected_files``. To score multiple exports without refitting, save a `ScoringModel`.
    """
    model = ScoringModel.fit(
        load_log_population(spark, data_dir, as_of),
        algorithm="dbscan",
        settings=settings,
    )
    return model.score(load_export_wallets(spark, data_dir, as_of, output_dir))


def approx_dbscan_scores(
    spark: SparkSession, data_dir: str, slack: float = 0.1, as_of: datetime = AS_OF
) -> DataFrame:
    """Score very large wallet populations using approximate DBSCAN.

    The clusters lie between the exact ones at ``radius`` and ``radius * (1 + slack)``. Wallets are quantised into
    grid cells, which changes a distance by at most ``radius * slack / 2`` in either direction, and the cells are
    clustered at ``radius * (1 + slack / 2)``.
    """
    max_error = dbscan.RADIUS * slack / 2
    population = Population.coarsened(
        load_log_wallets(spark, data_dir, as_of), max_error
    )
    return scores_from_labels(
        _density_labels(population, ModelSettings(radii=[dbscan.RADIUS + max_error]))
    )


def core_distances(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each wallet's core distance, a measure of how isolated it is.

    One row per wallet, with the smallest radius at which DBSCAN would make it a core wallet. The sorted
    distances show how much noise to expect at each radius.
    """
    wallets, _ = scale_wallets(load_log_wallets(spark, data_dir, as_of))
    return neighbours.core_distances(wallets, len(MODEL_FEATURES), dbscan.MIN_WALLETS)


def approx_similar_wallets(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    slack: float = 0.2,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Find each wallet's approximate nearest neighbours, for cross-checking its score.

    One row per wallet and rank (``place``), with the neighbour and its exact distance. That distance is at most
    ``1 + slack`` times the distance to the true nearest neighbour of the same rank.
    """
    wallets, _ = scale_wallets(load_log_wallets(spark, data_dir, as_of))
    return neighbours.similar_wallets(wallets, len(MODEL_FEATURES), count, slack)
