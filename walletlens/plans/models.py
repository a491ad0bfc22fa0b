"""Jobs that cluster the log's wallets with K-Means or a Gaussian mixture (GMM), and evaluate or compare clusterings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from walletlens.clustering import existing, selection
from walletlens.clustering.kmeans import SEED
from walletlens.clustering.mixture import fit_mixture
from walletlens.clustering.population import scale_wallets
from walletlens.clustering.saved import ScoringModel
from walletlens.clustering.scoring import (
    ALGORITHMS,
    cluster_wallets,
    credit_scores,
    scores_from_labels,
)
from walletlens.clustering.settings import DEFAULT_SETTINGS, ModelSettings
from walletlens.domain import NUM_CLUSTERS
from walletlens.operators.bands import with_segments
from walletlens.operators.frames import union_with_label
from walletlens.operators.reports import histogram
from walletlens.plans.inputs import (
    AS_OF,
    load_export_wallets,
    load_log_population,
    load_log_wallets,
)
from walletlens.plans.run import export_scores
from walletlens.sources.tables import WALLET_SEGMENTS
from walletlens.workspace import materialize, resolve_output_dir, run_concurrently

# Behavioural features that exclude absolute amounts. The wallet table has no flash-loan column, so it is ignored.
CONDUCT_FEATURES = (
    "wallet_age_days",
    "num_unique_assets",
    "redeemunderlying_frequency_days",
    "flashloan_num_actions",
    "repay_to_borrow_ratio_usd",
    "liquidation_ratio",
)


def kmeans_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    num_clusters: int = NUM_CLUSTERS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score every wallet with K-Means and write the ``scored_wallets_kmeans`` CSV output.

    Returns one row per wallet with its score and cluster. By default, fits ten clusters and keeps the lowest-cost
    result of ten initializations.
    """
    population = load_log_population(spark, data_dir, as_of)
    return export_scores(
        population,
        "kmeans",
        resolve_output_dir(spark, output_dir),
        num_clusters,
        settings=settings,
    )


def kmeans_score_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the wallets in each of the ten K-Means score bins."""
    return histogram(
        credit_scores(
            load_log_wallets(spark, data_dir, as_of), num_clusters=NUM_CLUSTERS
        )
    )


def ranked_kmeans_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute K-Means scores with bands ordered by mean proxy, so that scores are comparable across clusters."""
    return credit_scores(
        load_log_wallets(spark, data_dir, as_of),
        num_clusters=NUM_CLUSTERS,
        band_order="proxy_mean",
    )


def gmm_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    num_clusters: int = NUM_CLUSTERS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score every wallet with a GMM and write the ``scored_wallets_gmm`` CSV output.

    Returns one row per wallet, assigned to its most likely component (out of ten by default). Components with no
    assigned wallets get no score band.
    """
    population = load_log_population(spark, data_dir, as_of)
    return export_scores(
        population,
        "gmm",
        resolve_output_dir(spark, output_dir),
        num_clusters,
        settings=settings,
    )


def custom_feature_scores(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = CONDUCT_FEATURES,
    algorithm: str = "kmeans",
    num_clusters: int = 5,
    as_of: datetime = AS_OF,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score every wallet using the given features, algorithm and number of clusters.

    Any numeric column of the wallet table can be a feature; unknown names are ignored. The features affect only
    the clustering, not the proxy.
    """
    return credit_scores(
        load_log_wallets(spark, data_dir, as_of),
        features,
        algorithm,
        num_clusters,
        settings=settings,
    )


def saved_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    num_clusters: int = NUM_CLUSTERS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a K-Means model on the log and use it to score a new export on the same scale.

    The model is saved as ``model_kmeans`` and reloaded. Returns one row per ``population`` (``train`` for the log,
    ``new`` for the export) and wallet. Rejected export files are listed in the ``rejected_files`` CSV output.
    """
    return _score_and_export(
        spark, data_dir, output_dir, as_of, ["kmeans"], num_clusters, settings
    ).drop("algorithm")


def saved_dbscan_gmm_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    num_clusters: int = NUM_CLUSTERS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit DBSCAN and GMM models on the log and score a new export on each model's scale.

    Like `saved_model_scores`, but saves ``model_dbscan`` and ``model_gmm`` and returns rows for each ``algorithm``.
    """
    return _score_and_export(
        spark, data_dir, output_dir, as_of, ["dbscan", "gmm"], num_clusters, settings
    )


def _score_and_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    as_of: datetime,
    algorithms: Sequence[str],
    num_clusters: int,
    settings: ModelSettings,
) -> DataFrame:
    output_path = resolve_output_dir(spark, output_dir)
    population = load_log_population(spark, data_dir, as_of)
    wallets = {
        "train": population.wallets,
        "new": materialize(load_export_wallets(spark, data_dir, as_of, output_path)),
    }

    def fit_and_score(algorithm: str) -> DataFrame:
        model_path = f"{output_path}/model_{algorithm}"
        ScoringModel.fit(
            population, num_clusters, algorithm=algorithm, settings=settings
        ).save(spark, model_path)
        model = ScoringModel.load(spark, model_path)
        return union_with_label(
            {name: model.score(df) for name, df in wallets.items()}, "population"
        )

    return union_with_label(
        dict(zip(algorithms, run_concurrently(spark, fit_and_score, algorithms))),
        "algorithm",
    )


def gmm_memberships(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each wallet's GMM membership probabilities.

    Returns one row per wallet and component; each wallet's probabilities sum to 1. A wallet with similar
    probabilities for several components could plausibly have scored in a different band.
    """
    population = load_log_population(spark, data_dir, as_of)
    probabilities = fit_mixture(population.points, NUM_CLUSTERS).probabilities()
    return population.wallets.withColumn("probabilities", probabilities).selectExpr(
        "user_wallet", "posexplode(probabilities) AS (component, probability)"
    )


def kmeans_from_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refine the analyst-defined segments with K-Means and score wallets by the resulting clusters.

    Centroids are initialized from the segment means, so no seed is needed, and clusters keep their segment IDs.
    Returns one row per wallet. If there are no segments, all wallets are labelled as noise.
    """
    population = load_log_population(spark, data_dir, as_of)
    labelled_df = with_segments(
        population.wallets, WALLET_SEGMENTS.read(spark, data_dir)
    )
    return scores_from_labels(
        existing.kmeans_from_labels(labelled_df, population.points)
    )


def gmm_from_segments(
    spark: SparkSession, data_dir: str, iterations: int = 10, as_of: datetime = AS_OF
) -> DataFrame:
    """Refine the analyst-defined segments with a GMM and compute each wallet's log density.

    The model is initialized with one Gaussian per segment, so no seed is needed. Returns one row per wallet, or no
    rows if there are no segments. A low ``log_density`` indicates an outlier.
    """
    population = load_log_population(spark, data_dir, as_of)
    labelled_df = with_segments(
        population.wallets, WALLET_SEGMENTS.read(spark, data_dir)
    )
    return existing.mixture_from_labels(labelled_df, population.points, iterations)


def segment_silhouette(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute silhouette scores to measure how well the analyst-defined segments separate in feature space.

    Returns one row per segment. A mean silhouette near 1 indicates a compact, well-separated segment; a value near
    or below 0 indicates overlap with another segment.
    """
    wallets, _ = scale_wallets(load_log_wallets(spark, data_dir, as_of))
    return existing.silhouettes(
        with_segments(wallets, WALLET_SEGMENTS.read(spark, data_dir))
    )


def kmeans_k_sweep(
    spark: SparkSession,
    data_dir: str,
    cluster_counts: Sequence[int] = (2, 5, 8, 10, 12),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Fit K-Means for each ``k`` to help choose the number of clusters, and therefore of score bands.

    Returns one row per ``k`` and cluster with its wallet count, cost and scaled centroid. Use the elbow method:
    pick the ``k`` beyond which the total cost barely decreases.
    """
    return selection.kmeans_sweep(
        load_log_population(spark, data_dir, as_of), cluster_counts
    )


def gmm_component_sweep(
    spark: SparkSession,
    data_dir: str,
    component_counts: Sequence[int] = range(2, 13),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Fit a GMM for each component count to help choose the number of components.

    Returns one row per count with the mean log-likelihood, AIC and BIC. The lowest BIC is flagged as ``is_best``.
    """
    return selection.mixture_sweep(
        load_log_population(spark, data_dir, as_of), component_counts
    )


def kmeans_seed_stability(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence[int] = range(SEED, SEED + 5),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Measure how sensitive each wallet's K-Means score is to the random seed.

    The full fit (best of ten initializations) is repeated for each seed. Returns one row per wallet with the range,
    mean and spread of its scores.
    """
    return selection.seed_stability(
        load_log_population(spark, data_dir, as_of), NUM_CLUSTERS, seeds
    )


def model_agreement(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure pairwise agreement between K-Means, DBSCAN and GMM.

    Returns one row per pair of algorithms, comparing their cluster assignments and scores.
    """
    population = load_log_population(spark, data_dir, as_of)

    def fit_and_score(algorithm: str) -> DataFrame:
        return scores_from_labels(cluster_wallets(population, algorithm, NUM_CLUSTERS))

    return selection.agreement(
        dict(zip(ALGORITHMS, run_concurrently(spark, fit_and_score, ALGORITHMS)))
    )
