"""End-to-end scoring pipelines, from raw input to CSV score tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from walletlens.clustering.population import Population
from walletlens.clustering.scoring import (
    ALGORITHMS,
    cluster_wallets,
    scores_from_labels,
)
from walletlens.clustering.settings import DEFAULT_SETTINGS, ModelSettings
from walletlens.domain import NUM_CLUSTERS, SCORE_COLUMNS
from walletlens.functions.scores import ProxyWeights
from walletlens.operators import reports
from walletlens.operators.bands import validate_band_order
from walletlens.operators.cleaning import clean_log
from walletlens.operators.features import wallet_table
from walletlens.operators.frames import union_with_label
from walletlens.plans.inputs import AS_OF, load_log_population
from walletlens.sources.exports import load_export
from walletlens.sources.score_csv import read_scores, write_csv, write_scores
from walletlens.sources.stored import SnapshotTable
from walletlens.sources.tables import (
    EXPORT_FILES,
    RESERVE_ASSETS,
    TX_CORRECTIONS,
    WALLET_TXS,
)
from walletlens.workspace import resolve_output_dir, run_concurrently

# Stricter settings: finer DBSCAN clusters, and a proxy that gives more weight to liquidations and less to deposits.
TUNED = ModelSettings(
    seed=7,
    starts=15,
    radii=(0.1, 0.2, 0.3, 0.4),
    min_wallets=4,
    weights=ProxyWeights(500, 8000, 1e10),
)


class ScoringRun(NamedTuple):
    """Results of a scoring run. ``scores`` maps each algorithm to its scores, read back from the CSV output."""

    scores: Mapping[str, DataFrame]
    preview: DataFrame
    histogram: DataFrame
    rejected_files: DataFrame


def export_scores(
    population: Population,
    algorithm: str,
    output_dir: str,
    num_clusters: int = NUM_CLUSTERS,
    band_order: str = "first_seen",
    settings: ModelSettings = DEFAULT_SETTINGS,
    further_columns: Sequence[str] = (),
) -> DataFrame:
    """Score a population with one algorithm and write the ``scored_wallets_<algorithm>`` CSV output."""
    labelled_df = cluster_wallets(population, algorithm, num_clusters, settings)
    scores = scores_from_labels(labelled_df, band_order, *further_columns)
    write_scores(scores, output_dir, algorithm)
    return scores


def run_scoring(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    output_dir: str,
    as_of: datetime | None = None,
    num_clusters: int = NUM_CLUSTERS,
    band_order: str = "first_seen",
    strict: bool = False,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> ScoringRun:
    """Load an export, build its wallet feature table once, and score it with K-Means, DBSCAN and GMM.

    The CSV outputs are ``scored_wallets_kmeans``, ``scored_wallets_dbscan``, ``scored_wallets_gmm``,
    ``score_preview``, ``score_distribution`` (of the K-Means scores) and ``rejected_files``. A rerun overwrites
    these outputs and leaves everything else in ``output_dir`` unchanged.
    """
    validate_band_order(band_order)
    export = load_export(spark, input_paths, output_dir, strict)
    population = Population.of(wallet_table(export.transactions, as_of))

    def fit_and_score(algorithm: str) -> DataFrame:
        export_scores(
            population, algorithm, output_dir, num_clusters, band_order, settings
        )
        return read_scores(spark, output_dir, algorithm)

    scores = dict(zip(ALGORITHMS, run_concurrently(spark, fit_and_score, ALGORITHMS)))
    preview = union_with_label(
        {algorithm: reports.preview(df) for algorithm, df in scores.items()},
        "algorithm",
    )
    histogram = reports.histogram(scores["kmeans"])
    write_csv(preview, output_dir, "score_preview")
    write_csv(histogram, output_dir, "score_distribution")
    return ScoringRun(scores, preview, histogram, export.rejected_files)


def credit_scoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    num_clusters: int = NUM_CLUSTERS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full scoring pipeline, from the export files to the CSV outputs.

    Returns the union of the three score outputs of `run_scoring`, read back from CSV, with one row per
    ``algorithm`` and wallet.
    """
    output_path = resolve_output_dir(spark, output_dir)
    result = run_scoring(
        spark,
        EXPORT_FILES.path(data_dir),
        output_path,
        as_of,
        num_clusters,
        settings=settings,
    )
    return union_with_label(result.scores, "algorithm")


def tuned_scoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    num_clusters: int = 6,
    settings: ModelSettings = TUNED,
) -> DataFrame:
    """Score the log with all three algorithms using custom settings, and write a CSV output for each.

    Returns one row per ``algorithm`` and wallet, with the proxy for the given weights and the selected DBSCAN radius.
    """
    population = load_log_population(spark, data_dir, as_of)
    output_path = resolve_output_dir(spark, output_dir)

    def fit_and_score(algorithm: str) -> DataFrame:
        extra_columns = ("behavior_proxy", "radius")
        return export_scores(
            population,
            algorithm,
            output_path,
            num_clusters,
            settings=settings,
            further_columns=extra_columns,
        )

    return union_with_label(
        dict(zip(ALGORITHMS, run_concurrently(spark, fit_and_score, ALGORITHMS))),
        "algorithm",
    ).selectExpr(
        "algorithm",
        *SCORE_COLUMNS,
        "behavior_proxy AS weighted_proxy",
        "INT(round(100 * radius)) AS radius_hundredths",
    )


def cleaned_log_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean the log, write it to the ``cleaned_log`` table, and score its wallets with DBSCAN.

    Cleaning applies corrections, deduplicates events, forward-fills missing prices and adjusts USD amounts for token
    decimals. Returns one row per wallet with its totals, proxy, score and cluster. The scores are also written to
    the ``scored_wallets_dbscan`` CSV output.
    """
    output_path = resolve_output_dir(spark, output_dir)
    cleaned_table = SnapshotTable(spark, f"{output_path}/cleaned_log")
    cleaned_table.replace(
        clean_log(
            *(
                table.read(spark, data_dir)
                for table in (WALLET_TXS, TX_CORRECTIONS, RESERVE_ASSETS)
            )
        )
    )
    total_columns = (
        f"{action}_total_amount_usd" for action in ("deposit", "borrow", "repay")
    )
    metric_columns = ("total_transactions", *total_columns, "behavior_proxy")
    population = Population.of(wallet_table(cleaned_table.read(), as_of))
    scores = export_scores(
        population,
        "dbscan",
        output_path,
        settings=settings,
        further_columns=metric_columns,
    )
    return scores.select("user_wallet", *metric_columns, "credit_score", "cluster")
