"""Jobs that score wallets by analyst-defined segments and report on those scores. No model is fitted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.domain import MODEL_FEATURES, SCORE_COLUMNS
from walletlens.operators import reports
from walletlens.operators.bands import fit_bands, with_scores
from walletlens.operators.features import with_proxy
from walletlens.operators.snapshots import build_proxy_snapshots
from walletlens.plans.inputs import (
    FOURTH_QUARTER,
    MONTH_STARTS,
    OUTCOME_DAYS,
    THIRD_QUARTER,
    YEAR_END,
    label_by_segment,
    load_log_proxies,
    read_log_transactions,
    load_log_wallets,
    with_log_liquidation_label,
)
from walletlens.sources.stored import SnapshotTable
from walletlens.workspace import resolve_output_dir


def _score_by_segment(
    spark: SparkSession, data_dir: str, band_order: str = "first_seen"
) -> DataFrame:
    return with_scores(
        label_by_segment(load_log_proxies(spark, data_dir), data_dir), band_order
    )


def _score_snapshots(
    spark: SparkSession, data_dir: str, dates: Sequence[date]
) -> DataFrame:
    proxies = build_proxy_snapshots(
        read_log_transactions(spark, data_dir, until=max(dates)), dates
    )
    return with_scores(
        label_by_segment(proxies, data_dir, "snapshot_date"), within=["snapshot_date"]
    )


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score band assigned to each segment.

    Returns one row per segment that has an active wallet, with its band, wallet count, and the minimum and maximum
    proxy values, which map to the band's bounds.
    """
    return fit_bands(
        label_by_segment(load_log_proxies(spark, data_dir), data_dir)
    ).frame.select(
        "cluster",
        "first_wallet",
        "band_index",
        "band_low",
        "band_high",
        "num_wallets",
        "min_proxy",
        "max_proxy",
    )


def segment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets by analyst-defined segments, without fitting a model.

    Returns one row per wallet. Bands are assigned in order of each segment's lowest wallet address. Wallets without
    a segment are treated as noise and score 0.
    """
    return _score_by_segment(spark, data_dir).select(*SCORE_COLUMNS)


def ranked_segment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets by segment, with bands ordered by mean proxy.

    Otherwise the same as `segment_scores`. A wallet in a higher-ranked segment never scores below one in a
    lower-ranked segment.
    """
    return _score_by_segment(spark, data_dir, band_order="proxy_mean").select(
        *SCORE_COLUMNS
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the segment scores with 100-point bins.

    Always returns ten rows. A score of exactly 1000 is excluded from ``num_wallets`` but included in
    ``num_wallets_closed``.
    """
    return reports.histogram(_score_by_segment(spark, data_dir))


def score_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment scores of the first five wallets, ordered by address."""
    return reports.preview(segment_scores(spark, data_dir))


def score_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the wallets in each score bin.

    Returns one row per non-empty bin, with counts of noise wallets, borrowers and liquidated wallets, and the means
    of five features.
    """
    labelled_df = label_by_segment(
        with_proxy(load_log_wallets(spark, data_dir)), data_dir, *MODEL_FEATURES
    )
    return reports.range_profile(with_scores(labelled_df))


def segment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top and bottom wallets by proxy for analyst review.

    Returns the top ten (side ``best``) and bottom ten (side ``worst``) for each segment and for the noise cluster.
    """
    return reports.cluster_extremes(_score_by_segment(spark, data_dir))


def score_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = MONTH_STARTS,
) -> DataFrame:
    """Backfill monthly scores and write them to the SCD Type 2 table ``score_history``.

    Each date is scored from its own snapshot. Returns one row per wallet and period with an unchanged score;
    ``valid_to`` is the date of the next change, or null for the current score.
    """
    history_table = SnapshotTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/score_history"
    )
    history_table.replace(
        reports.build_score_history(_score_snapshots(spark, data_dir, dates))
    )
    return history_table.read()


def score_migration(
    spark: SparkSession,
    data_dir: str,
    earlier: date = THIRD_QUARTER,
    later: date = YEAR_END,
) -> DataFrame:
    """Build a migration matrix that counts wallets by their score bins at two dates.

    Each date is scored from its own snapshot. Wallets that are new at the later date have a ``from_bin`` of -1.
    """
    scores = _score_snapshots(spark, data_dir, [earlier, later])
    return reports.migration_matrix(
        *(scores.filter(F.col("snapshot_date") == day) for day in (earlier, later))
    )


def score_backtest(
    spark: SparkSession,
    data_dir: str,
    moment: date = FOURTH_QUARTER,
    outcome_days: int = OUTCOME_DAYS,
) -> DataFrame:
    """Backtest historical scores against subsequent liquidations.

    Returns one row per band order and score bin, with the fraction of wallets liquidated within ``outcome_days``.
    If the score is predictive, the liquidation rate decreases as the score increases.
    """
    labelled_df = label_by_segment(load_log_proxies(spark, data_dir, moment), data_dir)
    return reports.backtest(
        with_log_liquidation_label(labelled_df, data_dir, moment, outcome_days)
    )
