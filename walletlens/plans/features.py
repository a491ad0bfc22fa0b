"""Jobs that compute current, point-in-time and trailing-window wallet features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from walletlens.clustering.population import scale_wallets
from walletlens.domain import MODEL_FEATURES
from walletlens.operators import snapshots, timelines
from walletlens.operators.distributions import scale_by_rank
from walletlens.operators.features import (
    action_breakdown,
    explain_proxy,
    select_model_features,
)
from walletlens.operators.frames import create_small_df
from walletlens.operators.market import decimal_adjusted_proxies
from walletlens.plans.inputs import (
    AS_OF,
    MONTH_STARTS,
    load_export_wallets,
    load_log_proxies,
    read_log_transactions,
    load_log_wallets,
)
from walletlens.sources.stored import SnapshotTable
from walletlens.sources.tables import RESERVE_ASSETS
from walletlens.workspace import resolve_output_dir


def wallet_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the wallet table, from which all scores are derived.

    One row of 43 columns per wallet: overall activity, seven metrics for each known action, and two risk ratios.
    """
    return load_log_wallets(spark, data_dir, as_of)


def files_to_model_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute the model features for the wallets in the export files.

    The full wallet table is written to ``wallets``, and the model feature names, in vector order, to
    ``feature_names``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    wallets_table = SnapshotTable(spark, f"{output_path}/wallets")
    wallets_table.replace(load_export_wallets(spark, data_dir, as_of, output_path))
    feature_names = create_small_df(
        spark, enumerate(MODEL_FEATURES), "position INT, feature_name STRING"
    )
    SnapshotTable(spark, f"{output_path}/feature_names").replace(
        feature_names.coalesce(1)
    )
    return select_model_features(wallets_table.read())


def wallet_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise each wallet's activity across all actions.

    One row per wallet: its transaction count, age, asset count and days since its last transaction, and the mean and
    standard deviation of the gaps between its rows. A standard deviation near 0 suggests a bot. Both gap statistics
    are null for wallets with fewer than two timestamped rows.
    """
    return timelines.summarize_activity(read_log_transactions(spark, data_dir), as_of)


def action_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Break down each wallet's activity by action.

    One row per wallet and known action that it performed: the wallet table's metrics for that action, and the
    action's share of all the wallet's rows, including unknown actions.
    """
    return action_breakdown(read_log_transactions(spark, data_dir), as_of)


def behavior_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the behaviour proxy, which ranks wallets within a score band.

    One row per wallet, with its two risk ratios and the repay, liquidation and deposit terms of the proxy. Both
    ratios are 0 for a wallet with no borrows, so it incurs no liquidation penalty.
    """
    return explain_proxy(load_log_proxies(spark, data_dir))


def decimal_adjusted_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute wallet totals and the proxy in decimal-adjusted USD.

    The standard metrics ignore token decimals, so an 18-decimal token outweighs all others. One row per wallet;
    ``unvalued_rows`` counts its deposits, borrows and repayments that have a null value or an unlisted token.
    """
    return decimal_adjusted_proxies(
        read_log_transactions(spark, data_dir), RESERVE_ASSETS.read(spark, data_dir)
    )


def scaled_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the scaled features used as model input.

    One row per wallet, with each model feature min-max scaled to [0, 1] over all wallets. A constant
    feature becomes 0, and an infinite one raises `NonFiniteFeatureError`.
    """
    wallets, scaler = scale_wallets(load_log_wallets(spark, data_dir, as_of))
    return scaler.columns(wallets)


def approx_rank_scaled_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Scale the model features by rank, which is robust to outliers.

    One row per wallet. Each feature becomes the fraction of wallets with a lower value, to within 0.003.
    """
    return scale_by_rank(load_log_wallets(spark, data_dir, as_of))


def monthly_feature_snapshots(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Build point-in-time snapshots of the model features.

    One row per date and wallet with a transaction before the start of that date, which is also the reference time
    for recency. Later rows and rows without a timestamp are excluded, so no future data leaks into training.
    """
    transactions = read_log_transactions(spark, data_dir, until=max(dates))
    return select_model_features(
        snapshots.build_snapshots(transactions, dates), "snapshot_date"
    )


def trailing_window_features(
    spark: SparkSession,
    data_dir: str,
    window_days: Sequence[int] = (30, 90, 180),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute the model features over trailing windows, so that older history does not mask recent changes.

    One row per window length and wallet that was active in the window, which ends at ``as_of`` (exclusive).
    """
    transactions = read_log_transactions(
        spark, data_dir, as_of - timedelta(max(window_days)), as_of
    )
    return select_model_features(
        snapshots.build_trailing_windows(transactions, window_days, as_of),
        "window_days",
    )


def features_at_borrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time wallet features at each borrow.

    One row per borrow record, with the wallet's totals and proxy over its rows with strictly earlier timestamps.
    All values are 0 for a wallet's first transaction.
    """
    return timelines.history_at_borrows(read_log_transactions(spark, data_dir))
