"""Default dates and input loaders shared by the jobs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from walletlens.clustering.population import Population
from walletlens.functions.times import unix_seconds
from walletlens.operators.bands import with_segments
from walletlens.operators.features import wallet_proxies, wallet_table
from walletlens.operators.snapshots import (
    between,
    build_snapshot,
    with_liquidation_label,
)
from walletlens.operators.transactions import normalize_log
from walletlens.sources.exports import load_export
from walletlens.sources.tables import EXPORT_FILES, WALLET_SEGMENTS, WALLET_TXS

# Reference timestamp for recency features.
AS_OF = datetime(2024, 1, 11)

# The first day after each month of 2023.
MONTH_STARTS = (*(date(2023, month, 1) for month in range(2, 13)), date(2024, 1, 1))

# Start dates of Q3 and Q4 2023, and the exclusive end date of Q4.
THIRD_QUARTER = date(2023, 7, 1)
FOURTH_QUARTER = date(2023, 10, 1)
YEAR_END = date(2024, 1, 1)

# Length of the window after a snapshot in which a liquidation counts as its outcome.
OUTCOME_DAYS = 90


def _read_raw_log(
    spark: SparkSession, data_dir: str, since: date | None, until: date | None
) -> DataFrame:
    log_df = WALLET_TXS.read(spark, data_dir)
    if since is not None:
        log_df = log_df.filter(f"tx_epoch >= {unix_seconds(since)}")
    if until is not None:
        log_df = log_df.filter(f"tx_epoch <= {unix_seconds(until)}")
    return log_df


def read_log_transactions(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Read and normalize the log. The optional inclusive bounds are pushed down to skip Parquet row groups."""
    return normalize_log(_read_raw_log(spark, data_dir, since, until))


def load_log_wallets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the wallet feature table from the full log."""
    return wallet_table(read_log_transactions(spark, data_dir), as_of)


def load_log_snapshot(
    spark: SparkSession, data_dir: str, snapshot_date: date, since: date | None = None
) -> DataFrame:
    """Build the wallet feature table as of ``snapshot_date``."""
    return build_snapshot(
        read_log_transactions(spark, data_dir, since, snapshot_date),
        snapshot_date,
        since,
    )


def load_log_proxies(
    spark: SparkSession, data_dir: str, snapshot_date: date | None = None
) -> DataFrame:
    """Compute each wallet's risk metrics and proxy over the full log, or as of ``snapshot_date`` if given."""
    transactions = read_log_transactions(spark, data_dir, until=snapshot_date)
    return wallet_proxies(
        transactions
        if snapshot_date is None
        else between(transactions, None, snapshot_date)
    )


def with_log_liquidation_label(
    wallets: DataFrame, data_dir: str, snapshot_date: date, days: int
) -> DataFrame:
    """Add a ``liquidated`` label marking wallets liquidated within ``days`` days after ``snapshot_date``."""
    outcome_log = _read_raw_log(
        wallets.sparkSession, data_dir, snapshot_date, snapshot_date + timedelta(days)
    )
    return with_liquidation_label(
        wallets, normalize_log(outcome_log), snapshot_date, days
    )


def load_log_population(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> Population:
    """Load the log's wallets and scale their features for clustering."""
    return Population.of(load_log_wallets(spark, data_dir, as_of))


def load_export_wallets(
    spark: SparkSession, data_dir: str, as_of: datetime, report_dir: str | None = None
) -> DataFrame:
    """Build the wallet feature table from the export files."""
    return wallet_table(
        load_export(spark, EXPORT_FILES.path(data_dir), report_dir).transactions, as_of
    )


def label_by_segment(
    wallets: DataFrame, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Label wallets with their analyst-defined segments for scoring. Requires a ``behavior_proxy`` column."""
    proxies = wallets.selectExpr("user_wallet", "behavior_proxy", *extra_columns)
    return with_segments(proxies, WALLET_SEGMENTS.read(wallets.sparkSession, data_dir))
