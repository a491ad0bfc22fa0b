"""Jobs that analyse wallet borrowing and repayment behaviour, and market-wide activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.operators import market, patterns, timelines
from walletlens.operators.transactions import normalize_log
from walletlens.plans.inputs import read_log_transactions
from walletlens.sources.tables import RESERVE_ASSETS, WALLET_TXS


def wallet_debt_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's outstanding and peak debt.

    One row per wallet and asset, in base units and excluding interest. Repayments and liquidations reduce the debt,
    which is floored at 0. Within a second, borrows are applied first.
    """
    return timelines.debt_positions(read_log_transactions(spark, data_dir))


def borrow_repay_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each wallet's delay between a borrow and the next repayment.

    One row per wallet that borrowed. Each borrow is matched to the next repayment in the same asset, regardless of
    amount. Unmatched borrows are counted separately.
    """
    return timelines.repayment_delays(read_log_transactions(spark, data_dir))


def bot_activity_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signals that a wallet is operated by a bot.

    One row per wallet: the number of transactions with both a borrow and a repayment, and its peak record count in
    any 60-minute window, with the start of the earliest such window.
    """
    return patterns.bot_signals(normalize_log(WALLET_TXS.read(spark, data_dir)))


def twin_wallet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets with identical activity, which can indicate score farming by one operator.

    One row per wallet whose set of (action, asset, amount) has at least two entries and equals another wallet's.
    Timestamps and prices are ignored. Each group is identified by its minimum wallet address.
    """
    return patterns.find_duplicate_wallet_groups(read_log_transactions(spark, data_dir))


def action_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts, wallet counts and decimal-adjusted USD volume by month, action and asset kind.

    Every subtotal is included, with ``all`` in the rolled-up dimensions. Wallet counts are exact.
    """
    return market.volume_cube(
        read_log_transactions(spark, data_dir), RESERVE_ASSETS.read(spark, data_dir)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of transaction value.

    One row per known action and asset, with the median, 90th and 99th percentile of its finite USD values. The rank
    error is at most 0.05%.
    """
    return market.amount_quantiles(read_log_transactions(spark, data_dir))


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 30-day active wallet counts.

    One row per day with activity: the exact row count, and distinct wallet counts for that day and the trailing 30
    days, with an error of about 1%.
    """
    return market.estimate_active_wallets(
        normalize_log(WALLET_TXS.read(spark, data_dir))
    )
