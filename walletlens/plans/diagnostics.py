"""Diagnostic jobs for the model features: distribution, correlation, drift and ability to predict liquidations."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import MODEL_FEATURES
from walletlens.operators import distributions
from walletlens.operators.features import with_proxy
from walletlens.operators.risk import liquidation_risk
from walletlens.plans.inputs import (
    AS_OF,
    FOURTH_QUARTER,
    OUTCOME_DAYS,
    THIRD_QUARTER,
    YEAR_END,
    load_log_proxies,
    load_log_snapshot,
    load_log_wallets,
    with_log_liquidation_label,
)


def feature_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Profile each model feature over all wallets.

    One row per feature, with exact percentiles. ``max_wallet`` is the wallet with the feature's maximum value. If
    that value is far above the 99th percentile, min-max scaling leaves the feature little influence on clustering.
    """
    return distributions.feature_profiles(load_log_wallets(spark, data_dir, as_of))


def feature_correlations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute pairwise correlations to find redundant features, which are double-counted in distances.

    One row per pair of model features, with their Pearson correlation over all wallets, or null if either is
    constant.
    """
    return distributions.correlations(load_log_wallets(spark, data_dir, as_of))


def proxy_percentile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets by the percentile rank of their proxy, without clustering.

    One row per wallet. The score is the fraction of other wallets with a lower proxy, scaled to 0-1000, so an
    outlier shifts other wallets by at most one rank. If there is only one wallet, it scores 500.
    """
    return distributions.percentile_scores(load_log_proxies(spark, data_dir))


def feature_liquidation_auc(
    spark: SparkSession,
    data_dir: str,
    moment: date = FOURTH_QUARTER,
    outcome_days: int = OUTCOME_DAYS,
) -> DataFrame:
    """Measure how well each feature predicts a liquidation.

    One row per model feature and one for the proxy: the ROC AUC of its value at ``moment`` as a predictor of
    liquidation within ``outcome_days``. An AUC of 0.5 means no signal, and below 0.5 means that lower values
    indicate higher risk.
    """
    wallets = with_log_liquidation_label(
        with_proxy(load_log_snapshot(spark, data_dir, moment)),
        data_dir,
        moment,
        outcome_days,
    )
    return distributions.feature_aucs(
        wallets, "liquidated", [*MODEL_FEATURES, "behavior_proxy"]
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    start: date = THIRD_QUARTER,
    middle: date = FOURTH_QUARTER,
    end: date = YEAR_END,
) -> DataFrame:
    """Measure the drift in each feature's distribution between two consecutive periods.

    One row per model feature, with its population stability index, or null if a period has no wallets. A large
    index means that clusters fitted on the earlier period are stale.
    """
    return distributions.population_stability_indexes(
        load_log_snapshot(spark, data_dir, middle, since=start),
        load_log_snapshot(spark, data_dir, end, since=middle),
    )


def liquidation_risk_model(
    spark: SparkSession,
    data_dir: str,
    trained_at: date = THIRD_QUARTER,
    applied_at: date = FOURTH_QUARTER,
    outcome_days: int = OUTCOME_DAYS,
) -> DataFrame:
    """Predict each wallet's liquidation probability, as a benchmark for the manually weighted proxy.

    The model is trained on the snapshot at ``trained_at``, with labels from the following ``outcome_days``. One row
    per wallet in the snapshot at ``applied_at``; no data on or after that date is used.
    """
    if trained_at + timedelta(outcome_days) > applied_at:
        raise ValueError(
            "The training outcomes must be known by the date at which the model is applied"
        )
    training = with_log_liquidation_label(
        load_log_snapshot(spark, data_dir, trained_at),
        data_dir,
        trained_at,
        outcome_days,
    )
    return liquidation_risk(training, load_log_snapshot(spark, data_dir, applied_at))
