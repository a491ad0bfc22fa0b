"""Reports on scored wallets."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from walletlens.domain import MAX_SCORE, MODEL_FEATURES, NOISE, SCORE_BINS
from walletlens.functions.scores import BIN_WIDTH, score_bin
from walletlens.operators.bands import BAND_ORDERS, apply_bands, fit_bands
from walletlens.operators.frames import union_with_label, with_all_keys
from walletlens.operators.grouping import top_n_per_group, group_and_aggregate
from walletlens.workspace import materialize


def histogram(scores: DataFrame) -> DataFrame:
    """Count wallets per score bin, sorted by bin and including empty bins.

    Upper bounds are exclusive, so ``num_wallets`` omits the maximum score; ``num_wallets_closed``
    includes it in the last bin.
    """
    counts = group_and_aggregate(
        scores,
        [f"{score_bin('credit_score')} AS bin"],
        f"count_if(credit_score < {MAX_SCORE}) AS num_wallets",
        "count(*) AS num_wallets_closed",
    )
    label_expr = (
        f"concat(bin * {BIN_WIDTH}, '-', (bin + 1) * {BIN_WIDTH}) AS score_range"
    )
    all_bins = with_all_keys(counts, zip(range(SCORE_BINS)), "bin INT").fillna(0)
    return all_bins.selectExpr(
        "bin", label_expr, "num_wallets", "num_wallets_closed"
    ).orderBy("bin")


def preview(scores: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` wallets, ordered by address rather than by score."""
    return scores.orderBy("user_wallet").limit(limit)


def range_profile(scored_wallets: DataFrame) -> DataFrame:
    """Summarise wallet behaviour for each non-empty score bin."""
    return group_and_aggregate(
        scored_wallets,
        [f"{score_bin('credit_score')} AS bin"],
        "count(*) AS num_wallets",
        f"count_if(cluster = {NOISE}) AS noise_wallets",
        "count_if(borrow_num_actions > 0) AS borrowers",
        "count_if(liquidationcall_num_actions > 0) AS liquidated_wallets",
        "avg(total_transactions) AS mean_transactions",
        "avg(wallet_age_days) AS mean_age_days",
        "avg(deposit_total_amount_usd) AS mean_deposit_usd",
        "avg(repay_to_borrow_ratio_usd) AS mean_repay_ratio",
        "avg(liquidation_ratio) AS mean_liquidation_ratio",
    )


def cluster_profiles(scored_wallets: DataFrame) -> DataFrame:
    """Return each cluster's size, score range and unscaled feature means."""
    return group_and_aggregate(
        scored_wallets,
        ["cluster"],
        "count(*) AS num_wallets",
        "min(credit_score) AS min_score",
        "max(credit_score) AS max_score",
        *(f"avg({feature}) AS {feature}" for feature in MODEL_FEATURES),
        "avg(behavior_proxy) AS mean_proxy",
    )


def cluster_extremes(scored_wallets: DataFrame, limit: int = 10) -> DataFrame:
    """Return each cluster's top and bottom wallets by behaviour proxy, breaking ties by ascending address."""
    rankings = {
        side: top_n_per_group(
            scored_wallets,
            ["cluster"],
            [f"behavior_proxy {direction}", "user_wallet"],
            limit,
        )
        for side, direction in (("best", "DESC"), ("worst", "ASC"))
    }
    return union_with_label(rankings, "side").select(
        "cluster", "side", "place", "user_wallet", "behavior_proxy", "credit_score"
    )


def build_score_history(snapshot_scores: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from scores per ``snapshot_date``. The current row has a null ``valid_to``."""
    wallet_window = "OVER (PARTITION BY user_wallet ORDER BY snapshot_date)"
    changes = snapshot_scores.selectExpr(
        "*", f"lag(credit_score) {wallet_window} AS previous_score"
    ).filter("credit_score IS DISTINCT FROM previous_score")
    return changes.selectExpr(
        "user_wallet",
        "snapshot_date AS valid_from",
        f"lead(snapshot_date) {wallet_window} AS valid_to",
        "credit_score",
    )


def migration_matrix(earlier_scores: DataFrame, later_scores: DataFrame) -> DataFrame:
    """Count wallet transitions between score bins. New wallets have a ``from_bin`` of -1."""
    baseline = earlier_scores.selectExpr("user_wallet", "credit_score AS earlier_score")
    return group_and_aggregate(
        later_scores.select("user_wallet", "credit_score").join(
            baseline, "user_wallet", "left"
        ),
        [
            f"IF(earlier_score IS NULL, -1, {score_bin('earlier_score')}) AS from_bin",
            f"{score_bin('credit_score')} AS to_bin",
        ],
        "count(*) AS num_wallets",
        "avg(credit_score - earlier_score) AS mean_score_change",
    )


def backtest(labelled_wallets: DataFrame) -> DataFrame:
    """Compute the fraction of ``liquidated`` wallets in every score bin, for each band ordering."""
    wallets = materialize(labelled_wallets)
    scores = {
        order: apply_bands(wallets, fit_bands(wallets, order)) for order in BAND_ORDERS
    }
    counts = group_and_aggregate(
        union_with_label(scores, "band_order"),
        ["band_order", f"{score_bin('credit_score')} AS bin"],
        "count(*) AS num_wallets",
        "count_if(liquidated) AS liquidated_wallets",
    )
    all_bins = with_all_keys(
        counts, product(BAND_ORDERS, range(SCORE_BINS)), "band_order STRING, bin INT"
    )
    return all_bins.fillna(0).selectExpr(
        "*", "try_divide(liquidated_wallets, num_wallets) AS liquidation_rate"
    )
