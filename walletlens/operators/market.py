"""Market-wide aggregates of the transaction log, and USD amounts adjusted for token decimals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.domain import ACTIONS
from walletlens.functions.actions import action_group, is_action
from walletlens.functions.numbers import is_finite, zero_if_missing
from walletlens.functions.times import format_month
from walletlens.operators.features import RISK_MEASURES, with_risk_metrics
from walletlens.operators.grouping import (
    count_measure,
    group_and_aggregate,
    aggregate_measures,
)
from walletlens.operators.joins import lookup_join
from walletlens.operators.timelines import filter_timeline_rows
from walletlens.operators.transactions import filter_without_pushdown
from walletlens.workspace import count_materialized

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def apply_token_decimals(transactions: DataFrame, assets: DataFrame) -> DataFrame:
    """Apply each token's decimals to ``amount_usd``, and add its ``asset_kind``. Unlisted tokens get nulls."""
    token_units = assets.selectExpr(
        "asset_symbol", "asset_kind", "pow(10, token_decimals) AS units_per_token"
    )
    joined = lookup_join(
        transactions,
        count_materialized(token_units),
        ["asset_symbol"],
        "user_wallet, tx_time",
    )
    return joined.withColumn(
        "amount_usd", F.try_divide("amount_usd", "units_per_token")
    ).drop("units_per_token")


def decimal_adjusted_proxies(transactions: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each wallet's decimal-adjusted USD totals and behaviour proxy, and its count of rows with no USD value."""
    unvalued_count = count_measure(
        "unvalued_rows",
        f"{is_action('deposit', 'borrow', 'repay')} AND amount_usd IS NULL",
    )
    adjusted = apply_token_decimals(
        transactions.filter("user_wallet IS NOT NULL"), assets
    )
    return with_risk_metrics(
        aggregate_measures(adjusted, ["user_wallet"], [*RISK_MEASURES, unvalued_count])
    ).selectExpr(
        "user_wallet",
        "deposit_total_amount_usd AS deposit_usd",
        "borrow_total_amount_usd AS borrow_usd",
        "repay_total_amount_usd AS repay_usd",
        "unvalued_rows",
        "behavior_proxy AS adjusted_proxy",
    )


def volume_cube(transactions: DataFrame, assets: DataFrame) -> DataFrame:
    """Aggregate rows, wallets and decimal-adjusted USD by month, action and asset kind. ``all`` marks a subtotal.

    The log is pre-aggregated to one row per cell and wallet, so even the most active wallet has few rows. After
    partitioning by wallet, subtotals can count each wallet locally; ``cube`` would shuffle eight times the data.
    """
    dimensions = {
        "tx_month": format_month("tx_time"),
        "action_group": action_group(),
        "asset_kind": "coalesce(asset_kind, 'unlisted')",
    }
    wallet_totals = group_and_aggregate(
        apply_token_decimals(transactions, assets),
        [
            *(f"{expr} AS {dimension}" for dimension, expr in dimensions.items()),
            "user_wallet",
        ],
        "count(*) AS num_rows",
        "sum(amount_usd) AS volume_usd",
    )
    cube = wallet_totals.repartition("user_wallet")
    for dimension in dimensions:
        cube = cube.withColumn(dimension, F.explode(F.array(dimension, F.lit("all"))))
    sum_exprs = ["sum(num_rows) AS num_rows", "sum(volume_usd) AS volume_usd"]
    return group_and_aggregate(
        group_and_aggregate(cube, [*dimensions, "user_wallet"], *sum_exprs),
        list(dimensions),
        "sum(num_rows) AS num_rows",
        "count(user_wallet) AS num_wallets",
        f"{zero_if_missing('sum(volume_usd)')} AS volume_usd",
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of ``amount_usd`` per known action and asset."""
    amounts = filter_without_pushdown(
        transactions.filter(is_action(*ACTIONS)).select(
            "action_name", "asset_symbol", "amount_usd"
        ),
        f"asset_symbol IS NOT NULL AND {is_finite('amount_usd')}",
    )
    return group_and_aggregate(
        amounts,
        ["action_name", "asset_symbol"],
        "count(*) AS num_values",
        f"percentile_approx(amount_usd, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS found",
    ).selectExpr(
        "* EXCEPT (found)",
        "found[0] AS p50_usd",
        "found[1] AS p90_usd",
        "found[2] AS p99_usd",
    )


def estimate_active_wallets(
    transactions: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Estimate distinct wallets for each active day and for the ``trailing_days`` window ending on that day.

    One HyperLogLog sketch is built per day, and each window's count comes from the union of its daily sketches.
    """
    daily_sketches = group_and_aggregate(
        filter_timeline_rows(transactions),
        ["CAST(tx_time AS DATE) AS day"],
        "count(*) AS num_rows",
        # Hash first because the sketch ignores the empty string, which must still count as a wallet.
        f"hll_sketch_agg(xxhash64(user_wallet), {_SKETCH_BITS}) AS sketch",
    )
    window_counts = group_and_aggregate(
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {trailing_days - 1})) AS days_later"
        ),
        ["date_add(day, days_later) AS tx_date"],
        "max(IF(days_later = 0, num_rows, NULL)) AS num_rows",
        "max(IF(days_later = 0, hll_sketch_estimate(sketch), NULL)) AS day_wallets",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS trailing_wallets",
    )
    return window_counts.filter("num_rows IS NOT NULL")
