"""Aggregate transactions into wallet features: activity, per-action amounts, frequency, recency and risk ratios.

Every feature is derived from sums, minima and maxima. These are computed per wallet and asset in one scan, with
partial aggregation before the shuffle, and then merged per wallet. Counting a wallet's per-asset aggregates gives its
exact distinct asset count without collecting a set, and the aggregates can be stored and merged incrementally.

USD amounts are split into components that sum exactly, so wallets with identical activity get equal totals regardless
of partitioning. Otherwise floating-point error alone would spread a cluster of such wallets over its whole band.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.domain import ACTIONS, MODEL_FEATURES
from walletlens.functions import scores
from walletlens.functions.actions import action_group, is_action
from walletlens.functions.numbers import (
    safe_divide,
    zero_if_missing,
    split_for_stable_sum,
)
from walletlens.functions.times import time_literal, whole_days_between
from walletlens.operators.grouping import (
    Measure,
    count_measure,
    merge_partial_aggregates,
    aggregate_measures,
)


def _usd_measures(prefix: str, condition: str) -> list[Measure]:
    parts = split_for_stable_sum("amount_usd")
    return [
        Measure(f"{prefix}usd_{name}", "sum", f"IF({condition}, {part}, NULL)")
        for name, part in parts.items()
    ]


def _usd_total(prefix: str) -> str:
    total_expr = f"{prefix}usd_high + {prefix}usd_units + {prefix}usd_fraction"
    return f"{zero_if_missing(total_expr)} AS {prefix}total_amount_usd"


def _action_measures(prefix: str, condition: str) -> list[Measure]:
    return [
        *_usd_measures(prefix, condition),
        count_measure(f"{prefix}num_actions", condition),
        count_measure(f"{prefix}num_valued", f"{condition} AND amount_usd IS NOT NULL"),
        Measure(f"{prefix}first_action_time", "min", f"IF({condition}, tx_time, NULL)"),
        Measure(f"{prefix}last_action_time", "max", f"IF({condition}, tx_time, NULL)"),
    ]


def _action_features(prefix: str, as_of: str) -> list[str]:
    count_col = f"{prefix}num_actions"
    first_time_col = f"{prefix}first_action_time"
    last_time_col = f"{prefix}last_action_time"
    return [
        _usd_total(prefix),
        count_col,
        f"coalesce(try_divide({prefix}total_amount_usd, {prefix}num_valued), 0D) AS {prefix}avg_amount_usd",
        first_time_col,
        last_time_col,
        f"coalesce(try_divide({whole_days_between(first_time_col, last_time_col)}, {count_col}), 0D) AS {prefix}frequency_days",
        f"coalesce({whole_days_between(last_time_col, as_of)}, 0L) AS {prefix}last_action_age_days",
    ]


WALLET_MEASURES = (
    count_measure("total_transactions", "tx_hash IS NOT NULL"),
    Measure("first_tx_time", "min", "tx_time"),
    Measure("last_tx_time", "max", "tx_time"),
    *(
        measure
        for action in ACTIONS
        for measure in _action_measures(f"{action}_", is_action(action))
    ),
)


def wallet_measures(*names: str) -> list[Measure]:
    """Look up wallet measures by name."""
    measures_by_name = {measure.name: measure for measure in WALLET_MEASURES}
    return [measures_by_name[name] for name in names]


# Inputs required by the risk ratios and the behaviour proxy.
_PROXY_ACTIONS = ("deposit", "borrow", "repay")
RISK_MEASURES = (
    *(
        measure
        for action in _PROXY_ACTIONS
        for measure in _usd_measures(f"{action}_", is_action(action))
    ),
    *wallet_measures("borrow_num_actions", "liquidationcall_num_actions"),
)

_RISK_RATIOS = (
    f"{safe_divide('repay_total_amount_usd', 'borrow_total_amount_usd')} AS repay_to_borrow_ratio_usd",
    f"{safe_divide('liquidationcall_num_actions', 'borrow_num_actions')} AS liquidation_ratio",
)


def asset_tallies(transactions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate the wallet measures per wallet and asset. Rows with a null wallet are dropped."""
    group_keys = [*within, "user_wallet", "asset_symbol"]
    return aggregate_measures(
        transactions.filter("user_wallet IS NOT NULL"), group_keys, WALLET_MEASURES
    )


def aggregate_wallet_totals(partials_df: DataFrame) -> DataFrame:
    """Merge the partial aggregates from `asset_tallies` per wallet, and count its distinct assets."""
    return merge_partial_aggregates(
        partials_df,
        ["user_wallet"],
        WALLET_MEASURES,
        "count(asset_symbol) AS num_unique_assets",
    )


def features_from_totals(
    totals: DataFrame, as_of: str, within: Sequence[str] = ()
) -> DataFrame:
    """Build the wallet table from the output of `aggregate_wallet_totals`. ``as_of`` is a timestamp expression."""
    return totals.selectExpr(
        *within,
        "user_wallet",
        "total_transactions",
        "first_tx_time",
        "last_tx_time",
        "num_unique_assets",
        f"coalesce({whole_days_between('first_tx_time', 'last_tx_time')}, 0L) AS wallet_age_days",
        *(
            feature
            for action in ACTIONS
            for feature in _action_features(f"{action}_", as_of)
        ),
        *_RISK_RATIOS,
    )


def wallet_table(transactions: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return one row of 43 columns per wallet, with recency relative to ``as_of`` (default: now).

    Rows are not deduplicated, and unknown actions contribute only to the overall columns. An action that a wallet
    never performed has zero metrics and null timestamps, so the schema is the same for any input.
    """
    as_of_expr = time_literal(as_of or datetime.now(timezone.utc))
    return features_from_totals(
        aggregate_wallet_totals(asset_tallies(transactions)), as_of_expr
    )


def select_model_features(wallets: DataFrame, *leading_cols: str) -> DataFrame:
    """Select any ``leading_cols``, followed by the wallet and its 18 model features in vector order."""
    return wallets.selectExpr(*leading_cols, "user_wallet", *MODEL_FEATURES)


def available_features(wallets: DataFrame, names: Iterable[str]) -> tuple[str, ...]:
    """Return the names that are columns of the wallet table, deduplicated and in input order."""
    columns = set(wallets.columns)
    return tuple(name for name in dict.fromkeys(names) if name in columns)


def with_proxy(
    wallets: DataFrame, weights: scores.ProxyWeights = scores.ProxyWeights()
) -> DataFrame:
    """Add ``behavior_proxy`` to a wallet table."""
    return wallets.withColumn("behavior_proxy", F.expr(scores.proxy(weights)))


def with_risk_metrics(totals: DataFrame) -> DataFrame:
    """Add the USD totals, risk ratios and proxy, using only the `RISK_MEASURES` columns."""
    return with_proxy(
        totals.selectExpr(
            "*", *(_usd_total(f"{action}_") for action in _PROXY_ACTIONS), *_RISK_RATIOS
        )
    )


def wallet_proxies(transactions: DataFrame) -> DataFrame:
    """Compute each wallet's risk metrics and proxy in one shuffle of a few columns; the wallet table needs two."""
    return with_risk_metrics(
        aggregate_measures(
            transactions.filter("user_wallet IS NOT NULL"),
            ["user_wallet"],
            RISK_MEASURES,
        )
    )


def explain_proxy(proxies: DataFrame) -> DataFrame:
    """Return each wallet's risk ratios and proxy, along with the proxy's three component terms."""
    return proxies.selectExpr(
        "user_wallet",
        "repay_to_borrow_ratio_usd",
        "liquidation_ratio",
        *(f"{term} AS {name}" for name, term in scores.proxy_terms().items()),
        "behavior_proxy",
    )


def action_breakdown(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the per-action features in long format, with each action's share of the wallet's total row count."""
    action_totals = aggregate_measures(
        transactions.filter("user_wallet IS NOT NULL"),
        ["user_wallet", f"{action_group()} AS action_name"],
        _action_measures("", "true"),
    )
    features_df = action_totals.selectExpr(
        "*",
        "num_actions / sum(num_actions) OVER (PARTITION BY user_wallet) AS action_share",
    ).selectExpr(
        "user_wallet",
        "action_name",
        "action_share",
        *_action_features("", time_literal(as_of)),
    )
    leading_cols = ["user_wallet", "action_name", "num_actions"]
    return features_df.filter(is_action(*ACTIONS)).selectExpr(
        *leading_cols, f"* EXCEPT ({', '.join(leading_cols)})"
    )
