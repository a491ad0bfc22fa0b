"""Wallet feature distributions: profiles, ranks, correlations, predictive power and drift.

Exact order statistics first aggregate to one row per distinct value. This collapses ties, such as the zeros of all
wallets that never borrowed, before sorting. `with_running_aggregates` then sorts the values in range partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walletlens.domain import MAX_SCORE, MODEL_FEATURES
from walletlens.functions.numbers import double_literal
from walletlens.operators.frames import create_small_df, union_with_label, with_all_keys
from walletlens.operators.grouping import (
    Measure,
    count_measure,
    group_and_aggregate,
    aggregate_measures,
)
from walletlens.operators.joins import lookup_join
from walletlens.operators.running import with_running_aggregates
from walletlens.workspace import (
    SizedFrame,
    materialize,
    materialize_and_aggregate,
    materialize_and_count,
)

_DRIFT_BINS = 10

# The rank scaling error is at most one step plus the quantile approximation error, 0.003 in total.
_RANK_STEPS = 400
_RANK_ACCURACY = 2000


def _value_counts(
    wallets: DataFrame, features: Sequence[str], *measures: Measure
) -> SizedFrame:
    """Aggregate the count measures for each distinct ``(feature_name, value)``."""
    stack_args = ", ".join(
        f"'{feature}', CAST({feature} AS DOUBLE)" for feature in features
    )
    unpivoted_df = wallets.selectExpr(
        "*", f"stack({len(features)}, {stack_args}) AS (feature_name, value)"
    )
    return materialize_and_count(
        aggregate_measures(unpivoted_df, ["feature_name", "value"], measures)
    )


def _with_all_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return with_all_keys(df, zip(features), "feature_name STRING")


def feature_profiles(
    wallets: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute each feature's zero count, min, max, mean, stddev, exact median and p99, and highest-valued wallet."""
    wallets = materialize(wallets.selectExpr("user_wallet", *features))
    cumulative_counts = with_running_aggregates(
        _value_counts(wallets, features, count_measure("wallets")),
        ["feature_name"],
        ["value"],
        earlier=[Measure("below", "sum", "wallets")],
        overall=[
            Measure("everyone", "sum", "wallets"),
            Measure("total", "sum", "value * wallets"),
        ],
    )
    profiles = group_and_aggregate(
        cumulative_counts.frame.selectExpr(
            "*", "IF(wallets = everyone, value, total / everyone) AS mean"
        ),
        ["feature_name"],
        "sum(IF(value = 0, wallets, 0)) AS zero_wallets",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "max(mean) AS mean_value",
        "sqrt(sum(wallets * pow(value - mean, 2)) / sum(wallets)) AS stddev_value",
        "max(IF(2 * below < everyone, value, NULL)) AS median_value",
        "max(IF(100 * below < 99 * everyone, value, NULL)) AS p99_value",
    )
    top_wallets = wallets.selectExpr(
        *(
            f"min(struct(-{name}, user_wallet)).user_wallet AS {name}"
            for name in features
        )
    )
    return profiles.join(
        top_wallets.unpivot([], None, "feature_name", "max_wallet"), "feature_name"
    )


def correlations(
    wallets: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair; null where either feature is constant or non-finite.

    Features are centred and scaled first, so that a single sum-of-products aggregation is numerically stable.
    """
    stat_exprs = [
        f"{agg_func}(DOUBLE({name}))"
        for name in features
        for agg_func in ("min", "avg", "max")
    ]
    features_df, stats = materialize_and_aggregate(
        wallets.select(*features), *stat_exprs
    )
    scaled_exprs = {
        name: f"({name} - {double_literal(mean)}) / {double_literal(max_value - min_value)} AS {name}"
        for name, min_value, mean, max_value in zip(
            features, stats[::3], stats[1::3], stats[2::3]
        )
        if min_value != max_value and math.isfinite(max_value - min_value + mean)
    }
    pairs, sums = list(combinations_with_replacement(scaled_exprs, 2)), {}
    if pairs:
        sums_df = features_df.selectExpr(*scaled_exprs.values()).selectExpr(
            *(f"sum({a} * {b})" for a, b in pairs)
        )
        sums = dict(zip(pairs, sums_df.first()))

    def compute_correlation(a: str, b: str) -> float | None:
        return (
            max(-1.0, min(sums[a, b] / math.sqrt(sums[a, a] * sums[b, b]), 1.0))
            if (a, b) in sums
            else None
        )

    rows = [(a, b, compute_correlation(a, b)) for a, b in combinations(features, 2)]
    return create_small_df(
        wallets.sparkSession,
        rows,
        "feature_a STRING, feature_b STRING, correlation DOUBLE",
    )


def percentile_scores(wallets: DataFrame) -> DataFrame:
    """Score each wallet by its exact percentile rank, counting the wallets with a lower ``behavior_proxy``."""
    proxies = materialize(wallets.select("user_wallet", "behavior_proxy"))
    cumulative_counts = with_running_aggregates(
        materialize_and_count(
            group_and_aggregate(proxies, ["behavior_proxy"], "count(*) AS wallets")
        ),
        [],
        ["behavior_proxy"],
        earlier=[Measure("wallets_below", "sum", "wallets")],
        overall=[Measure("everyone", "sum", "wallets")],
    )
    score_expr = f"IF(everyone = 1, {MAX_SCORE // 2}, ({MAX_SCORE} * wallets_below) div (everyone - 1))"
    return lookup_join(
        proxies, cumulative_counts, ["behavior_proxy"], "user_wallet"
    ).selectExpr(
        "user_wallet",
        "behavior_proxy",
        "wallets_below",
        f"CAST({score_expr} AS INT) AS percentile_score",
    )


def feature_aucs(
    wallets: DataFrame, outcome: str, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's exact ROC AUC: the probability that a wallet with the outcome outranks one without it.

    Ties count as 0.5. The AUC is derived from ranks, which avoids a pairwise join of wallets.
    """
    cumulative_counts = with_running_aggregates(
        _value_counts(
            wallets,
            features,
            count_measure("hits", outcome),
            count_measure("others", f"NOT {outcome}"),
        ),
        ["feature_name"],
        ["value"],
        [Measure("others_below", "sum", "others")],
    )
    u_statistic = "sum(hits * (others_below + others / 2))"
    num_pairs = "CAST(sum(hits) AS DOUBLE) * sum(others)"
    auc_df = group_and_aggregate(
        cumulative_counts.frame,
        ["feature_name"],
        f"try_divide({u_statistic}, {num_pairs}) AS auc",
    )
    return _with_all_features(auc_df, features)


def population_stability_indexes(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Compute each feature's population stability index (PSI), binned by the baseline's exact deciles."""
    combined_df = union_with_label({False: baseline_df, True: current_df}, "is_later")
    cumulative_counts = with_running_aggregates(
        _value_counts(
            combined_df,
            features,
            count_measure("before", "NOT is_later"),
            count_measure("after", "is_later"),
        ),
        ["feature_name"],
        ["value"],
        earlier=[Measure("below", "sum", "before")],
        overall=[
            Measure("all_before", "sum", "before"),
            Measure("all_after", "sum", "after"),
        ],
    )
    # The j-th decile is below a value if and only if at least j tenths of the baseline wallets are.
    bin_expr = f"least(({_DRIFT_BINS} * below) div all_before, {_DRIFT_BINS - 1})"
    group_keys = ["feature_name", "all_before", "all_after"]
    bin_counts = group_and_aggregate(
        cumulative_counts.frame.filter("all_before > 0 AND all_after > 0"),
        [*group_keys, f"{bin_expr} AS bin"],
        "sum(before) AS before",
        "sum(after) AS after",
    )
    psi_expr = f"sum({_psi_term('before', 'after')}) + ({_DRIFT_BINS} - count(*)) * {_psi_term('0', '0')}"
    psi_df = group_and_aggregate(
        bin_counts, group_keys, f"{psi_expr} AS stability_index"
    )
    return _with_all_features(
        psi_df.select("feature_name", "stability_index"), features
    )


def _psi_term(baseline_count: str, current_count: str) -> str:
    """Build the SQL for one bin's PSI term. Additive smoothing of 0.5 per bin avoids zero proportions."""
    baseline_share = f"(({baseline_count} + 0.5D) / (all_before + {_DRIFT_BINS} / 2))"
    current_share = f"(({current_count} + 0.5D) / (all_after + {_DRIFT_BINS} / 2))"
    return (
        f"({current_share} - {baseline_share}) * ln({current_share} / {baseline_share})"
    )


def scale_by_rank(
    wallets: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Replace each feature with its approximate percentile rank, without a global sort.

    One pass estimates evenly spaced quantiles, and a value's rank is the fraction of quantiles below it.
    """
    features_df = materialize(
        wallets.selectExpr(
            "user_wallet", *(f"CAST({name} AS DOUBLE)" for name in features)
        )
    )
    probabilities = ", ".join(
        f"{step / _RANK_STEPS}D" for step in range(1, _RANK_STEPS + 1)
    )
    unpivoted_df = features_df.unpivot([], list(features), "feature", "value")
    quantiles_df = group_and_aggregate(
        unpivoted_df,
        ["feature"],
        f"percentile_approx(value, array({probabilities}), {_RANK_ACCURACY})",
    )
    quantiles = {
        feature: np.array(boundaries) for feature, boundaries in quantiles_df.collect()
    }

    def scale_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = [
                np.searchsorted(quantiles[name], batch[name].to_numpy()) / _RANK_STEPS
                for name in features
            ]
            yield pa.record_batch([batch["user_wallet"], *scaled], batch.schema.names)

    return features_df.mapInArrow(scale_batches, features_df.schema)
