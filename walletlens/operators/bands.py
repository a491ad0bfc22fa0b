"""Convert cluster labels to credit scores.

The k observed clusters split the score range into k equal bands, and a wallet's behaviour proxy determines its
position within its cluster's band. Noise has no band and scores 0. Two band orderings are supported:

``first_seen``
    Order by each cluster's smallest wallet address. This is unrelated to behaviour, so scores are
    comparable only within a cluster.
``proxy_mean``
    Order by each cluster's mean proxy, so that a cluster of more responsible wallets always scores higher.

Labelled wallets have the columns ``user_wallet``, ``cluster`` and ``behavior_proxy``. The ``within`` columns are
grouping keys for populations that are scored independently in the same jobs, such as monthly snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from walletlens.domain import MAX_SCORE, NOISE, column_names
from walletlens.functions.scores import band_score
from walletlens.operators.grouping import count_measure, group_and_aggregate
from walletlens.operators.joins import lookup_join
from walletlens.operators.running import with_running_aggregates
from walletlens.workspace import SizedFrame, materialize, materialize_and_count

BAND_ORDERS = {
    "first_seen": ("first_wallet",),
    "proxy_mean": ("mean_proxy", "first_wallet"),
}

# Per-cluster columns required for scoring.
BAND_SCHEMA = (
    "cluster INT, band_index INT, num_bands BIGINT, min_proxy DOUBLE, max_proxy DOUBLE"
)
BAND_COLUMNS = column_names(BAND_SCHEMA)


def validate_band_order(band_order: str) -> None:
    """Raise `ValueError` unless ``band_order`` is one of `BAND_ORDERS`."""
    if band_order not in BAND_ORDERS:
        raise ValueError(
            f"Unknown band order {band_order!r}; expected one of {', '.join(BAND_ORDERS)}"
        )


def with_segments(wallets: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each wallet's segment as its ``cluster``. Unmatched wallets and null or negative segments become noise."""
    labels = segments.filter("segment_no >= 0").select("user_wallet", "segment_no")
    return wallets.join(labels, "user_wallet", "left").selectExpr(
        "* EXCEPT (segment_no)", f"coalesce(segment_no, {NOISE}) AS cluster"
    )


def fit_bands(
    labelled_df: DataFrame, band_order: str = "first_seen", within: Sequence[str] = ()
) -> SizedFrame:
    """Return one row per cluster with its score band, wallet count and proxy range."""
    validate_band_order(band_order)
    cluster_stats = group_and_aggregate(
        labelled_df.filter(f"cluster != {NOISE}"),
        [*within, "cluster"],
        "min(user_wallet) AS first_wallet",
        "count(*) AS num_wallets",
        "min(behavior_proxy) AS min_proxy",
        "max(behavior_proxy) AS max_proxy",
        # Clamp the mean to [min, max] so that clusters with identical proxies tie exactly.
        "least(greatest(avg(behavior_proxy), min(behavior_proxy)), max(behavior_proxy)) AS mean_proxy",
    )
    ranked_clusters = with_running_aggregates(
        materialize_and_count(cluster_stats),
        within,
        BAND_ORDERS[band_order],
        [count_measure("place")],
        [count_measure("num_bands")],
    )
    return ranked_clusters.select(
        "* EXCEPT (place)",
        "CAST(place AS INT) AS band_index",
        f"{MAX_SCORE} * place / num_bands AS band_low",
        f"{MAX_SCORE} * (place + 1) / num_bands AS band_high",
    )


def apply_bands(
    labelled_df: DataFrame, bands: SizedFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``credit_score`` using previously fitted bands. A cluster without a band scores 0."""
    joined_df = lookup_join(
        labelled_df,
        bands.select(*within, *BAND_COLUMNS),
        [*within, "cluster"],
        "user_wallet",
    )
    score_expr = band_score(
        "behavior_proxy", "min_proxy", "max_proxy", "band_index", "num_bands"
    )
    return joined_df.selectExpr(
        f"* EXCEPT ({', '.join(BAND_COLUMNS[1:])})",
        f"coalesce({score_expr}, 0) AS credit_score",
    )


def with_scores(
    labelled_df: DataFrame, band_order: str = "first_seen", within: Sequence[str] = ()
) -> DataFrame:
    """Fit bands on the input and add ``credit_score``. The input is materialized to avoid recomputation."""
    validate_band_order(band_order)
    materialized_df = materialize(labelled_df)
    return apply_bands(
        materialized_df, fit_bands(materialized_df, band_order, within), within
    )
