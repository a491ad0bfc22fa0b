"""K-nearest-neighbour search over wallet feature vectors."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walletlens.clustering.arrays import nearest_targets, to_matrix
from walletlens.clustering.blocks import BlockIndex
from walletlens.clustering.population import VECTOR_KEYS
from walletlens.clustering.visits import Comparison, Matches
from walletlens.functions.numbers import double_literal
from walletlens.operators.grouping import top_n_per_group, group_and_aggregate
from walletlens.workspace import materialize_and_count, write_out


def nearest_wallets(
    wallets: DataFrame, dimensions: int, count: int, slack: float = 0.0
) -> DataFrame:
    """Find the ``count`` nearest wallets per ``(user_wallet, vector)``, as ``place``, ``neighbour`` and ``distance``.

    The wallet itself is among the candidates. Its own block gives an upper bound on the k-th neighbour distance,
    and only blocks within that bound are searched. A positive ``slack`` makes the search approximate: each
    distance exceeds the exact distance for its rank by at most that fraction.
    """
    if count < 1 or slack < 0:
        raise ValueError(
            "The number of neighbours must be positive, and the slack must not be negative"
        )
    points = wallets.selectExpr("user_wallet AS point_id", "vector")
    # At most `count` wallets with identical vectors can appear in any neighbour list.
    candidates = top_n_per_group(points, VECTOR_KEYS, ["point_id"], count).drop("place")
    index = BlockIndex.build(materialize_and_count(candidates), dimensions)
    bounds_df = index.search(
        points.selectExpr("*", "0D AS reach"),
        Comparison(partial(_knn_distance_bound, count), "bound DOUBLE"),
        points.columns,
        width=1,
    )
    # Write out the bounds so that a task does not hold the Python workers of both searches at once.
    neighbours_df = index.search(
        write_out(bounds_df).selectExpr(
            "*", f"bound / {double_literal(1 + slack)} AS reach"
        ),
        Comparison(
            partial(_nearest_within_bound, count),
            "neighbour STRING, distance DOUBLE",
            fan_out=count,
        ),
        ["point_id"],
    ).withColumnRenamed("point_id", "user_wallet")
    return top_n_per_group(
        neighbours_df, ["user_wallet"], ["distance", "neighbour"], count
    )


def core_distances(wallets: DataFrame, dimensions: int, min_wallets: int) -> DataFrame:
    """Return the smallest radius around each wallet that holds ``min_wallets`` wallets; null if there are too few."""
    distance_expr = (
        f"round(max(IF(place = {min_wallets}, distance, NULL)), 9) AS core_distance"
    )
    return group_and_aggregate(
        nearest_wallets(wallets, dimensions, min_wallets),
        ["user_wallet"],
        distance_expr,
    )


def similar_wallets(
    wallets: DataFrame, dimensions: int, count: int, slack: float = 0.0
) -> DataFrame:
    """Return each wallet's ``count`` nearest neighbours, excluding the wallet itself."""
    neighbours_df = nearest_wallets(wallets, dimensions, count + 1, slack).filter(
        "neighbour != user_wallet"
    )
    ranked_df = top_n_per_group(
        neighbours_df.drop("place"), ["user_wallet"], ["distance", "neighbour"], count
    )
    return ranked_df.selectExpr(
        "user_wallet", "place", "neighbour AS similar_wallet", "distance"
    )


def _knn_distance_bound(count: int, probes: pa.Table, block: pa.Table) -> Matches:
    bounds = np.full(probes.num_rows, np.inf)
    if block.num_rows >= count:
        bounds = nearest_targets(
            to_matrix(probes["vector"]), to_matrix(block["vector"]), count
        )[1][:, -1]
    # Add a floating-point tolerance so that points on the bound stay within it when distances are recomputed.
    return np.arange(probes.num_rows), {"bound": bounds * (1 + 1e-12)}


def _nearest_within_bound(count: int, probes: pa.Table, block: pa.Table) -> Matches:
    block = block.sort_by("point_id")
    indices, distances = nearest_targets(
        to_matrix(probes["vector"]), to_matrix(block["vector"]), count
    )
    within_bound = distances <= probes["bound"].to_numpy()[:, None]
    return np.nonzero(within_bound)[0], {
        "neighbour": block["point_id"].take(indices[within_bound]),
        "distance": distances[within_bound],
    }
