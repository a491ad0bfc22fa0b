"""Wallet preprocessing for clustering. Features are scaled once and reused by every fit."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.clustering.blocks import BlockIndex
from walletlens.domain import MODEL_FEATURES
from walletlens.functions.numbers import double_literal
from walletlens.functions.scores import PROXY_INPUTS
from walletlens.operators.features import available_features, with_proxy
from walletlens.operators.grouping import group_and_aggregate
from walletlens.operators.scaling import Scaler
from walletlens.workspace import SizedFrame, materialize_and_count

# Keys for grouping by vector. The hash comes first so that sorting compares scalars instead of arrays.
VECTOR_KEYS = ("xxhash64(vector)", "vector")


def scale_wallets(
    wallets: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> tuple[DataFrame, Scaler]:
    """Return the wallets with their unscaled features, ``behavior_proxy`` and scaled ``vector``, plus the scaler.

    Features missing from the wallet table are ignored.
    """
    feature_cols = available_features(wallets, features)
    if not feature_cols:
        raise ValueError(
            f"None of the features {list(features)} is a column of the wallet table"
        )
    columns = (
        f"`{name}`"
        for name in ("user_wallet", *feature_cols, *PROXY_INPUTS, "behavior_proxy")
    )
    features_df, scaler = Scaler.fit(
        with_proxy(wallets).selectExpr(*dict.fromkeys(columns)), feature_cols
    )
    return scaler.with_vector(features_df), scaler


def distinct_points(wallets: DataFrame) -> SizedFrame:
    """Deduplicate by ``vector``, using the lowest wallet address as ``point_id`` and the wallet count as ``weight``.

    Models are fitted on these weighted points, so wallets with duplicate vectors add no cost.
    """
    points = group_and_aggregate(
        wallets, VECTOR_KEYS, "min(user_wallet) AS point_id", "count(*) AS weight"
    )
    return materialize_and_count(points.select("point_id", "vector", "weight"))


@dataclass(frozen=True)
class Population:
    """The results of `scale_wallets` and `distinct_points` for one wallet table."""

    wallets: DataFrame
    scaler: Scaler
    points: SizedFrame

    @classmethod
    def of(
        cls, wallets: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> Population:
        """Scale a wallet table's features and deduplicate the resulting vectors."""
        scaled_df, scaler = scale_wallets(wallets, features)
        return cls(scaled_df, scaler, distinct_points(scaled_df))

    @classmethod
    def coarsened(
        cls,
        wallets: DataFrame,
        max_error: float,
        features: Sequence[str] = MODEL_FEATURES,
    ) -> Population:
        """Build a population with vectors quantised to a grid, changing no distance by more than ``max_error``.

        Wallets in the same grid cell merge into one point, which bounds the number of points in dense regions.
        """
        scaled_df, scaler = scale_wallets(wallets, features)
        cell_size = double_literal(max_error / math.sqrt(len(scaler.features)))
        quantised_df = scaled_df.withColumn(
            "vector",
            F.expr(f"transform(vector, x -> rint(x / {cell_size}) * {cell_size})"),
        )
        return cls(quantised_df, scaler, distinct_points(quantised_df))

    @property
    def dimensions(self) -> int:
        return len(self.scaler.features)

    def index(self) -> BlockIndex:
        """Build a spatial index of the points."""
        return BlockIndex.build(self.points, self.dimensions)
