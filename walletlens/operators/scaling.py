"""Min-max scaling, which normalizes features with different units to a common range."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from walletlens.functions.numbers import double_literal
from walletlens.workspace import materialize_and_aggregate


class NonFiniteFeatureError(ValueError):
    """Raised when a feature contains infinity or NaN and cannot be scaled."""


class FeatureRange(NamedTuple):
    """A feature's minimum and maximum over the wallets used for fitting."""

    feature: str
    low: float
    high: float

    @property
    def scaled(self) -> str:
        if self.low == self.high:
            return "0D"
        offset = f"coalesce(CAST(`{self.feature}` AS DOUBLE), 0D) - {double_literal(self.low)}"
        return f"({offset}) / {double_literal(self.high - self.low)}"


@dataclass(frozen=True)
class Scaler:
    """Scales each feature from its fitted range to [0, 1].

    Constant features scale to 0, and nulls are treated as 0 before scaling. Values for wallets not seen during
    fitting may fall outside the range and are not clipped.
    """

    ranges: tuple[FeatureRange, ...]

    @classmethod
    def fit(
        cls, wallets: DataFrame, features: Sequence[str]
    ) -> tuple[DataFrame, Scaler]:
        """Materialize the wallets and compute each feature's range in the same pass."""
        schema = wallets.schema
        if non_numeric := [
            name
            for name in features
            if not isinstance(schema[name].dataType, NumericType)
        ]:
            raise ValueError(
                f"Cannot scale features that are not numbers: {', '.join(non_numeric)}"
            )
        exprs = [f"coalesce(CAST(`{feature}` AS DOUBLE), 0D)" for feature in features]
        materialized, bounds = materialize_and_aggregate(
            wallets, *(f"{agg}({expr})" for expr in exprs for agg in ("min", "max"))
        )
        ranges = tuple(
            FeatureRange(feature, low or 0.0, high or 0.0)
            for feature, low, high in zip(features, bounds[::2], bounds[1::2])
        )
        non_finite = [r.feature for r in ranges if not math.isfinite(r.high - r.low)]
        if non_finite:
            raise NonFiniteFeatureError(
                f"Cannot scale features that are not finite: {', '.join(non_finite)}"
            )
        return materialized, cls(ranges)

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(r.feature for r in self.ranges)

    def columns(self, wallets: DataFrame) -> DataFrame:
        """Return each wallet with its scaled features, keeping the original column names."""
        return wallets.selectExpr(
            "user_wallet", *(f"{r.scaled} AS `{r.feature}`" for r in self.ranges)
        )

    def with_vector(self, wallets: DataFrame) -> DataFrame:
        """Add the scaled features as the array column ``vector``."""
        return wallets.selectExpr(
            "*", f"array({', '.join(r.scaled for r in self.ranges)}) AS vector"
        )
