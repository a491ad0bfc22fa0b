"""Mergeable aggregates, whose partial aggregation allows a hot key to be split across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Measure(NamedTuple):
    """A named aggregate that applies ``combine`` to the ``value`` expression. ``combine`` also merges partial results."""

    name: str
    combine: Literal["sum", "min", "max"]
    value: str

    @property
    def over_rows(self) -> str:
        return f"{self.combine}({self.value}) AS {self.name}"

    @property
    def over_parts(self) -> str:
        return f"{self.combine}({self.name}) AS {self.name}"


def count_measure(name: str, condition: str = "true") -> Measure:
    """Return a measure that counts the rows matching ``condition``."""
    return Measure(name, "sum", f"IF({condition}, 1L, 0L)")


def group_and_aggregate(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with SQL expression strings, analogous to ``selectExpr``."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def aggregate_measures(
    df: DataFrame, keys: Sequence[str], measures: Iterable[Measure]
) -> DataFrame:
    """Aggregate the measures to one row per key."""
    return group_and_aggregate(df, keys, *(measure.over_rows for measure in measures))


def merge_partial_aggregates(
    partials_df: DataFrame,
    keys: Sequence[str],
    measures: Iterable[Measure],
    *extra_agg_exprs: str,
) -> DataFrame:
    """Merge partial aggregates by key."""
    return group_and_aggregate(
        partials_df,
        keys,
        *(measure.over_parts for measure in measures),
        *extra_agg_exprs,
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the group limit in each map task before the shuffle, so a hot key shuffles few rows.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number_expr} AS place").filter(f"place <= {n}")
