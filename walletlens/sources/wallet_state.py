"""Persisted per-wallet aggregates, updated incrementally without rereading historical transactions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import TRANSACTION_SCHEMA
from walletlens.functions.times import time_literal
from walletlens.operators.features import (
    WALLET_MEASURES,
    asset_tallies,
    features_from_totals,
    aggregate_wallet_totals,
)
from walletlens.operators.frames import create_small_df
from walletlens.operators.grouping import Measure, merge_partial_aggregates
from walletlens.sources.stored import KeyedTable
from walletlens.workspace import materialize_and_count


class AggregateStore:
    """Incrementally updated per-wallet aggregates. Each batch reads state only for the wallets it contains.

    ``aggregate_fn`` computes a batch's measures, grouped by ``user_wallet`` and any other non-measure columns it
    returns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        measures: Sequence[Measure],
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        empty_df = aggregate_fn(
            create_small_df(spark, [], f"file_name STRING, {TRANSACTION_SCHEMA}")
        )
        self.table = KeyedTable(
            spark,
            path,
            ["user_wallet"],
            empty_df.schema.toNullable().toDDL(),
            "user_wallet",
        )
        self._measures = measures
        self._tally = aggregate_fn
        self._keys = empty_df.drop(*(measure.name for measure in measures)).columns

    def add(self, transactions: DataFrame, label: str) -> None:
        """Merge a batch into the aggregates. Idempotent per label and independent of batch order."""
        if label in self.table.labels():
            return
        aggregates = self._tally(transactions)
        if self.table.exists():
            delta = materialize_and_count(aggregates)
            aggregates = merge_partial_aggregates(
                self.table.read(delta).unionByName(delta.frame),
                self._keys,
                self._measures,
            )
        self.table.merge(aggregates, label=label)


class WalletStore(AggregateStore):
    """The aggregates needed to compute wallet features without rereading historical transactions.

    The state is independent of the as-of time, so recency is computed correctly at read time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, WALLET_MEASURES, asset_tallies)

    def wallet_table(self, as_of: datetime, label: str | None = None) -> DataFrame:
        """Return current features for all wallets, or for the wallets in batch ``label`` as of its commit."""
        aggregates = (
            self.table.read() if label is None else self.table.written_as(label)
        )
        return features_from_totals(
            aggregate_wallet_totals(aggregates), time_literal(as_of)
        )
