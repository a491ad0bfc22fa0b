"""Date-partitioned storage for the normalized transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from walletlens.functions.numbers import zero_if_missing
from walletlens.functions.times import format_day
from walletlens.operators.grouping import group_and_aggregate
from walletlens.sources.stored import AppendTable


class DailyLog:
    """The normalized log, partitioned by UTC event date. Late-arriving rows go to their event date's partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(
            spark, path, f"record_id BIGINT, {TRANSACTION_SCHEMA}, tx_day STRING"
        )

    def load(self, transactions_df: DataFrame, batch_name: str) -> None:
        """Append a batch of transactions. Idempotent for a given ``batch_name``."""
        batch_df = transactions_df.selectExpr(
            "record_id", *TRANSACTION_COLUMNS, f"{format_day('tx_time')} AS tx_day"
        )
        self.table.append(batch_df, batch_name, ["tx_day"])

    def summary(self) -> DataFrame:
        """Return the row count, distinct wallet count and USD volume for each day."""
        return group_and_aggregate(
            self.table.read(),
            ["tx_day"],
            "count(*) AS num_rows",
            "count(DISTINCT user_wallet) AS num_wallets",
            f"{zero_if_missing('sum(amount_usd)')} AS total_amount_usd",
        )
