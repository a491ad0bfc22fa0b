"""Input tables, each stored as ``<name>.parquet`` in the data directory and read with an explicit schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from walletlens import limits


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a stream reader that caps micro-batch size and does not skip files with old modification times."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=limits.BATCH_BYTES.of(spark), maxFileAge="36500d"
    )


class InputTable(NamedTuple):
    """A table's name and DDL schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a file stream."""
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        return file_stream_reader(spark, self.schema).parquet(
            f"{data_dir}/{{{self.name}.parquet}}"
        )


# The transaction log. Rows that share a record_id are duplicates.
WALLET_TXS = InputTable(
    "wallet_txs",
    "record_id BIGINT, user_wallet STRING, tx_hash STRING, tx_epoch BIGINT, action_name STRING, "
    "action_data STRING, received_at TIMESTAMP_NTZ",
)

# An archive of JSON export files. A null body means the file is listed but missing.
EXPORT_FILES = InputTable("export_files", "file_name STRING, body STRING")

# The live feed, one JSON record per message. Rows that share a message_id are redeliveries.
FEED_MESSAGES = InputTable(
    "feed_messages", "message_id BIGINT, received_at TIMESTAMP_NTZ, body STRING"
)

# Later upserts and deletes of log records. A higher correction_id is newer.
TX_CORRECTIONS = InputTable(
    "tx_corrections",
    "correction_id BIGINT, record_id BIGINT, change_kind STRING, user_wallet STRING, tx_hash STRING, "
    "tx_epoch BIGINT, action_name STRING, action_data STRING, received_at TIMESTAMP_NTZ",
)

# Peer groups assigned by analysts, one row per wallet.
WALLET_SEGMENTS = InputTable("wallet_segments", "user_wallet STRING, segment_no INT")

# The listed tokens, one row per symbol.
RESERVE_ASSETS = InputTable(
    "reserve_assets", "asset_symbol STRING, token_decimals INT, asset_kind STRING"
)

INPUT_TABLES = (
    WALLET_TXS,
    EXPORT_FILES,
    FEED_MESSAGES,
    TX_CORRECTIONS,
    WALLET_SEGMENTS,
    RESERVE_ASSETS,
)
