"""Streaming ingestion of the live feed and export files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from walletlens.operators.features import (
    RISK_MEASURES,
    wallet_measures,
    with_risk_metrics,
)
from walletlens.operators.grouping import (
    count_measure,
    merge_partial_aggregates,
    aggregate_measures,
)
from walletlens.operators.transactions import (
    REJECTED_SCHEMA,
    select_file_transactions,
    rejected_files,
    validate_messages,
)
from walletlens.sources.exports import (
    parse_file_batch,
    list_skipped_files,
    stream_export_files,
)
from walletlens.sources.stored import AppendTable
from walletlens.sources.tables import FEED_MESSAGES
from walletlens.sources.wallet_state import AggregateStore
from walletlens.streaming.job import StreamJob


class Quarantine(AppendTable):
    """A job's ``quarantine`` table, which holds raw rejected messages and their validation verdicts."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(
            spark, f"{output_dir}/quarantine", f"{FEED_MESSAGES.schema}, verdict STRING"
        )

    def take_rejects(self, validated: DataFrame, label: str) -> None:
        self.append(
            validated.filter("verdict != 'accepted'").drop(*TRANSACTION_COLUMNS), label
        )


def feed_ingest(messages: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that deduplicates feed messages and routes them to ``accepted`` or ``quarantine``.

    Valid messages are stored as typed rows, and invalid ones are stored raw with their verdict. A redelivery can
    arrive at any time, so the state retains every ``message_id`` and nothing else. The job's result is the union of
    both tables, with null transaction columns for quarantined messages.
    """
    spark = messages.sparkSession
    accepted = AppendTable(
        spark, f"{output_dir}/accepted", f"message_id BIGINT, {TRANSACTION_SCHEMA}"
    )
    quarantine = Quarantine(spark, output_dir)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        accepted.append(
            batch_df.filter("verdict = 'accepted'").select(
                "message_id", *TRANSACTION_COLUMNS
            ),
            label,
        )
        quarantine.take_rejects(batch_df, label)

    def read_all_messages() -> DataFrame:
        accepted_df = accepted.read().selectExpr(
            "message_id", "'accepted' AS verdict", *TRANSACTION_COLUMNS
        )
        return accepted_df.unionByName(
            quarantine.read().select("message_id", "verdict"), allowMissingColumns=True
        )

    return StreamJob(
        validate_and_deduplicate(messages),
        write_batch,
        output_dir,
        read_all_messages,
        stateful=True,
    )


def validate_and_deduplicate(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``message_id`` and apply `validate_messages`."""
    return validate_messages(
        messages.mapInArrow(_deduplicate_locally, messages.schema).dropDuplicates(
            ["message_id"]
        )
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``message_id`` before the shuffle.

    Streaming deduplication has no map-side step, so a burst of duplicates would otherwise all go to one task.
    """
    for batch in batches:
        yield batch.take(
            np.unique(batch["message_id"].to_numpy(), return_index=True)[1]
        )


def watch_exports(spark: SparkSession, input_dir: str, output_dir: str) -> StreamJob:
    """Call `build_file_ingest_job` on a stream of the JSON files, of any size, moved into ``input_dir``."""
    return build_file_ingest_job(
        stream_export_files(spark, input_dir), output_dir, input_dir
    )


def build_file_ingest_job(
    files: DataFrame, output_dir: str, input_dir: str | None = None
) -> StreamJob:
    """Build a job that updates per-wallet risk metrics from a stream of ``(file_name, body)`` rows.

    Missing and invalid files are recorded in the ``rejected_files`` table without failing the stream. If
    ``input_dir`` is given, its empty and hidden files are recorded there too.
    """
    spark = files.sparkSession
    measures = [*wallet_measures("total_transactions", "last_tx_time"), *RISK_MEASURES]
    num_files = count_measure("num_files")

    def aggregate_by_wallet(records: DataFrame) -> DataFrame:
        per_file = aggregate_measures(
            records.filter("user_wallet IS NOT NULL"),
            ["user_wallet", "file_name"],
            measures,
        )
        return merge_partial_aggregates(
            per_file, ["user_wallet"], measures, num_files.over_rows
        )

    wallet_store = AggregateStore(
        spark, f"{output_dir}/wallets", [*measures, num_files], aggregate_by_wallet
    )
    rejected = AppendTable(spark, f"{output_dir}/rejected_files", REJECTED_SCHEMA)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        parsed = parse_file_batch(batch_df)
        rejected_df = rejected_files(parsed)
        if input_dir:
            rejected_df = rejected_df.unionByName(
                list_skipped_files(spark, input_dir).subtract(rejected.read())
            )
        rejected.append(rejected_df, label)
        wallet_store.add(select_file_transactions(parsed), label)

    def read_risk_metrics() -> DataFrame:
        return with_risk_metrics(wallet_store.table.read()).selectExpr(
            "user_wallet",
            "num_files",
            "total_transactions",
            "last_tx_time",
            "repay_to_borrow_ratio_usd",
            "liquidation_ratio",
            "behavior_proxy",
        )

    return StreamJob(files, write_batch, output_dir, read_risk_metrics)
