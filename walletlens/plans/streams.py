"""Streaming jobs that read from a data directory.

Each job processes all available data, stops, and returns its output table. Rerunning with the same ``output_dir``
resumes from the checkpoint. To run a job continuously, build it from `walletlens.streaming` and call
``start(every=...)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from walletlens.clustering.settings import DEFAULT_SETTINGS, ModelSettings
from walletlens.operators.bands import fit_bands
from walletlens.plans.inputs import (
    AS_OF,
    FOURTH_QUARTER,
    label_by_segment,
    load_log_proxies,
    read_log_transactions,
)
from walletlens.sources.deliveries import discover_new_batches
from walletlens.sources.stored import AppendTable
from walletlens.sources.tables import (
    EXPORT_FILES,
    FEED_MESSAGES,
    WALLET_SEGMENTS,
    WALLET_TXS,
    file_stream_reader,
)
from walletlens.streaming import ingest, monitoring, wallets
from walletlens.streaming.live_scores import LiveScoreStore
from walletlens.workspace import resolve_output_dir

# Start dates of the second and third feed batches.
FEED_CUT_OFFS = (date(2024, 1, 4), date(2024, 1, 8))


def _job_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{resolve_output_dir(spark, output_dir)}/{name}"


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the live feed into typed records and quarantine invalid messages.

    Returns one row per deduplicated message, with its validation verdict. Transaction columns are populated only for
    accepted messages.
    """
    job_dir = _job_folder(spark, output_dir, "feed_ingest")
    return ingest.feed_ingest(FEED_MESSAGES.stream(spark, data_dir), job_dir).catch_up()


def stream_file_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update wallet risk metrics as export files arrive.

    Returns one row per wallet, with its ratios, behavior proxy and source file count. Invalid files are recorded
    and skipped.
    """
    job_dir = _job_folder(spark, output_dir, "file_arrivals")
    return ingest.build_file_ingest_job(
        EXPORT_FILES.stream(spark, data_dir), job_dir
    ).catch_up()


def stream_wallet_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Incrementally update each wallet's model features as log rows arrive.

    The output always matches a batch run over the rows received so far, even with late or out-of-order data.
    """
    job_dir = _job_folder(spark, output_dir, "live_features")
    return wallets.build_live_features_job(
        WALLET_TXS.stream(spark, data_dir), job_dir, as_of
    ).catch_up()


def stream_frozen_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    frozen_at: date = FOURTH_QUARTER,
) -> DataFrame:
    """Incrementally update each wallet's segment score using bands fitted as of ``frozen_at``.

    Because the bands are fixed, a wallet's score changes only with its own transactions and is clamped to its band.
    Wallets in a segment that had no band on that date score 0.
    """
    job = wallets.build_fixed_band_scores_job(
        WALLET_TXS.stream(spark, data_dir),
        _job_folder(spark, output_dir, "frozen_scores"),
        WALLET_SEGMENTS.read(spark, data_dir),
        lambda: fit_bands(
            label_by_segment(load_log_proxies(spark, data_dir, frozen_at), data_dir)
        ),
    )
    return job.catch_up()


def stream_live_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    cut_offs: Sequence[date] = FEED_CUT_OFFS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update each wallet's density score from the live feed, without reclustering.

    The model and initial scores are computed from the log. The feed is then split into batches at ``cut_offs`` by
    arrival time and appended to the stream's input table, and scores are published after each batch. Returns one row
    per wallet, with its accepted message count, initial score, and current proxy, score and cluster.
    """
    job_dir = _job_folder(spark, output_dir, "live_scoring")
    score_store = LiveScoreStore(spark, job_dir, as_of)
    input_table = AppendTable(spark, f"{job_dir}/inbox")
    score_store.freeze(read_log_transactions(spark, data_dir), settings=settings)
    job = score_store.follow(
        file_stream_reader(spark, FEED_MESSAGES.schema).parquet(
            input_table.appended_folders
        )
    )
    feed_df = FEED_MESSAGES.read(spark, data_dir)
    for batch_df, batch_name in discover_new_batches(
        feed_df, f"{job_dir}/feed", input_table.labels(), cut_offs
    ):
        if input_table.exists():
            job.catch_up()
        input_table.append(batch_df, batch_name)
    return job.catch_up()


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly volume and late-arrival counts by action.

    Returns one row per hour and action. A row that arrives more than an hour after its event time still counts toward
    its event hour, and is also counted as late.
    """
    job_dir = _job_folder(spark, output_dir, "hourly_volume")
    return monitoring.build_hourly_volume_job(
        WALLET_TXS.stream(spark, data_dir), job_dir
    ).catch_up()


def stream_liquidation_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a wallet is liquidated soon after borrowing.

    Returns one row per liquidation with a borrow in the preceding seven days (inclusive), even if the borrow record
    arrives after the liquidation.
    """
    job_dir = _job_folder(spark, output_dir, "liquidation_alerts")
    return monitoring.build_liquidation_alerts_job(
        WALLET_TXS.stream(spark, data_dir), job_dir
    ).catch_up()


def stream_wallet_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize wallet activity. Session length helps distinguish humans from bots.

    Returns one row per session, with its row, borrow and repayment counts. A gap of over 30 minutes ends a session.
    """
    job_dir = _job_folder(spark, output_dir, "wallet_sessions")
    return monitoring.build_wallet_sessions_job(
        WALLET_TXS.stream(spark, data_dir), job_dir
    ).catch_up()
