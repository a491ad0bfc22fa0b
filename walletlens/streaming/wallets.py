"""Streaming jobs that update wallet features and scores from the transaction log."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from walletlens.operators.bands import (
    BAND_COLUMNS,
    BAND_SCHEMA,
    apply_bands,
    with_segments,
)
from walletlens.operators.features import select_model_features, wallet_proxies
from walletlens.operators.joins import broadcast_if_small
from walletlens.operators.transactions import normalize_log
from walletlens.sources.stored import KeyedTable, SnapshotTable
from walletlens.sources.wallet_state import WalletStore
from walletlens.streaming.job import StreamJob
from walletlens.workspace import SizedFrame, count_materialized


def build_live_features_job(
    log: DataFrame, output_dir: str, as_of: datetime
) -> StreamJob:
    """Build a job that upserts model features into ``features``, updating only the wallets in each batch."""
    wallet_store = WalletStore(log.sparkSession, f"{output_dir}/tallies")
    schema = (
        select_model_features(wallet_store.wallet_table(as_of))
        .schema.toNullable()
        .toDDL()
    )
    features = KeyedTable(
        log.sparkSession, f"{output_dir}/features", ["user_wallet"], schema
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        wallet_store.add(normalize_log(batch_df), label)
        features.merge(
            select_model_features(wallet_store.wallet_table(as_of, label)), label=label
        )

    return StreamJob(log, write_batch, output_dir, features.read)


def build_fixed_band_scores_job(
    log: DataFrame,
    output_dir: str,
    segments: DataFrame,
    fit_bands: Callable[[], SizedFrame],
) -> StreamJob:
    """Build a job that maintains ``scores`` using fixed bands, so that no wallet affects another's score.

    ``fit_bands`` is called only on the first run. Its result is persisted and reloaded when the job restarts.
    """
    spark = log.sparkSession
    bands_table = SnapshotTable(spark, f"{output_dir}/bands", BAND_SCHEMA)
    if not bands_table.exists():
        bands_table.replace(fit_bands().frame.select(*BAND_COLUMNS))
    bands = count_materialized(bands_table.read())
    schema = "user_wallet STRING, behavior_proxy DOUBLE, credit_score INT, cluster INT"
    scores = KeyedTable(spark, f"{output_dir}/scores", ["user_wallet"], schema)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        updates = count_materialized(batch_df)
        batch_segments = segments.join(
            broadcast_if_small(updates.select("user_wallet")),
            "user_wallet",
            "left_semi",
        )
        scored = apply_bands(with_segments(updates.frame, batch_segments), bands)
        scores.merge(
            scored.select("user_wallet", "behavior_proxy", "credit_score", "cluster"),
            label=label,
        )

    proxies = wallet_proxies(normalize_log(log)).select("user_wallet", "behavior_proxy")
    return StreamJob(proxies, write_batch, output_dir, scores.read, stateful=True)
