"""Table maintenance jobs that apply new batches, corrections and late-arriving records."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import SCORE_COLUMNS
from walletlens.functions.times import unix_seconds
from walletlens.operators.bands import apply_bands, fit_bands, with_scores
from walletlens.operators.corrections import CorrectedLog, diff_scores
from walletlens.operators.features import select_model_features, wallet_proxies
from walletlens.operators.joins import broadcast_if_small
from walletlens.operators.transactions import (
    normalize_log,
    validate_messages,
    filter_without_pushdown,
)
from walletlens.plans.inputs import (
    AS_OF,
    FOURTH_QUARTER,
    label_by_segment,
    load_log_proxies,
    load_log_wallets,
)
from walletlens.sources.daily_log import DailyLog
from walletlens.sources.deliveries import (
    fingerprint,
    deduplicate_messages,
    discover_new_batches,
)
from walletlens.sources.merges import merge_corrections, publish_scores, refresh_wallets
from walletlens.sources.stored import AppendTable, KeyedTable
from walletlens.sources.tables import FEED_MESSAGES, TX_CORRECTIONS, WALLET_TXS
from walletlens.sources.wallet_state import WalletStore
from walletlens.workspace import materialize, resolve_output_dir

# Start date of the second feed batch.
SECOND_FEED_BATCH = date(2024, 1, 6)


def _read_corrected_log(spark: SparkSession, data_dir: str) -> CorrectedLog:
    return CorrectedLog.of(
        WALLET_TXS.read(spark, data_dir), TX_CORRECTIONS.read(spark, data_dir)
    )


def _log_version(spark: SparkSession, data_dir: str) -> str:
    return f"log-{fingerprint(WALLET_TXS.read(spark, data_dir))}"


def _corrections_version(spark: SparkSession, data_dir: str, base: str) -> str:
    return f"corrections-{fingerprint(TX_CORRECTIONS.read(spark, data_dir))}-{base}"


def daily_log_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = FOURTH_QUARTER,
) -> DataFrame:
    """Load the log into the ``daily_log`` table, partitioned by event date, and return a daily summary.

    New log files are loaded in two batches, split at ``cut_off`` by arrival time. A rerun reads only newly added files,
    regardless of the age of their rows. Each batch is submitted twice to simulate a retry, but is written only once.
    """
    root_dir = resolve_output_dir(spark, output_dir)
    store = DailyLog(spark, f"{root_dir}/daily_log")
    log_df = WALLET_TXS.read(spark, data_dir)
    for batch_df, name in discover_new_batches(
        log_df, f"{root_dir}/daily_log_files", store.table.labels(), [cut_off]
    ):
        for _ in range(2):
            store.load(normalize_log(batch_df), name)
    return store.summary()


def apply_tx_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections into ``corrected_log``, a stored copy of the log, and return the table.

    Only the latest correction for each record applies: a delete removes all of the record's rows, and any other
    operation replaces them with a single row. ``origin`` marks each row as ``kept``, ``updated`` or ``inserted``. The
    base copy is written once per log version, so a rerun writes only the corrections, or nothing if none are new.
    """
    corrected_log = _read_corrected_log(spark, data_dir)
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/corrected_log", ["record_id"]
    )
    base = table.rebase(
        corrected_log.log.selectExpr("*", "'kept' AS origin"),
        _log_version(spark, data_dir),
    )
    merge_corrections(table, corrected_log, _corrections_version(spark, data_dir, base))
    return table.read()


def corrected_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the ``wallets`` table, then apply corrections to it incrementally.

    Returns model features for every wallet. Only wallets that lost or gained a corrected record are recomputed and
    flagged as ``touched``. The full table is written once per log version and as-of time.
    """
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/wallets", ["user_wallet"]
    )
    base = table.rebase(
        load_log_wallets(spark, data_dir, as_of),
        f"{_log_version(spark, data_dir)}-{unix_seconds(as_of)}",
    )
    commit_label = _corrections_version(spark, data_dir, base)
    affected_wallets = refresh_wallets(
        table, _read_corrected_log(spark, data_dir), as_of, commit_label
    )
    flags_df = broadcast_if_small(
        affected_wallets.select("user_wallet", "true AS touched")
    )
    return (
        select_model_features(table.read())
        .join(flags_df, "user_wallet", "left")
        .fillna({"touched": False})
    )


def incremental_feature_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    cut_off: date = SECOND_FEED_BATCH,
) -> DataFrame:
    """Merge the live feed into the wallet features computed from the log, reading the log only once.

    The log's partial aggregates are stored in ``tallies``. Accepted messages are merged in two batches, split at
    ``cut_off``. A rerun reads only newly added files and skips messages it has already processed. Returns model
    features for every wallet.
    """
    root = resolve_output_dir(spark, output_dir)
    state = WalletStore(spark, f"{root}/tallies")
    seen_ids = AppendTable(spark, f"{root}/seen", "message_id BIGINT")
    for df, name in discover_new_batches(
        WALLET_TXS.read(spark, data_dir), f"{root}/log_files", state.table.labels()
    ):
        state.add(normalize_log(df), name)
    feed_df = FEED_MESSAGES.read(spark, data_dir)
    committed = state.table.labels()
    for batch in discover_new_batches(
        feed_df, f"{root}/feed_files", committed, [cut_off], repeats_are_harmless=True
    ):
        messages_df = validate_messages(deduplicate_messages(batch, seen_ids)).drop(
            "body"
        )
        state.add(
            filter_without_pushdown(messages_df, "verdict = 'accepted'"), batch.name
        )
    return select_model_features(state.wallet_table(as_of))


def score_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ``scores`` table, rescore after corrections, merge atomically and return the score diff.

    Only affected wallets are re-aggregated, but the bands are refitted, so any wallet's score may change. A rerun
    returns the same diff and never restores the uncorrected scores.
    """
    score_table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/scores", ["user_wallet"]
    )
    before_df = materialize(
        label_by_segment(load_log_proxies(spark, data_dir), data_dir)
    )
    initial_scores_df = apply_bands(before_df, fit_bands(before_df)).select(
        *SCORE_COLUMNS
    )
    is_first_run = not score_table.exists()
    if is_first_run:
        score_table.replace(initial_scores_df)

    corrected_log = _read_corrected_log(spark, data_dir)
    affected_wallets = corrected_log.touched_wallets()
    updated_df = label_by_segment(
        wallet_proxies(normalize_log(corrected_log.rows_of(affected_wallets))), data_dir
    )
    after_df = before_df.join(
        broadcast_if_small(affected_wallets), "user_wallet", "left_anti"
    ).unionByName(updated_df)
    new_scores_df = with_scores(after_df)
    published_changes_df = publish_scores(score_table, new_scores_df)
    changes_df = (
        published_changes_df
        if is_first_run
        else diff_scores(initial_scores_df, new_scores_df)
    )
    return changes_df.select("user_wallet", "old_score", "new_score", "outcome")
