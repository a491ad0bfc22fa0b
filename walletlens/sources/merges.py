"""Incremental merges into stored tables. Each merge is idempotent and written as a single commit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from walletlens.operators.corrections import CorrectedLog, diff_scores
from walletlens.operators.features import wallet_table
from walletlens.operators.transactions import normalize_log
from walletlens.sources.stored import KeyedTable
from walletlens.workspace import SizedFrame, materialize


def merge_corrections(
    target: KeyedTable, corrected_log: CorrectedLog, commit_label: str | None = None
) -> None:
    """Merge corrections into a stored copy of the log, keyed by ``record_id``. Other records are not rewritten."""
    target.merge(
        corrected_log.upserts_with_origin(), corrected_log.corrected_ids, commit_label
    )


def refresh_wallets(
    target: KeyedTable,
    corrected_log: CorrectedLog,
    as_of: datetime,
    commit_label: str | None = None,
) -> SizedFrame:
    """Recompute the wallets affected by corrections and return their keys. Wallets with no rows left are deleted."""
    affected = corrected_log.touched_wallets()
    target.merge(
        wallet_table(normalize_log(corrected_log.rows_of(affected)), as_of),
        affected.frame,
        commit_label,
    )
    return affected


def publish_scores(target: KeyedTable, scores_df: DataFrame) -> DataFrame:
    """Sync a stored score table with ``scores_df``, writing only changed rows. Returns the `diff_scores` result."""
    changes_df = materialize(diff_scores(target.read(), scores_df))
    upserts_df = changes_df.filter(
        "outcome IN ('inserted', 'updated') OR old_cluster != new_cluster"
    )
    target.merge(
        upserts_df.selectExpr(
            "user_wallet", "new_score AS credit_score", "new_cluster AS cluster"
        ),
        deletes=changes_df.filter("outcome = 'deleted'"),
    )
    return changes_df
