"""Data quality checks that run on the input before scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from walletlens.domain import ACTIONS
from walletlens.functions.actions import is_action
from walletlens.functions.times import time_literal
from walletlens.operators.frames import with_all_keys
from walletlens.operators.grouping import group_and_aggregate
from walletlens.operators.transactions import normalize_log, filter_without_pushdown

# Conditions under which a log row would be silently dropped, treated as zero or misinterpreted.
_CHECKS = {
    "null_wallet": "user_wallet IS NULL",
    "odd_wallet": r"user_wallet NOT RLIKE r'^0x[0-9a-f]{40}\z'",
    "null_hash": "tx_hash IS NULL",
    "null_time": "tx_time IS NULL",
    "future_time": "tx_time > as_of",
    "unknown_action": f"({is_action(*ACTIONS)}) IS NOT TRUE",
    "bad_payload": "NOT has_payload",
    "null_value": "amount_usd IS NULL",
    "zero_value": "amount_usd = 0",
    "negative_value": "amount_usd < 0",
}

_EVENT_COLUMNS = ("user_wallet", "tx_hash", "tx_epoch", "action_name", "action_data")


def flagged_rows(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the log rows that fail any check, unchanged, with the failed check names in ``checks``."""
    check_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in _CHECKS.items()
    )
    checked = (
        normalize_log(log)
        .selectExpr("*", f"{time_literal(as_of)} AS as_of")
        .selectExpr(*log.columns, f"array_compact(array({check_exprs})) AS checks")
    )
    return filter_without_pushdown(checked, "size(checks) > 0")


def count_check_failures(failed_rows: DataFrame) -> DataFrame:
    """Count the failing rows and distinct wallets for every check, given the output of `flagged_rows`."""
    counts = group_and_aggregate(
        failed_rows.selectExpr("user_wallet", "explode(checks) AS check_name"),
        ["check_name"],
        "count(*) AS num_rows",
        "count(DISTINCT user_wallet) AS num_wallets",
    )
    return with_all_keys(counts, zip(_CHECKS), "check_name STRING").fillna(0)


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Return one row per event, merging duplicates even if their record IDs differ."""
    events = group_and_aggregate(
        log,
        _EVENT_COLUMNS,
        "min(record_id) AS record_id",
        "min(received_at) AS first_received_at",
        "count(*) AS num_copies",
    )
    return events.selectExpr("record_id", "* EXCEPT (record_id)")


def audit_files(parsed_files: DataFrame) -> DataFrame:
    """Summarise the output of `parse_export_files` per file: status, record and wallet counts, and time range."""
    return group_and_aggregate(
        parsed_files,
        ["file_name", "file_status"],
        "count_if(file_status = 'ok') AS num_records",
        "count_if(file_status = 'ok' AND user_wallet IS NULL) AS records_without_wallet",
        "count(DISTINCT user_wallet) AS num_wallets",
        "min(tx_time) AS first_tx_time",
        "max(tx_time) AS last_tx_time",
    )
