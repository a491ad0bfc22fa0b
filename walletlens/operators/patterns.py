"""Detect automated, exploitative or distressed activity: bursts, sessions, duplicate histories, quick liquidations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from walletlens.functions.actions import is_action
from walletlens.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    from_epoch,
    seconds_between,
    time_bucket,
    to_epoch,
)
from walletlens.operators.grouping import (
    Measure,
    count_measure,
    merge_partial_aggregates,
    group_and_aggregate,
    aggregate_measures,
)
from walletlens.operators.joins import lookup_join
from walletlens.operators.timelines import filter_timeline_rows
from walletlens.operators.transactions import filter_without_pushdown
from walletlens.workspace import materialize, materialize_and_count

SESSION_GAP_SECONDS = 1800
ALERT_WINDOW_SECONDS = 7 * DAY_SECONDS

_SESSION_MEASURES = (
    Measure("session_start", "min", "tx_time"),
    Measure("session_end", "max", "tx_time"),
    count_measure("num_rows"),
    count_measure("num_borrows", is_action("borrow")),
    count_measure("num_repays", is_action("repay")),
)


def _assign_overlapping_buckets(
    df: DataFrame, bucket_seconds: int, offset_seconds: int
) -> DataFrame:
    """Assign rows to time buckets for a window that extends ``offset_seconds`` forward, or backward if negative.

    A row is duplicated into the adjacent bucket if windows there need it; ``is_own`` is true in its original bucket.
    """
    own_bucket = f"floor(second / {bucket_seconds})"
    adjacent_bucket = f"floor((second - ({offset_seconds})) / {bucket_seconds})"
    bucketed = df.selectExpr(
        "*", f"explode(array_distinct(array({own_bucket}, {adjacent_bucket}))) AS slot"
    )
    return bucketed.selectExpr("*", f"slot = {own_bucket} AS is_own")


def _cumulative_window(offset: int) -> str:
    """Build a cumulative window per wallet and bucket, ending ``offset`` seconds from the current row.

    Spark evaluates an expanding frame incrementally, but recomputes a sliding frame.
    """
    upper_bound = f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
    return f"OVER (PARTITION BY user_wallet, slot ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING AND {upper_bound})"


def bot_signals(transactions: DataFrame) -> DataFrame:
    """Count each wallet's transactions that both borrow and repay, and find its busiest 60-minute window."""
    wallet_rows = transactions.filter("user_wallet IS NOT NULL")
    tx_flags = group_and_aggregate(
        wallet_rows.filter(f"tx_hash IS NOT NULL AND {is_action('borrow', 'repay')}"),
        ["user_wallet", "tx_hash"],
        f"bool_or({is_action('borrow')}) AND bool_or({is_action('repay')}) AS does_both",
    )
    round_trip_counts = group_and_aggregate(
        tx_flags.filter("does_both"), ["user_wallet"], "count(*) AS round_trip_txs"
    )

    # Null timestamps form one group with a count of 0, so wallets with only null timestamps are retained.
    counts_per_second = group_and_aggregate(
        wallet_rows.select("user_wallet", "tx_time", "record_id").distinct(),
        ["user_wallet", f"{to_epoch('tx_time')} AS second"],
        "count(tx_time) AS records",
    )
    rolling_counts = _assign_overlapping_buckets(
        counts_per_second, DAY_SECONDS, HOUR_SECONDS - 1
    ).selectExpr(
        "*",
        f"sum(records) {_cumulative_window(HOUR_SECONDS - 1)} - sum(records) {_cumulative_window(0)} + records AS in_hour",
    )
    peaks = group_and_aggregate(
        rolling_counts.filter("is_own OR second IS NULL"),
        ["user_wallet"],
        "min(struct(-in_hour AS less, second)) AS peak",
    )
    return peaks.join(round_trip_counts, "user_wallet", "left").selectExpr(
        "user_wallet",
        "coalesce(round_trip_txs, 0) AS round_trip_txs",
        "-peak.less AS peak_hour_records",
        f"{from_epoch('peak.second')} AS peak_hour_start",
    )


def quick_liquidations(
    transactions: DataFrame, window_seconds: int = ALERT_WINDOW_SECONDS
) -> DataFrame:
    """Return distinct liquidations whose wallet borrowed within the preceding window, inclusive of both bounds.

    Borrows are counted with cumulative sums, which avoids joining individual borrows to liquidations.
    """
    events = materialize(
        filter_timeline_rows(transactions)
        .filter(is_action("borrow", "liquidationcall"))
        .selectExpr(
            "record_id",
            "user_wallet",
            "action_name",
            f"{to_epoch('tx_time')} AS second",
        )
        .distinct()
    )
    join_keys = ["user_wallet", "second"]
    counts_per_second = aggregate_measures(
        events,
        join_keys,
        [count_measure("records"), count_measure("borrows", is_action("borrow"))],
    )
    rolling_counts = _assign_overlapping_buckets(
        counts_per_second, window_seconds, -window_seconds
    ).selectExpr(
        "*",
        f"sum(borrows) {_cumulative_window(0)} - coalesce(sum(borrows) {_cumulative_window(-window_seconds - 1)}, 0) AS recent_borrows",
        f"max(IF(borrows > 0, second, NULL)) {_cumulative_window(0)} AS last_borrow",
    )
    alerts = materialize_and_count(
        rolling_counts.filter("is_own AND records > borrows AND recent_borrows > 0")
    )
    return lookup_join(
        events.filter(is_action("liquidationcall")),
        alerts,
        join_keys,
        "record_id",
        "inner",
    ).selectExpr(
        "record_id",
        "user_wallet",
        f"{from_epoch('second')} AS liquidation_time",
        "recent_borrows",
        f"{from_epoch('last_borrow')} AS last_borrow_time",
    )


def build_partial_sessions(
    transactions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Build one partial session per wallet and ``gap_seconds`` bucket, since such rows always share a session.

    With the default gap, this yields at most 48 partial sessions per wallet per day, regardless of activity.
    """
    bucket_expr = f"{time_bucket('tx_time', gap_seconds)} AS slot"
    return aggregate_measures(
        filter_timeline_rows(transactions),
        ["user_wallet", bucket_expr],
        _SESSION_MEASURES,
    ).drop("slot")


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each wallet's full or partial sessions that overlap or are at most ``gap_seconds`` apart."""
    window_spec = "PARTITION BY user_wallet ORDER BY session_start"
    latest_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    numbered = sessions.selectExpr(
        "*",
        f"{seconds_between(latest_end, 'session_start')} > {gap_seconds} AS follows_gap",
    ).selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS session")
    return merge_partial_aggregates(
        numbered, ["user_wallet", "session"], _SESSION_MEASURES
    ).drop("session")


def find_duplicate_wallet_groups(
    transactions: DataFrame, min_history_size: int = 2
) -> DataFrame:
    """Find wallets whose set of ``(action, asset, amount)`` tuples is identical to another wallet's.

    Sets are compared by size and by the sums of their members' SHA-256 digests, using 180 bits in total. Sums are
    order-independent and can be merged across tasks, so a full history is never collected in one task.
    """
    history_columns = ["action_name", "asset_symbol", "amount"]
    actions = transactions.filter(
        "user_wallet IS NOT NULL AND action_name IS NOT NULL"
    ).select("user_wallet", *history_columns)
    digests = (
        filter_without_pushdown(actions, "asset_symbol IS NOT NULL AND amount > 0")
        .distinct()
        .selectExpr(
            "user_wallet",
            f"sha2(concat_ws('|', length(action_name), {', '.join(history_columns)}), 256) AS digest",
        )
    )
    digest_sums = {
        f"digest_sum_{part}": f"sum(CAST(conv(substr(digest, {1 + 15 * part}, 15), 16, 10) AS DECIMAL(28, 0)))"
        for part in range(3)
    }
    histories = group_and_aggregate(
        digests,
        ["user_wallet"],
        "count(*) AS history_size",
        *(f"{expr} AS {name}" for name, expr in digest_sums.items()),
    )
    histories = materialize(histories.filter(f"history_size >= {min_history_size}"))
    fingerprint_keys = ["history_size", *digest_sums]
    groups = group_and_aggregate(
        histories,
        fingerprint_keys,
        "min(user_wallet) AS group_wallet",
        "count(*) AS group_size",
    )
    duplicates = lookup_join(
        histories,
        materialize_and_count(groups.filter("group_size > 1")),
        fingerprint_keys,
        "user_wallet",
        "inner",
    )
    return duplicates.select(
        "user_wallet", "group_wallet", "group_size", "history_size"
    )
