"""Streaming jobs that compute hourly volumes, liquidation alerts and sessions from the transaction log."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from walletlens.domain import column_names
from walletlens.functions.actions import action_group, is_action
from walletlens.functions.numbers import zero_if_missing
from walletlens.functions.times import HOUR_SECONDS, from_epoch, time_bucket, to_epoch
from walletlens.operators.grouping import group_and_aggregate
from walletlens.operators.joins import lookup_join
from walletlens.operators.patterns import (
    ALERT_WINDOW_SECONDS,
    SESSION_GAP_SECONDS,
    merge_sessions,
    quick_liquidations,
    build_partial_sessions,
)
from walletlens.operators.timelines import filter_timeline_rows
from walletlens.operators.transactions import normalize_log
from walletlens.sources.stored import AppendTable, KeyedTable
from walletlens.streaming.job import StreamJob
from walletlens.workspace import SizedFrame, materialize

_VOLUME_SCHEMA = "hour_start TIMESTAMP_NTZ, action_group STRING, num_rows BIGINT, total_amount_usd DOUBLE, late_rows BIGINT"
_EVENT_SCHEMA = "record_id BIGINT, user_wallet STRING, tx_epoch BIGINT, tx_time TIMESTAMP_NTZ, action_name STRING"
_ALERT_SCHEMA = (
    "record_id BIGINT, user_wallet STRING, liquidation_time TIMESTAMP_NTZ, recent_borrows BIGINT, "
    "last_borrow_time TIMESTAMP_NTZ"
)
_SESSION_SCHEMA = (
    "user_wallet STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, num_rows BIGINT, "
    "num_borrows BIGINT, num_repays BIGINT, end_epoch BIGINT"
)


def build_hourly_volume_job(
    log: DataFrame, output_dir: str, late_after_seconds: int = HOUR_SECONDS
) -> StreamJob:
    """Build a job that maintains ``volume``: row count, USD total and late row count per action and event hour."""
    volume = KeyedTable(
        log.sparkSession,
        f"{output_dir}/volume",
        ["hour_start", "action_group"],
        _VOLUME_SCHEMA,
    )
    hourly_df = group_and_aggregate(
        normalize_log(log).filter("tx_time IS NOT NULL"),
        [
            f"{time_bucket('tx_time', HOUR_SECONDS)} * {HOUR_SECONDS} AS hour",
            f"{action_group()} AS action_group",
        ],
        "count(*) AS num_rows",
        f"{zero_if_missing('sum(amount_usd)')} AS total_amount_usd",
        f"count_if(received_at > timestampadd(SECOND, {late_after_seconds}, tx_time)) AS late_rows",
    ).selectExpr(f"{from_epoch('hour')} AS hour_start", "* EXCEPT (hour)")
    return StreamJob(
        hourly_df,
        lambda df, label: volume.merge(df, label=label),
        output_dir,
        volume.read,
        stateful=True,
    )


def build_liquidation_alerts_job(
    log: DataFrame, output_dir: str, window_seconds: int = ALERT_WINDOW_SECONDS
) -> StreamJob:
    """Build a job that maintains ``alerts``: one row per liquidation that follows a borrow within the window.

    Borrow and liquidation events are persisted. Each batch recomputes only the alerts it can affect: those for its
    wallets, from their first new event to one window after their last. A stream-stream join would require a
    watermark and would emit every borrow-liquidation pair.
    """
    events = AppendTable(
        log.sparkSession, f"{output_dir}/events", _EVENT_SCHEMA, found_by="user_wallet"
    )
    alerts = KeyedTable(
        log.sparkSession, f"{output_dir}/alerts", ["record_id"], _ALERT_SCHEMA
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        events.append(batch_df.distinct(), label)
        time_ranges = _BatchTimeRanges.of(
            events.written_as(label), "tx_epoch", "tx_epoch"
        )
        window_events = time_ranges.near(
            events.read(time_ranges.wallets), "tx_epoch", "tx_epoch", window_seconds
        )
        candidate_alerts = quick_liquidations(window_events, window_seconds)
        # Exclude earlier liquidations: the batch cannot affect them, and their lookback windows are incomplete here.
        epoch_expr = to_epoch("liquidation_time")
        alerts.merge(
            time_ranges.near(
                candidate_alerts, f"{epoch_expr} - {window_seconds}", epoch_expr, 0
            ),
            label=label,
        )

    loan_events = filter_timeline_rows(normalize_log(log)).filter(
        is_action("borrow", "liquidationcall")
    )
    return StreamJob(
        loan_events.select(*column_names(_EVENT_SCHEMA)),
        write_batch,
        output_dir,
        alerts.read,
    )


def build_wallet_sessions_job(
    log: DataFrame, output_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> StreamJob:
    """Build a job that maintains ``sessions``: one row per wallet and session, including open sessions.

    Each batch is merged with the stored sessions it may affect, so a late event can extend a session or merge two.
    Spark's session window would require a watermark and would not emit a session until the watermark passed it.
    """
    keys = ["user_wallet", "session_start"]
    sessions = KeyedTable(
        log.sparkSession,
        f"{output_dir}/sessions",
        keys,
        _SESSION_SCHEMA,
        found_by="user_wallet",
    )
    start = to_epoch("session_start")
    end = to_epoch("session_end")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        partials = build_partial_sessions(batch_df, gap_seconds)
        affected = None
        if sessions.exists():
            partials = materialize(partials)
            time_ranges = _BatchTimeRanges.of(partials, start, end)
            affected = time_ranges.near(
                sessions.read(time_ranges.wallets), start, "end_epoch", gap_seconds
            )
            affected = materialize(affected.drop("end_epoch"))
            partials = partials.unionByName(affected)
        sessions.merge(
            merge_sessions(partials, gap_seconds).selectExpr(
                "*", f"{end} AS end_epoch"
            ),
            affected,
            label,
        )

    events = filter_timeline_rows(normalize_log(log)).select(
        "user_wallet", "tx_time", "action_name"
    )
    return StreamJob(
        events, write_batch, output_dir, lambda: sessions.read().drop("end_epoch")
    )


class _BatchTimeRanges(NamedTuple):
    """A batch's event-time range per wallet and its earliest event time, in Unix seconds."""

    wallets: SizedFrame
    earliest: int

    @classmethod
    def of(cls, batch_df: DataFrame, start: str, end: str) -> _BatchTimeRanges:
        ranges = materialize(
            group_and_aggregate(
                batch_df,
                ["user_wallet"],
                f"min({start}) AS opens",
                f"max({end}) AS closes",
            )
        )
        num_wallets, earliest = ranges.selectExpr(
            "count(*)", "coalesce(min(opens), 0)"
        ).first()
        return cls(SizedFrame(ranges, num_wallets), earliest)

    def near(self, df: DataFrame, start: str, end: str, margin: int) -> DataFrame:
        """Return rows within ``margin`` seconds of their wallet's range. The first filter enables file skipping."""
        recent = df.filter(f"{end} >= {self.earliest - margin}")
        joined = lookup_join(recent, self.wallets, ["user_wallet"], end, "inner")
        return joined.filter(
            f"{end} >= opens - {margin} AND {start} <= closes + {margin}"
        ).select(*df.columns)
