"""Helpers for creating Spark sessions with isolated configuration overrides."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from walletlens import limits

TIGHT_LIMITS = {
    limits.BROADCAST_ROWS.key: 2,
    limits.TASK_ROWS.key: 100,
    limits.PIECE_BYTES.key: 700,
    limits.BLOCK_POINTS.key: 16,
    limits.COLLECTED_PARTS.key: 1,
    limits.TABLE_CHANGE_SETS.key: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Results must not depend on these settings.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
    "spark.sql.ansi.enabled": "false",
}


def create_session_with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session
