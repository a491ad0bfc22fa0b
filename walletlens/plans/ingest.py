"""Jobs that ingest, normalize and validate raw transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import TRANSACTION_COLUMNS
from walletlens.operators import quality
from walletlens.operators.timelines import forward_fill_prices
from walletlens.plans.inputs import AS_OF, read_log_transactions
from walletlens.sources.exports import load_export, parse_export
from walletlens.sources.stored import SnapshotTable
from walletlens.sources.tables import EXPORT_FILES, WALLET_TXS
from walletlens.workspace import resolve_output_dir


def load_transaction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export files as typed transactions.

    Returns one row per record in each valid file, including duplicates. Files that are missing or are not a single
    complete JSON array of objects are skipped and listed in the ``rejected_files`` output.
    """
    return load_export(
        spark, EXPORT_FILES.path(data_dir), resolve_output_dir(spark, output_dir)
    ).transactions


def transaction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the export files before running the pipeline.

    Returns one row per file with its status (``missing``, ``invalid``, ``empty`` or ``ok``), record and wallet
    counts, and time range.
    """
    return quality.audit_files(parse_export(spark, EXPORT_FILES.path(data_dir)))


def tx_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event time and payload fields of each log row and compute its USD value.

    No rows are dropped or merged. See `normalize_log` for how malformed payloads are handled.
    """
    return read_log_transactions(spark, data_dir).select(
        "record_id", *TRANSACTION_COLUMNS
    )


def tx_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count the log rows that scoring would silently drop, treat as zero or misinterpret.

    Returns one row for each of the ten data quality checks, with the number of failing rows and affected wallets.
    The failing rows are written to the ``flagged_rows`` table along with the names of the checks they failed.
    """
    flagged_table = SnapshotTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/flagged_rows"
    )
    flagged_table.replace(quality.flagged_rows(WALLET_TXS.read(spark, data_dir), as_of))
    return quality.count_check_failures(flagged_table.read())


def tx_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log to one row per event, since duplicates inflate wallet features.

    The deduplication key is wallet, hash, time, action and raw payload. Each event keeps its lowest record ID and
    earliest arrival time, along with its number of copies.
    """
    return quality.deduplicate_events(WALLET_TXS.read(spark, data_dir))


def tx_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null or zero prices to estimate the USD value of those records.

    Returns one row per unpriced record that has an asset and a timestamp. Uses the asset's latest positive price
    from any wallet at or before that second, and reports the price's age. Estimates are null if there is none.
    """
    return forward_fill_prices(read_log_transactions(spark, data_dir))
