"""Parse raw log rows, export files and feed messages into typed transactions with USD values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.domain import TRANSACTION_COLUMNS
from walletlens.functions.json_values import (
    DOCUMENT_PATH,
    Fields,
    is_object,
    parse_array,
    parse_document,
    strict_cast,
    text_at_or_default,
    value_at,
    extract_document,
    extract_object_array,
)
from walletlens.functions.numbers import try_parse_double
from walletlens.functions.times import from_epoch

# The declared schema of a raw record and of its payload. Nothing is inferred, and other keys are ignored.
_PAYLOAD_FIELDS = dict.fromkeys(["amount", "assetPriceUSD", "assetSymbol"])
_RECORD_FIELDS = {
    **dict.fromkeys(["userWallet", "txHash", "timestamp", "action"]),
    "actionData": _PAYLOAD_FIELDS,
}

REJECTED_SCHEMA = "file_name STRING, file_status STRING"

# The feed's timestamps have at most ten digits; more means that the sender used milliseconds.
_MAX_FEED_EPOCH_SECONDS = 9_999_999_999


def _with_parsed_json(df: DataFrame, json_col: str, fields: Fields) -> DataFrame:
    """Parse a JSON string column into the variant column ``document``."""
    parsed = df.selectExpr("*", f"{parse_document(json_col, fields)} AS parsed")
    return parsed.selectExpr(
        "* EXCEPT (parsed)", f"{extract_document('parsed')} AS document"
    )


def _with_typed_columns(df: DataFrame, payload_path: str) -> DataFrame:
    """Derive the timestamp from ``tx_epoch``, and the value columns from ``payload_path`` in ``document``."""
    return df.selectExpr(
        "* EXCEPT (document)",
        f"{is_object('document', payload_path)} AS has_payload",
        f"{from_epoch('tx_epoch')} AS tx_time",
        f"{text_at_or_default('document', f'{payload_path}.amount', '0')} AS amount_text",
        f"{text_at_or_default('document', f'{payload_path}.assetPriceUSD', '0')} AS price_text",
        f"{text_at_or_default('document', f'{payload_path}.assetSymbol', '')} AS asset_symbol",
    ).selectExpr(
        "* EXCEPT (amount_text, price_text)",
        f"{try_parse_double('amount_text')} AS amount",
        f"{try_parse_double('price_text')} AS price_usd",
        "nanvl(amount * price_usd, NULL) AS amount_usd",
    )


def _extract_transaction_columns(df: DataFrame, record_path: str) -> DataFrame:
    """Extract the transaction columns from the record at ``record_path`` in ``document``."""
    extracted = df.selectExpr(
        "*",
        f"{is_object('document', record_path)} AS has_record",
        f"{value_at('document', f'{record_path}.userWallet')} AS wallet_value",
        f"{value_at('document', f'{record_path}.txHash')} AS hash_value",
        f"{value_at('document', f'{record_path}.timestamp')} AS time_value",
        f"{value_at('document', f'{record_path}.action')} AS action_value",
    ).selectExpr(
        "* EXCEPT (wallet_value, hash_value, time_value, action_value)",
        f"{strict_cast('STRING', 'wallet_value')} AS user_wallet",
        f"{strict_cast('STRING', 'hash_value')} AS tx_hash",
        f"{strict_cast('BIGINT', 'time_value')} AS tx_epoch",
        f"{strict_cast('STRING', 'action_value')} AS action_name",
    )
    return _with_typed_columns(extracted, f"{record_path}.actionData")


def normalize_log(log: DataFrame) -> DataFrame:
    """Add the transaction columns and ``has_payload`` to log rows. No rows are dropped.

    A missing payload key defaults to 0, or to an empty string for the symbol, as do all keys when the payload is
    not a JSON object. Null and non-numeric values become null. Amounts stay in the token's base units, so
    ``amount_usd`` is the actual USD value only for a token without decimals.

    A query plan that uses no payload column neither reads nor parses the payload.
    """
    return _with_typed_columns(
        _with_parsed_json(log, "action_data", _PAYLOAD_FIELDS), DOCUMENT_PATH
    )


def parse_export_files(files: DataFrame) -> DataFrame:
    """Explode each ``(file_name, body)`` into one row per record, or one placeholder row if it has no records.

    ``file_status`` is ``missing`` for a null body, ``invalid`` unless the whole body is one JSON array of
    objects, ``empty`` for an empty array, and otherwise ``ok``. A corrupt file yields no records, since the
    number of lost records is unknown. ``position`` is the record's zero-based index in the array.
    """
    passthrough_cols = ["file_name", *files.drop("file_name", "body").columns]
    records = (
        files.selectExpr(
            *passthrough_cols,
            "body IS NULL AS is_missing",
            f"{parse_array('body', _RECORD_FIELDS)} AS parsed",
        )
        .selectExpr(
            *passthrough_cols,
            "is_missing",
            f"{extract_object_array('parsed')} AS records",
        )
        .selectExpr(
            *passthrough_cols,
            """CASE WHEN is_missing THEN 'missing'
                    WHEN records IS NULL THEN 'invalid'
                    WHEN size(records) = 0 THEN 'empty'
                    ELSE 'ok' END AS file_status""",
            "records",
        )
        .selectExpr(
            *passthrough_cols,
            "file_status",
            "posexplode_outer(records) AS (position, document)",
        )
    )
    return _extract_transaction_columns(records, "$").select(
        "file_name",
        "file_status",
        *TRANSACTION_COLUMNS,
        *passthrough_cols[1:],
        "position",
    )


def select_file_transactions(parsed_files: DataFrame) -> DataFrame:
    """Select the transaction records from the output of `parse_export_files`."""
    return parsed_files.filter("file_status = 'ok'").select(
        "file_name", *TRANSACTION_COLUMNS
    )


def rejected_files(parsed_files: DataFrame) -> DataFrame:
    """Select the missing, invalid and skipped files from the output of `parse_export_files`."""
    return parsed_files.filter(
        "file_status IN ('missing', 'invalid', 'skipped')"
    ).select("file_name", "file_status")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the transaction columns to feed messages, each of which holds one record.

    The verdict is ``malformed``, ``no_wallet``, ``bad_time`` or ``accepted``, whichever applies first.
    """
    verdict = F.expr(f"""CASE WHEN NOT has_record THEN 'malformed'
                 WHEN user_wallet IS NULL THEN 'no_wallet'
                 WHEN tx_epoch IS NULL OR tx_epoch < 0 OR tx_epoch > {_MAX_FEED_EPOCH_SECONDS} THEN 'bad_time'
                 ELSE 'accepted' END AS verdict""")
    parsed = _extract_transaction_columns(
        _with_parsed_json(messages, "body", _RECORD_FIELDS), DOCUMENT_PATH
    )
    return parsed.select(*messages.columns, verdict, *TRANSACTION_COLUMNS)


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on columns that were parsed from JSON, without parsing twice.

    Catalyst pushes a plain filter below the projection, duplicating the parsing. A generator is not pushed down.
    """
    return df.selectExpr(f"inline(IF({condition}, array(struct(*)), NULL))")
