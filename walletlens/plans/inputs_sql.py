"""Shared SQL fragments for the DuckDB queries. Subqueries are parenthesised so that they can be nested."""

from __future__ import annotations

from walletlens.domain import ACTIONS, MODEL_FEATURES

AS_OF = "TIMESTAMP '2024-01-11'"
FEATURE_LIST = ", ".join(MODEL_FEATURES)
KNOWN_ACTION = f"coalesce(action_name IN {ACTIONS}, false)"
TRANSACTION_LIST = "user_wallet, tx_hash, tx_time, action_name, amount, price_usd, asset_symbol, amount_usd"
PROXY = "repay_to_borrow_ratio_usd * 1000 - liquidation_ratio * 5000 + deposit_total_amount_usd / 1e9"


def seconds_between(start: str, end: str) -> str:
    return f"date_diff('second', {start}, {end})"


def days(start: str, end: str) -> str:
    return f"floor({seconds_between(start, end)} / 86400)::BIGINT"


def number_or_zero(value: str) -> str:
    return f"coalesce(nullif({value}, 'nan'::DOUBLE), 0)"


def _payload_field(key: str, default: str) -> str:
    return f"CASE WHEN json_type(payload, '$.{key}') IS NULL THEN '{default}' ELSE payload ->> '$.{key}' END"


def _payload_number(key: str) -> str:
    number_pattern = r"(?i)^ *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)) *$"
    return f"nullif(regexp_extract({_payload_field(key, '0')}, '{number_pattern}', 1), '')::DOUBLE"


def _with_typed_columns(source_sql: str) -> str:
    return f"""(
        SELECT *, nullif(amount * price_usd, 'nan'::DOUBLE) AS amount_usd
        FROM (SELECT *,
                     CASE WHEN tx_epoch BETWEEN -62135596800 AND 253402300799
                          THEN make_timestamp(tx_epoch * 1000000) END AS tx_time,
                     {_payload_number('amount')} AS amount,
                     {_payload_number('assetPriceUSD')} AS price_usd,
                     {_payload_field('assetSymbol', '')} AS asset_symbol
              FROM {source_sql}))"""


def typed_log(log_sql: str) -> str:
    """Return a subquery that adds the typed transaction columns to raw log rows."""
    return _with_typed_columns(
        f"(SELECT *, TRY_CAST(action_data AS JSON) AS payload FROM {log_sql})"
    )


def _extract_transaction_columns(source_sql: str) -> str:
    def string_field(key: str) -> str:
        return f"CASE WHEN json_type(record, '$.{key}') = 'VARCHAR' THEN record ->> '$.{key}' END"

    return _with_typed_columns(
        f"""(SELECT *, {string_field('userWallet')} AS user_wallet, {string_field('txHash')} AS tx_hash,
                    {string_field('action')} AS action_name, record -> '$.actionData' AS payload,
                    CASE WHEN json_type(record, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                         THEN TRY_CAST(record ->> '$.timestamp' AS BIGINT) END AS tx_epoch
             FROM {source_sql})"""
    )


TRANSACTIONS = typed_log("wallet_txs")

FILES = """(
    SELECT file_name, records,
           CASE WHEN body IS NULL THEN 'missing'
                WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'invalid'
                WHEN len(records) = 0 THEN 'empty'
                WHEN list_distinct(json_type(document, '$[*]')) = ['OBJECT'] THEN 'ok'
                ELSE 'invalid' END AS file_status
    FROM (SELECT *, json_extract(document, '$[*]') AS records
          FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM export_files)))"""

FILE_TRANSACTIONS = _extract_transaction_columns(
    f"""(SELECT file_name, unnest(records) AS record, generate_subscripts(records, 1) AS place_in_file
         FROM {FILES} WHERE file_status = 'ok')"""
)

MESSAGES = f"""(
    SELECT *, CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN user_wallet IS NULL THEN 'no_wallet'
                   WHEN tx_epoch BETWEEN 0 AND 9999999999 THEN 'accepted'
                   ELSE 'bad_time' END AS verdict
    FROM {_extract_transaction_columns('(SELECT DISTINCT message_id, TRY_CAST(body AS JSON) AS record FROM feed_messages)')})"""

CORRECTED_LOG = """(
    SELECT *, 'kept' AS origin FROM wallet_txs WHERE record_id NOT IN (SELECT record_id FROM tx_corrections)
    UNION ALL BY NAME
    SELECT * EXCLUDE (correction_id, change_kind),
           CASE WHEN record_id IN (SELECT record_id FROM wallet_txs) THEN 'updated' ELSE 'inserted' END AS origin
    FROM (SELECT DISTINCT * FROM tx_corrections
          WHERE correction_id IN (SELECT max(correction_id) FROM tx_corrections GROUP BY record_id))
    WHERE change_kind <> 'delete')"""

LOG_AND_FEED = f"""(
    SELECT {TRANSACTION_LIST} FROM {TRANSACTIONS}
    UNION ALL SELECT {TRANSACTION_LIST} FROM {MESSAGES} WHERE verdict = 'accepted')"""

_CORRECTED_EVENTS = f"""(
    SELECT min(record_id) AS record_id, user_wallet, tx_hash, tx_epoch, action_name, action_data
    FROM {CORRECTED_LOG} GROUP BY ALL)"""

CLEANED_LOG = f"""(
    WITH events AS MATERIALIZED (SELECT * FROM {typed_log(_CORRECTED_EVENTS)}),
         prices AS (
             SELECT own.record_id, arg_max(priced.price_usd, (priced.tx_time, priced.record_id)) AS filled
             FROM events AS own JOIN events AS priced
               ON priced.asset_symbol = own.asset_symbol AND priced.tx_time <= own.tx_time
             WHERE coalesce(own.price_usd, 0) = 0 AND own.asset_symbol <> ''
               AND priced.price_usd > 0 AND isfinite(priced.price_usd)
             GROUP BY own.record_id)
    SELECT * REPLACE (
        nullif(amount * coalesce(filled, price_usd), 'nan'::DOUBLE) / pow(10, token_decimals) AS amount_usd)
    FROM events LEFT JOIN prices USING (record_id) LEFT JOIN reserve_assets USING (asset_symbol))"""


def action_columns(prefix: str, condition: str, as_of: str) -> str:
    """Return the seven aggregate expressions for one action type."""
    filter_sql = f"FILTER (WHERE {condition})"
    first_time = f"min(tx_time) {filter_sql}"
    last_time = f"max(tx_time) {filter_sql}"
    return f"""
        {number_or_zero(f'sum(amount_usd) {filter_sql}')} AS {prefix}total_amount_usd,
        count(*) {filter_sql} AS {prefix}num_actions,
        {number_or_zero(f'avg(amount_usd) {filter_sql}')} AS {prefix}avg_amount_usd,
        {first_time} AS {prefix}first_action_time,
        {last_time} AS {prefix}last_action_time,
        coalesce({days(first_time, last_time)} / count(*) {filter_sql}, 0) AS {prefix}frequency_days,
        coalesce({days(last_time, as_of)}, 0) AS {prefix}last_action_age_days"""


def _safe_ratio(numerator: str, denominator: str) -> str:
    ratio = f"{numerator} / nullif({denominator}, 0)"
    return f"CASE WHEN isfinite({ratio}) THEN {ratio} ELSE 0 END"


def wallets(transactions_sql: str, as_of: str = AS_OF, part: str = "0") -> str:
    """Return a subquery of wallet features and ``behavior_proxy``, grouped by wallet and the ``part`` expression."""
    action_aggs = ", ".join(
        action_columns(f"{action}_", f"action_name = '{action}'", as_of)
        for action in ACTIONS
    )
    return f"""(
        SELECT *, {PROXY} AS behavior_proxy
        FROM (SELECT *,
                     {_safe_ratio('repay_total_amount_usd', 'borrow_total_amount_usd')} AS repay_to_borrow_ratio_usd,
                     {_safe_ratio('liquidationcall_num_actions', 'borrow_num_actions')} AS liquidation_ratio
              FROM (SELECT part, user_wallet, count(tx_hash) AS total_transactions,
                           min(tx_time) AS first_tx_time, max(tx_time) AS last_tx_time,
                           count(DISTINCT asset_symbol) AS num_unique_assets,
                           coalesce({days('min(tx_time)', 'max(tx_time)')}, 0) AS wallet_age_days, {action_aggs}
                    FROM (SELECT *, {part} AS part FROM {transactions_sql} WHERE user_wallet IS NOT NULL)
                    GROUP BY part, user_wallet)))"""


WALLETS = wallets(TRANSACTIONS)

MONTHLY_SNAPSHOTS = wallets(
    f"""(SELECT * FROM {TRANSACTIONS}
         JOIN generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) AS months(moment)
           ON tx_time < moment)""",
    as_of="part",
    part="moment",
)

OCTOBER_OUTCOMES = f"""(
    SELECT *, user_wallet IN (
        SELECT user_wallet FROM {TRANSACTIONS}
        WHERE action_name = 'liquidationcall' AND user_wallet IS NOT NULL
          AND tx_time >= DATE '2023-10-01' AND tx_time < DATE '2023-10-01' + 90) AS liquidated
    FROM {MONTHLY_SNAPSHOTS} WHERE part = DATE '2023-10-01')"""


def segmented_wallets_sql(wallets_sql: str) -> str:
    """Return a subquery that adds each wallet's segment as ``cluster``."""
    return f"""(
        SELECT * EXCLUDE (segment_no), CASE WHEN segment_no >= 0 THEN segment_no ELSE -1 END AS cluster
        FROM {wallets_sql} LEFT JOIN wallet_segments USING (user_wallet))"""


def bands(wallets_sql: str, order_by: str = "min(user_wallet)") -> str:
    """Return a subquery with one score band per segment, ranked by the aggregate expression ``order_by``."""
    return f"""(
        SELECT part, cluster, min(user_wallet) AS first_wallet, count(*) AS num_wallets,
               min(behavior_proxy) AS min_proxy, max(behavior_proxy) AS max_proxy,
               (row_number() OVER (PARTITION BY part ORDER BY {order_by}) - 1)::INTEGER AS band_index,
               count(*) OVER (PARTITION BY part) AS num_bands
        FROM {segmented_wallets_sql(wallets_sql)} WHERE cluster >= 0 GROUP BY part, cluster)"""


BAND_SCORE = """coalesce(floor(CASE
    WHEN min_proxy = max_proxy THEN 1000 * (band_index + 0.5) / num_bands
    WHEN behavior_proxy <= min_proxy THEN 1000 * band_index / num_bands
    WHEN behavior_proxy >= max_proxy THEN 1000 * (band_index + 1) / num_bands
    ELSE least(1000 * (band_index + (behavior_proxy - min_proxy) / (max_proxy - min_proxy)) / num_bands,
               ceil(1000 * (band_index + 1) / num_bands) - 1) END), 0)::INTEGER"""

BY_MEAN_PROXY = "avg(behavior_proxy), min(user_wallet)"


def scored_wallets_sql(wallets_sql: str, order_by: str = "min(user_wallet)") -> str:
    """Return a subquery that adds each wallet's segment as ``cluster`` and its ``credit_score``."""
    return f"""(
        WITH population AS MATERIALIZED (SELECT * FROM {wallets_sql})
        SELECT own.*, {BAND_SCORE} AS credit_score
        FROM {segmented_wallets_sql('population')} AS own LEFT JOIN {bands('population', order_by)} USING (part, cluster))"""


def unpivot_features(
    wallets_sql: str, features: tuple[str, ...] = MODEL_FEATURES
) -> str:
    """Return a subquery that unpivots to one row per wallet and feature, with ``feature_name`` and ``value``."""
    values = ", ".join(f"{feature}::DOUBLE" for feature in features)
    return f"(SELECT *, unnest({list(features)}) AS feature_name, unnest([{values}]) AS value FROM {wallets_sql})"
