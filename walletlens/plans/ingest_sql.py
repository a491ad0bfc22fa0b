"""DuckDB SQL equivalents of the `ingest` jobs."""

from walletlens.plans.inputs_sql import (
    AS_OF,
    FILE_TRANSACTIONS,
    FILES,
    KNOWN_ACTION,
    TRANSACTION_LIST,
    TRANSACTIONS,
    seconds_between,
)

LOAD_TRANSACTION_FILES = (
    f"SELECT file_name, {TRANSACTION_LIST} FROM {FILE_TRANSACTIONS}"
)

TRANSACTION_FILE_AUDIT = f"""
    SELECT file_name, file_status, count(record) AS num_records,
           count(record) - count(user_wallet) AS records_without_wallet,
           count(DISTINCT user_wallet) AS num_wallets, min(tx_time) AS first_tx_time, max(tx_time) AS last_tx_time
    FROM {FILES} LEFT JOIN {FILE_TRANSACTIONS} USING (file_name)
    GROUP BY file_name, file_status"""

TX_NORMALIZE = f"SELECT record_id, {TRANSACTION_LIST} FROM {TRANSACTIONS}"

TX_QUALITY_REPORT = f"""
    WITH findings AS (
        UNPIVOT (
            SELECT user_wallet,
                   user_wallet IS NULL AS null_wallet,
                   NOT regexp_full_match(user_wallet, '0x[0-9a-f]{{40}}') AS odd_wallet,
                   tx_hash IS NULL AS null_hash,
                   tx_time IS NULL AS null_time,
                   tx_time > {AS_OF} AS future_time,
                   NOT {KNOWN_ACTION} AS unknown_action,
                   json_type(payload) IS DISTINCT FROM 'OBJECT' AS bad_payload,
                   amount_usd IS NULL AS null_value,
                   amount_usd = 0 AS zero_value,
                   amount_usd < 0 AS negative_value
            FROM {TRANSACTIONS})
        ON COLUMNS(* EXCLUDE (user_wallet)) INTO NAME check_name VALUE met)
    SELECT check_name, count(met) AS num_rows, count(DISTINCT user_wallet) AS num_wallets
    FROM unnest(['null_wallet', 'odd_wallet', 'null_hash', 'null_time', 'future_time', 'unknown_action',
                 'bad_payload', 'null_value', 'zero_value', 'negative_value']) AS checks(check_name)
    LEFT JOIN (SELECT * FROM findings WHERE met) USING (check_name)
    GROUP BY check_name"""

TX_DEDUP = """
    SELECT min(record_id) AS record_id, user_wallet, tx_hash, tx_epoch, action_name, action_data,
           min(received_at) AS first_received_at, count(*) AS num_copies
    FROM wallet_txs GROUP BY ALL"""

TX_PRICE_FILL = f"""
    WITH records AS MATERIALIZED (
        SELECT DISTINCT record_id, asset_symbol, tx_time, amount, price_usd
        FROM {TRANSACTIONS} WHERE asset_symbol <> '' AND tx_time IS NOT NULL)
    SELECT own.record_id, own.asset_symbol, priced.price_usd AS filled_price_usd,
           {seconds_between('priced.tx_time', 'own.tx_time')} AS price_age_seconds,
           own.amount * priced.price_usd AS filled_amount_usd
    FROM (SELECT * FROM records WHERE price_usd IS NULL OR price_usd = 0) AS own
    LEFT JOIN (SELECT * FROM records WHERE price_usd > 0 AND isfinite(price_usd)) AS priced
      ON priced.asset_symbol = own.asset_symbol AND priced.tx_time <= own.tx_time
    QUALIFY row_number() OVER (PARTITION BY own.record_id ORDER BY priced.tx_time DESC, priced.record_id DESC) = 1"""
