"""DuckDB reference queries for the `features` jobs."""

from walletlens.domain import MODEL_FEATURES
from walletlens.plans.inputs_sql import (
    AS_OF,
    FEATURE_LIST,
    FILE_TRANSACTIONS,
    KNOWN_ACTION,
    MONTHLY_SNAPSHOTS,
    TRANSACTIONS,
    WALLETS,
    action_columns,
    days,
    wallets,
)

WALLET_FEATURES = f"SELECT * EXCLUDE (part, behavior_proxy) FROM {WALLETS}"

FILES_TO_MODEL_FEATURES = (
    f"SELECT user_wallet, {FEATURE_LIST} FROM {wallets(FILE_TRANSACTIONS)}"
)

WALLET_ACTIVITY = f"""
    SELECT user_wallet, total_transactions, first_tx_time, last_tx_time, num_unique_assets, wallet_age_days,
           {days('last_tx_time', AS_OF)} AS last_tx_age_days, mean_gap_seconds, gap_stddev_seconds
    FROM {WALLETS}
    LEFT JOIN (
        SELECT user_wallet, avg(gap) AS mean_gap_seconds, stddev_pop(gap) AS gap_stddev_seconds
        FROM (SELECT user_wallet, tx_epoch - lag(tx_epoch) OVER (PARTITION BY user_wallet ORDER BY tx_epoch) AS gap
              FROM {TRANSACTIONS} WHERE tx_time IS NOT NULL)
        GROUP BY user_wallet) USING (user_wallet)"""

ACTION_STATS = f"""
    SELECT user_wallet, action_name, num_actions, num_actions / all_rows AS action_share, total_amount_usd,
           avg_amount_usd, first_action_time, last_action_time, frequency_days, last_action_age_days
    FROM (SELECT user_wallet, action_name, {action_columns('', 'true', AS_OF)}
          FROM {TRANSACTIONS} WHERE {KNOWN_ACTION} GROUP BY user_wallet, action_name)
    JOIN (SELECT user_wallet, count(*) AS all_rows FROM wallet_txs GROUP BY user_wallet) USING (user_wallet)"""

BEHAVIOR_PROXY = f"""
    SELECT user_wallet, repay_to_borrow_ratio_usd, liquidation_ratio,
           1000 * repay_to_borrow_ratio_usd AS repay_term, 5000 * liquidation_ratio AS liquidation_term,
           deposit_total_amount_usd / 1e9 AS deposit_term, behavior_proxy
    FROM {WALLETS}"""

DECIMAL_ADJUSTED_PROXY = f"""
    WITH adjusted AS (
        SELECT * REPLACE (amount_usd / pow(10, token_decimals) AS amount_usd)
        FROM {TRANSACTIONS} LEFT JOIN reserve_assets USING (asset_symbol))
    SELECT user_wallet, deposit_total_amount_usd AS deposit_usd, borrow_total_amount_usd AS borrow_usd,
           repay_total_amount_usd AS repay_usd, unvalued_rows, behavior_proxy AS adjusted_proxy
    FROM {wallets('adjusted')}
    JOIN (SELECT user_wallet,
                 count(*) FILTER (WHERE amount_usd IS NULL AND action_name IN ('deposit', 'borrow', 'repay'))
                     AS unvalued_rows
          FROM adjusted GROUP BY user_wallet) USING (user_wallet)"""

_SCALED = "coalesce(({0} - min({0}) OVER ()) / nullif(max({0}) OVER () - min({0}) OVER (), 0), 0) AS {0}"

SCALED_FEATURES = f"SELECT user_wallet, {', '.join(map(_SCALED.format, MODEL_FEATURES))} FROM {WALLETS}"

MONTHLY_FEATURE_SNAPSHOTS = f"SELECT part::DATE AS snapshot_date, user_wallet, {FEATURE_LIST} FROM {MONTHLY_SNAPSHOTS}"

TRAILING_WINDOW_FEATURES = f"""
    WITH recent AS (
        SELECT * FROM {TRANSACTIONS} JOIN unnest([30, 90, 180]) AS windows(window_days)
        ON tx_time >= {AS_OF} - to_days(window_days) AND tx_time < {AS_OF})
    SELECT part AS window_days, user_wallet, {FEATURE_LIST} FROM {wallets('recent', part='window_days')}"""

FEATURES_AT_BORROW = f"""
    WITH log AS MATERIALIZED {TRANSACTIONS},
    borrows AS (
        SELECT DISTINCT record_id, user_wallet, tx_time FROM log
        WHERE action_name = 'borrow' AND user_wallet IS NOT NULL AND tx_time IS NOT NULL),
    history AS (
        SELECT borrows.record_id, borrows.user_wallet, log.tx_time, tx_hash, action_name, asset_symbol, amount_usd
        FROM borrows LEFT JOIN log ON log.user_wallet = borrows.user_wallet AND log.tx_time < borrows.tx_time)
    SELECT borrows.*, total_transactions, deposit_total_amount_usd, borrow_total_amount_usd,
           repay_total_amount_usd, borrow_num_actions, liquidationcall_num_actions, behavior_proxy
    FROM borrows JOIN {wallets('history', part='record_id')} ON part = record_id"""
