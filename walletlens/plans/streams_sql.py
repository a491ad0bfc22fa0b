"""DuckDB SQL batch equivalents of the final output tables of the `streams` jobs."""

from walletlens.plans.inputs_sql import (
    BAND_SCORE,
    FEATURE_LIST,
    FILE_TRANSACTIONS,
    KNOWN_ACTION,
    MESSAGES,
    OCTOBER_OUTCOMES,
    TRANSACTION_LIST,
    TRANSACTIONS,
    WALLETS,
    bands,
    number_or_zero,
    segmented_wallets_sql,
    wallets,
)

STREAM_FEED_INGEST = f"""
    SELECT message_id, verdict, {TRANSACTION_LIST} FROM {MESSAGES} WHERE verdict = 'accepted'
    UNION ALL BY NAME SELECT message_id, verdict FROM {MESSAGES} WHERE verdict <> 'accepted'"""

STREAM_FILE_ARRIVALS = f"""
    WITH records AS MATERIALIZED {FILE_TRANSACTIONS}
    SELECT user_wallet, num_files, total_transactions, last_tx_time, repay_to_borrow_ratio_usd, liquidation_ratio,
           behavior_proxy
    FROM {wallets('records')}
    JOIN (SELECT user_wallet, count(DISTINCT file_name) AS num_files FROM records GROUP BY ALL) USING (user_wallet)"""

STREAM_WALLET_FEATURES = f"SELECT user_wallet, {FEATURE_LIST} FROM {WALLETS}"

STREAM_FROZEN_SCORES = f"""
    SELECT user_wallet, behavior_proxy, {BAND_SCORE} AS credit_score, cluster
    FROM {segmented_wallets_sql(WALLETS)} LEFT JOIN {bands(OCTOBER_OUTCOMES)} USING (cluster)"""

STREAM_HOURLY_VOLUME = f"""
    SELECT date_trunc('hour', tx_time) AS hour_start,
           CASE WHEN {KNOWN_ACTION} THEN action_name ELSE 'other' END AS action_group, count(*) AS num_rows,
           {number_or_zero('sum(amount_usd)')} AS total_amount_usd,
           count(*) FILTER (WHERE received_at > tx_time + INTERVAL 3600 SECOND) AS late_rows
    FROM {TRANSACTIONS} WHERE tx_time IS NOT NULL GROUP BY hour_start, action_group"""

STREAM_LIQUIDATION_ALERTS = f"""
    WITH log AS MATERIALIZED (SELECT record_id, user_wallet, action_name, tx_time FROM {TRANSACTIONS})
    SELECT liquidation.record_id, user_wallet, liquidation.tx_time AS liquidation_time,
           count(DISTINCT borrow.record_id) AS recent_borrows, max(borrow.tx_time) AS last_borrow_time
    FROM log AS liquidation JOIN log AS borrow USING (user_wallet)
    WHERE liquidation.action_name = 'liquidationcall' AND borrow.action_name = 'borrow'
      AND borrow.tx_time BETWEEN liquidation.tx_time - INTERVAL 604800 SECOND AND liquidation.tx_time
    GROUP BY ALL"""

STREAM_WALLET_SESSIONS = f"""
    SELECT user_wallet, min(tx_time) AS session_start, max(tx_time) AS session_end, count(*) AS num_rows,
           count(*) FILTER (WHERE action_name = 'borrow') AS num_borrows,
           count(*) FILTER (WHERE action_name = 'repay') AS num_repays
    FROM (SELECT *, count(*) FILTER (WHERE gap > 1800) OVER (PARTITION BY user_wallet ORDER BY tx_epoch) AS breaks
          FROM (SELECT *, tx_epoch - lag(tx_epoch) OVER (PARTITION BY user_wallet ORDER BY tx_epoch) AS gap
                FROM {TRANSACTIONS} WHERE user_wallet IS NOT NULL AND tx_time IS NOT NULL))
    GROUP BY user_wallet, breaks"""
