"""DuckDB SQL equivalents of the `upkeep` jobs, each computed as a full refresh."""

from walletlens.plans.inputs_sql import (
    CORRECTED_LOG,
    FEATURE_LIST,
    LOG_AND_FEED,
    TRANSACTIONS,
    WALLETS,
    number_or_zero,
    scored_wallets_sql,
    typed_log,
    wallets,
)

_CORRECTED_WALLETS = wallets(typed_log(CORRECTED_LOG))

DAILY_LOG_STORE = f"""
    SELECT coalesce(strftime(tx_time, '%Y-%m-%d'), 'unknown') AS tx_day, count(*) AS num_rows,
           count(DISTINCT user_wallet) AS num_wallets, {number_or_zero('sum(amount_usd)')} AS total_amount_usd
    FROM {TRANSACTIONS} GROUP BY tx_day"""

APPLY_TX_CORRECTIONS = f"SELECT * FROM {CORRECTED_LOG}"

CORRECTED_FEATURE_REFRESH = f"""
    SELECT user_wallet, {FEATURE_LIST}, user_wallet IN (
        SELECT user_wallet FROM (SELECT * FROM wallet_txs UNION ALL BY NAME SELECT * FROM {CORRECTED_LOG})
        WHERE user_wallet IS NOT NULL AND record_id IN (SELECT record_id FROM tx_corrections)) AS touched
    FROM {_CORRECTED_WALLETS}"""

INCREMENTAL_FEATURE_MERGE = (
    f"SELECT user_wallet, {FEATURE_LIST} FROM {wallets(LOG_AND_FEED)}"
)

SCORE_TABLE_UPSERT = f"""
    SELECT user_wallet, old_score, new_score,
           CASE WHEN old_score = new_score THEN 'unchanged' WHEN old_score <> new_score THEN 'updated'
                WHEN old_score IS NULL THEN 'inserted' ELSE 'deleted' END AS outcome
    FROM (SELECT user_wallet, credit_score AS old_score FROM {scored_wallets_sql(WALLETS)})
    FULL JOIN (SELECT user_wallet, credit_score AS new_score FROM {scored_wallets_sql(_CORRECTED_WALLETS)}) USING (user_wallet)"""
