"""DuckDB reference queries for the exact `behaviour` jobs."""

from walletlens.plans.inputs_sql import (
    KNOWN_ACTION,
    TRANSACTIONS,
    number_or_zero,
    seconds_between,
)

WALLET_DEBT_POSITIONS = f"""
    WITH moves AS (
        SELECT user_wallet, asset_symbol, tx_time,
               CASE WHEN action_name = 'borrow' THEN amount ELSE -amount END AS change
        FROM {TRANSACTIONS}
        WHERE action_name IN ('borrow', 'repay', 'liquidationcall') AND user_wallet IS NOT NULL
          AND tx_time IS NOT NULL AND asset_symbol <> '' AND amount > 0 AND isfinite(amount))
    SELECT user_wallet, asset_symbol, borrowed_amount, replayed[2] AS peak_debt, replayed[1] AS open_debt
    FROM (SELECT user_wallet, asset_symbol, sum(greatest(change, 0)) AS borrowed_amount,
                 list_reduce(list([change] ORDER BY tx_time, change DESC),
                             lambda debt, step: [greatest(debt[1] + step[1], 0), greatest(debt[2], debt[1] + step[1])],
                             [0, 0]::DOUBLE[]) AS replayed
          FROM moves GROUP BY user_wallet, asset_symbol)"""

BORROW_REPAY_DELAYS = f"""
    WITH kept AS MATERIALIZED (
        SELECT user_wallet, asset_symbol, action_name, tx_time FROM {TRANSACTIONS}
        WHERE user_wallet IS NOT NULL AND tx_time IS NOT NULL AND asset_symbol <> '')
    SELECT user_wallet, count(*) AS num_borrows, count(*) - count(delay) AS unanswered_borrows,
           avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
    FROM (SELECT borrow.user_wallet, {seconds_between('borrow.tx_time', 'repay.tx_time')} AS delay
          FROM (SELECT * FROM kept WHERE action_name = 'borrow') AS borrow
          ASOF LEFT JOIN (SELECT * FROM kept WHERE action_name = 'repay') AS repay
            ON borrow.user_wallet = repay.user_wallet AND borrow.asset_symbol = repay.asset_symbol
           AND borrow.tx_time <= repay.tx_time)
    GROUP BY user_wallet"""

BOT_ACTIVITY_SIGNALS = f"""
    WITH log AS MATERIALIZED (
        SELECT DISTINCT record_id, user_wallet, tx_hash, action_name, tx_time FROM {TRANSACTIONS}
        WHERE user_wallet IS NOT NULL),
    both_ways AS (
        SELECT user_wallet, count(tx_hash) AS hashes
        FROM (SELECT user_wallet, tx_hash FROM log WHERE action_name = 'borrow'
              INTERSECT SELECT user_wallet, tx_hash FROM log WHERE action_name = 'repay')
        GROUP BY user_wallet),
    hours AS (
        SELECT user_wallet, tx_time,
               count(tx_time) OVER (PARTITION BY user_wallet ORDER BY tx_time
                                    RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING) AS records
        FROM log)
    SELECT user_wallet, coalesce(hashes, 0) AS round_trip_txs, records AS peak_hour_records,
           tx_time AS peak_hour_start
    FROM hours LEFT JOIN both_ways USING (user_wallet)
    QUALIFY row_number() OVER (PARTITION BY user_wallet ORDER BY records DESC, tx_time) = 1"""

TWIN_WALLET_GROUPS = f"""
    SELECT user_wallet, min(user_wallet) OVER twins AS group_wallet, count(*) OVER twins AS group_size,
           len(history) AS history_size
    FROM (SELECT user_wallet, list_sort(list(DISTINCT struct_pack(action_name, asset_symbol, amount))) AS history
          FROM {TRANSACTIONS}
          WHERE user_wallet IS NOT NULL AND action_name IS NOT NULL AND asset_symbol IS NOT NULL AND amount > 0
          GROUP BY user_wallet)
    WHERE len(history) >= 2
    WINDOW twins AS (PARTITION BY history)
    QUALIFY group_size >= 2"""

ACTION_VOLUME_CUBE = f"""
    SELECT coalesce(in_month, 'all') AS tx_month, coalesce(of_action, 'all') AS action_group,
           coalesce(of_kind, 'all') AS asset_kind, count(*) AS num_rows, count(DISTINCT user_wallet) AS num_wallets,
           {number_or_zero('sum(amount_usd / pow(10, token_decimals))')} AS volume_usd
    FROM (SELECT *, coalesce(strftime(tx_time, '%Y-%m'), 'unknown') AS in_month,
                 CASE WHEN {KNOWN_ACTION} THEN action_name ELSE 'other' END AS of_action,
                 coalesce(asset_kind, 'unlisted') AS of_kind
          FROM {TRANSACTIONS} LEFT JOIN reserve_assets USING (asset_symbol))
    GROUP BY CUBE (in_month, of_action, of_kind)
    HAVING count(*) > 0"""
