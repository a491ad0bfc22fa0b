"""DuckDB SQL equivalents of the `segments` jobs."""

from walletlens.plans.inputs_sql import (
    BY_MEAN_PROXY,
    MONTHLY_SNAPSHOTS,
    OCTOBER_OUTCOMES,
    WALLETS,
    bands,
    scored_wallets_sql,
)

_BIN = "least(credit_score // 100, 9)"

SCORE_BANDS = f"""
    SELECT cluster, first_wallet, band_index, 1000 * band_index / num_bands AS band_low,
           1000 * (band_index + 1) / num_bands AS band_high, num_wallets, min_proxy, max_proxy
    FROM {bands(WALLETS)}"""

SEGMENT_SCORES = (
    f"SELECT user_wallet, credit_score, cluster FROM {scored_wallets_sql(WALLETS)}"
)

RANKED_SEGMENT_SCORES = f"SELECT user_wallet, credit_score, cluster FROM {scored_wallets_sql(WALLETS, BY_MEAN_PROXY)}"

SCORE_HISTOGRAM = f"""
    SELECT bin::INTEGER AS bin, format('{{}}-{{}}', 100 * bin, 100 * bin + 100) AS score_range,
           count(nullif(credit_score, 1000)) AS num_wallets, count(credit_score) AS num_wallets_closed
    FROM range(10) AS bins(bin) LEFT JOIN {scored_wallets_sql(WALLETS)} ON bin = {_BIN}
    GROUP BY bin"""

SCORE_PREVIEW = f"{SEGMENT_SCORES} ORDER BY user_wallet LIMIT 5"

SCORE_RANGE_PROFILE = f"""
    SELECT {_BIN} AS bin, count(*) AS num_wallets, count(*) FILTER (WHERE cluster = -1) AS noise_wallets,
           count(*) FILTER (WHERE borrow_num_actions > 0) AS borrowers,
           count(*) FILTER (WHERE liquidationcall_num_actions > 0) AS liquidated_wallets,
           avg(total_transactions) AS mean_transactions, avg(wallet_age_days) AS mean_age_days,
           avg(deposit_total_amount_usd) AS mean_deposit_usd, avg(repay_to_borrow_ratio_usd) AS mean_repay_ratio,
           avg(liquidation_ratio) AS mean_liquidation_ratio
    FROM {scored_wallets_sql(WALLETS)} GROUP BY bin"""

SEGMENT_EXTREMES = f"""
    SELECT cluster, side,
           row_number() OVER (PARTITION BY cluster, side ORDER BY direction * behavior_proxy, user_wallet)::INTEGER
               AS place,
           user_wallet, behavior_proxy, credit_score
    FROM (SELECT *, unnest(['best', 'worst']) AS side, unnest([-1, 1]) AS direction FROM {scored_wallets_sql(WALLETS)})
    QUALIFY place <= 10"""

SCORE_HISTORY = f"""
    SELECT user_wallet, min(part)::DATE AS valid_from,
           nullif(max(part) + INTERVAL 1 MONTH, TIMESTAMP '2024-02-01')::DATE AS valid_to, credit_score
    FROM (SELECT *, row_number() OVER (PARTITION BY user_wallet ORDER BY part)
                  - row_number() OVER (PARTITION BY user_wallet, credit_score ORDER BY part) AS run
          FROM {scored_wallets_sql(MONTHLY_SNAPSHOTS)})
    GROUP BY user_wallet, credit_score, run"""

SCORE_MIGRATION = f"""
    WITH scores AS MATERIALIZED (SELECT *, {_BIN} AS bin FROM {scored_wallets_sql(MONTHLY_SNAPSHOTS)})
    SELECT coalesce(earlier.bin, -1) AS from_bin, later.bin AS to_bin, count(*) AS num_wallets,
           avg(later.credit_score - earlier.credit_score) AS mean_score_change
    FROM (SELECT * FROM scores WHERE part = DATE '2024-01-01') AS later
    LEFT JOIN (SELECT * FROM scores WHERE part = DATE '2023-07-01') AS earlier USING (user_wallet)
    GROUP BY from_bin, to_bin"""

SCORE_BACKTEST = f"""
    WITH outcomes AS MATERIALIZED {OCTOBER_OUTCOMES},
    scores AS (
        SELECT 'first_seen' AS band_order, {_BIN} AS bin, liquidated FROM {scored_wallets_sql('outcomes')}
        UNION ALL SELECT 'proxy_mean', {_BIN}, liquidated FROM {scored_wallets_sql('outcomes', BY_MEAN_PROXY)})
    SELECT band_order, bin::INTEGER AS bin, count(liquidated) AS num_wallets,
           count(*) FILTER (WHERE liquidated) AS liquidated_wallets, avg(liquidated::INTEGER) AS liquidation_rate
    FROM (SELECT unnest(['first_seen', 'proxy_mean']) AS band_order, bin FROM range(10) AS bins(bin))
    LEFT JOIN scores USING (band_order, bin)
    GROUP BY band_order, bin"""
