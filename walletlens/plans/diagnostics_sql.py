"""DuckDB reference queries for the exact `diagnostics` jobs."""

from itertools import combinations

from walletlens.domain import MODEL_FEATURES
from walletlens.plans.inputs_sql import (
    OCTOBER_OUTCOMES,
    TRANSACTIONS,
    WALLETS,
    unpivot_features,
    wallets,
)

FEATURE_SUMMARY = f"""
    SELECT feature_name, count(*) FILTER (WHERE value = 0) AS zero_wallets, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS stddev_value,
           list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value,
           list(value ORDER BY value)[(99 * count(*) + 99) // 100] AS p99_value,
           first(user_wallet ORDER BY value DESC, user_wallet) AS max_wallet
    FROM {unpivot_features(WALLETS)} GROUP BY feature_name"""

_CORRELATIONS = ", ".join(
    f"{{feature_a: '{a}', feature_b: '{b}', correlation: nullif(corr({a}, {b}), 'nan'::DOUBLE)}}"
    for a, b in combinations(MODEL_FEATURES, 2)
)

FEATURE_CORRELATIONS = (
    f"SELECT unnest([{_CORRELATIONS}], recursive := true) FROM {WALLETS}"
)

PROXY_PERCENTILE_SCORES = f"""
    SELECT *, coalesce(1000 * wallets_below // nullif(count(*) OVER () - 1, 0), 500)::INTEGER AS percentile_score
    FROM (SELECT user_wallet, behavior_proxy, rank() OVER (ORDER BY behavior_proxy) - 1 AS wallets_below
          FROM {WALLETS})"""

_PREDICTORS = (*MODEL_FEATURES, "behavior_proxy")

FEATURE_LIQUIDATION_AUC = f"""
    WITH measured AS MATERIALIZED (
        SELECT feature_name, value, liquidated FROM {unpivot_features(OCTOBER_OUTCOMES, _PREDICTORS)})
    SELECT feature_name, auc
    FROM unnest({list(_PREDICTORS)}) AS features(feature_name)
    LEFT JOIN (
        SELECT feature_name, avg(((hit.value > other.value)::INTEGER + (hit.value >= other.value)::INTEGER) / 2) AS auc
        FROM measured AS hit JOIN measured AS other USING (feature_name)
        WHERE hit.liquidated AND NOT other.liquidated GROUP BY feature_name) USING (feature_name)"""

FEATURE_DRIFT = f"""
    WITH half_year AS (
        SELECT *, date_trunc('quarter', tx_time) + INTERVAL 3 MONTH AS quarter_end FROM {TRANSACTIONS}
        WHERE tx_time >= DATE '2023-07-01' AND tx_time < DATE '2024-01-01'),
    measured AS MATERIALIZED (
        SELECT feature_name, value, year(part) = 2024 AS is_later
        FROM {unpivot_features(wallets('half_year', as_of='part', part='quarter_end'))}),
    deciles AS (
        SELECT feature_name, [sorted[(j * len(sorted) + 9) // 10] FOR j IN range(1, 10)] AS edges
        FROM (SELECT feature_name, list(value ORDER BY value) AS sorted FROM measured WHERE NOT is_later GROUP BY ALL)),
    binned AS (
        SELECT feature_name, is_later, len([edge FOR edge IN edges IF edge < value]) AS bin
        FROM measured JOIN deciles USING (feature_name)),
    counts AS (
        SELECT feature_name, count(*) FILTER (WHERE NOT is_later) AS earlier, count(*) FILTER (WHERE is_later) AS later
        FROM (SELECT unnest({list(MODEL_FEATURES)}) AS feature_name, bin FROM range(10) AS bins(bin))
        LEFT JOIN binned USING (feature_name, bin) GROUP BY feature_name, bin)
    SELECT feature_name, sum((later_share - earlier_share) * ln(later_share / earlier_share)) AS stability_index
    FROM (SELECT feature_name, (earlier + 0.5) / (nullif(sum(earlier) OVER feature, 0) + 5) AS earlier_share,
                 (later + 0.5) / (nullif(sum(later) OVER feature, 0) + 5) AS later_share
          FROM counts WINDOW feature AS (PARTITION BY feature_name))
    GROUP BY feature_name"""
