"""Time-ordered computations over the transactions of each wallet or asset.

The log is heavily skewed: one wallet may hold a third of it, so none of these operators sorts a wallet's rows in a
single task. Rows are first pre-aggregated per second. They are then either aggregated per calendar day, which bounds
a group at 86,400 entries, or passed to the range-partitioned `with_running_aggregates`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from walletlens.functions.actions import for_action, is_action
from walletlens.functions.numbers import is_finite
from walletlens.functions.times import (
    DAY_SECONDS,
    seconds_between,
    time_literal,
    time_bucket,
    to_epoch,
    whole_days_between,
)
from walletlens.operators.features import (
    RISK_MEASURES,
    wallet_measures,
    wallet_table,
    with_risk_metrics,
)
from walletlens.operators.grouping import (
    Measure,
    group_and_aggregate,
    aggregate_measures,
)
from walletlens.operators.running import with_running_aggregates
from walletlens.operators.transactions import filter_without_pushdown
from walletlens.workspace import materialize_and_count


def filter_timeline_rows(transactions: DataFrame) -> DataFrame:
    """Return the transactions with a non-null wallet and timestamp."""
    return transactions.filter("user_wallet IS NOT NULL AND tx_time IS NOT NULL")


def summarize_activity(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each wallet's transaction count, age, asset count and recency, joined with `transaction_gaps`."""
    wallet_stats = wallet_table(transactions, as_of).selectExpr(
        "user_wallet",
        "total_transactions",
        "first_tx_time",
        "last_tx_time",
        "num_unique_assets",
        "wallet_age_days",
        f"{whole_days_between('last_tx_time', time_literal(as_of))} AS last_tx_age_days",
    )
    return wallet_stats.join(transaction_gaps(transactions), "user_wallet", "left")


def transaction_gaps(transactions: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of the seconds between a wallet's consecutive rows.

    The gaps sum to the wallet's time span, so only the sum of squares depends on row order. It uses integer
    arithmetic, so evenly spaced transactions have a standard deviation of exactly 0.
    """
    daily_stats = group_and_aggregate(
        filter_timeline_rows(transactions),
        ["user_wallet", f"{time_bucket('tx_time', DAY_SECONDS)} AS day"],
        "count(*) AS num_rows",
        f"sort_array(collect_set({to_epoch('tx_time')})) AS seconds",
    ).selectExpr(
        "* EXCEPT (seconds)",
        "seconds[0] AS opens",
        "element_at(seconds, -1) AS closes",
        """aggregate(transform(seconds, (second, i) -> second - seconds[greatest(i - 1, 0)]),
                     0L, (total, gap) -> total + gap * gap) AS inner_squares""",
    )
    cross_day_gap_expr = (
        "coalesce(opens - lag(closes) OVER (PARTITION BY user_wallet ORDER BY day), 0)"
    )
    gap_totals = group_and_aggregate(
        daily_stats.selectExpr(
            "*", f"CAST({cross_day_gap_expr} AS DECIMAL(12, 0)) AS overnight"
        ),
        ["user_wallet"],
        "sum(num_rows) - 1 AS gaps",
        "CAST(max(closes) - min(opens) AS DECIMAL(12, 0)) AS span",
        "sum(overnight * overnight + inner_squares) AS squares",
    )
    return gap_totals.selectExpr(
        "user_wallet",
        "try_divide(CAST(span AS DOUBLE), gaps) AS mean_gap_seconds",
        "try_divide(sqrt(gaps * squares - span * span), gaps) AS gap_stddev_seconds",
    )


def history_at_borrows(transactions: DataFrame) -> DataFrame:
    """For each distinct borrow record, compute the wallet's totals and proxy over its strictly earlier rows."""
    measures = [*wallet_measures("total_transactions"), *RISK_MEASURES]
    per_second = aggregate_measures(
        filter_timeline_rows(transactions),
        ["user_wallet", "tx_time", f"{for_action('borrow', 'record_id')} AS record_id"],
        measures,
    )
    # Emit each borrow twice: as a lookup row that sorts first within its second, and as history for later rows.
    entries = per_second.selectExpr(
        "*", "explode(IF(record_id IS NULL, array(true), array(false, true))) AS counts"
    )
    prior_measures = [
        Measure(f"earlier_{m.name}", "sum", f"IF(counts, {m.name}, NULL)")
        for m in measures
    ]
    running = with_running_aggregates(
        materialize_and_count(entries),
        ["user_wallet"],
        ["tx_time", "counts", "record_id"],
        prior_measures,
    )
    borrow_cols = ["record_id", "user_wallet", "tx_time"]
    totals = running.frame.filter("NOT counts").selectExpr(
        *borrow_cols, *(f"earlier_{m.name} AS {m.name}" for m in measures)
    )
    return with_risk_metrics(totals).selectExpr(
        *borrow_cols,
        "total_transactions",
        "deposit_total_amount_usd",
        "borrow_total_amount_usd",
        "repay_total_amount_usd",
        "borrow_num_actions",
        "liquidationcall_num_actions",
        "behavior_proxy",
    )


def forward_fill_prices(transactions: DataFrame) -> DataFrame:
    """Forward-fill each distinct unpriced record with its asset's latest price at or before its timestamp."""
    is_price_missing = "coalesce(price_usd, 0) = 0"
    timestamped = transactions.filter("tx_time IS NOT NULL")
    eligible = filter_without_pushdown(
        timestamped.select(
            "record_id", "asset_symbol", "tx_time", "amount", "price_usd"
        ),
        f"asset_symbol != '' AND ({is_price_missing} OR price_usd > 0 AND {is_finite('price_usd')})",
    )
    # Keep one price row per asset and second. Its null record ID sorts before that second's unpriced records.
    entries = group_and_aggregate(
        eligible,
        [
            "asset_symbol",
            "tx_time",
            f"IF({is_price_missing}, record_id, NULL) AS unpriced_record",
        ],
        "max_by(price_usd, record_id) AS price_usd",
        "max(amount) AS amount",
    )
    latest_quote = Measure(
        "quote", "max", "IF(unpriced_record IS NULL, struct(tx_time, price_usd), NULL)"
    )
    running = with_running_aggregates(
        materialize_and_count(entries),
        ["asset_symbol"],
        ["tx_time", "unpriced_record"],
        [latest_quote],
    )
    return running.frame.filter("unpriced_record IS NOT NULL").selectExpr(
        "unpriced_record AS record_id",
        "asset_symbol",
        "quote.price_usd AS filled_price_usd",
        f"{seconds_between('quote.tx_time', 'tx_time')} AS price_age_seconds",
        "amount * quote.price_usd AS filled_amount_usd",
    )


def repayment_delays(transactions: DataFrame) -> DataFrame:
    """Aggregate, per wallet, the delays between each borrow and the next repayment in the same asset."""
    loan_events = filter_timeline_rows(transactions).filter(
        is_action("borrow", "repay")
    )
    per_second = group_and_aggregate(
        filter_without_pushdown(
            loan_events.select("user_wallet", "asset_symbol", "tx_time", "action_name"),
            "asset_symbol != ''",
        ),
        ["user_wallet", "asset_symbol", f"{to_epoch('tx_time')} AS second"],
        f"count_if({is_action('borrow')}) AS borrows",
        f"bool_or({is_action('repay')}) AS repaid",
    )
    next_repayment = Measure("next_repayment", "min", "IF(repaid, second, NULL)")
    running_desc = with_running_aggregates(
        materialize_and_count(per_second),
        ["user_wallet", "asset_symbol"],
        ["-second"],
        [next_repayment],
    )
    return group_and_aggregate(
        running_desc.frame.filter("borrows > 0").selectExpr(
            "*", "IF(repaid, 0, next_repayment - second) AS delay"
        ),
        ["user_wallet"],
        "sum(borrows) AS num_borrows",
        "sum(IF(delay IS NULL, borrows, 0)) AS unanswered_borrows",
        "sum(CAST(delay AS DOUBLE) * borrows) / sum(IF(delay IS NULL, NULL, borrows)) AS mean_delay_seconds",
        "max(delay) AS max_delay_seconds",
    )


def debt_positions(transactions: DataFrame) -> DataFrame:
    """Replay borrows, repayments and liquidations per wallet and asset, with debt floored at 0.

    The floor makes the replay sequential, but any interval can be summarised without knowing its opening debt d:
    it ends at ``max(d + net, closing)`` and peaks at ``max(d + rise, peak)``. Adjacent intervals can be merged,
    so per-second summaries are rolled up into days, and days into the full history.
    """
    debt_events = filter_without_pushdown(
        filter_timeline_rows(transactions)
        .filter(is_action("borrow", "repay", "liquidationcall"))
        .select("user_wallet", "asset_symbol", "tx_time", "action_name", "amount"),
        f"asset_symbol != '' AND amount > 0 AND {is_finite('amount')}",
    )
    position_keys = ["user_wallet", "asset_symbol"]
    per_second = group_and_aggregate(
        debt_events,
        [*position_keys, "tx_time AS start"],
        f"sum(IF({is_action('borrow')}, amount, 0)) AS borrowed",
        f"sum(IF({is_action('borrow')}, amount, -amount)) AS net",
    ).selectExpr(
        *position_keys,
        "start",
        "borrowed",
        "struct(net, greatest(net, 0D) AS closing, borrowed AS rise, borrowed AS peak) AS stretch",
    )
    per_day = _merge_debt_intervals(
        per_second, [*position_keys, "CAST(start AS DATE) AS start"]
    )
    return _merge_debt_intervals(per_day, position_keys).selectExpr(
        *position_keys,
        "borrowed AS borrowed_amount",
        "stretch.peak AS peak_debt",
        "stretch.closing AS open_debt",
    )


def _merge_debt_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    merge_expr = """aggregate(
        sort_array(collect_list(struct(start, stretch))).stretch,
        struct(0D AS net, 0D AS closing, 0D AS rise, 0D AS peak),
        (past, next) -> struct(
            past.net + next.net AS net,
            greatest(past.closing + next.net, next.closing) AS closing,
            greatest(past.rise, past.net + next.rise) AS rise,
            greatest(past.peak, past.closing + next.rise, next.peak) AS peak))"""
    return group_and_aggregate(
        intervals, keys, "sum(borrowed) AS borrowed", f"{merge_expr} AS stretch"
    )
