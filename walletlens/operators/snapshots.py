"""Point-in-time and trailing-window snapshots of the wallet table. Rows after the end of a time span never affect it.

For nested spans, each row is aggregated once, in the first span that contains it, and cumulative totals propagate
it to later spans. Rows are therefore exploded only after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from walletlens.functions.actions import is_action
from walletlens.functions.times import as_utc, time_literal
from walletlens.operators.features import (
    RISK_MEASURES,
    WALLET_MEASURES,
    asset_tallies,
    features_from_totals,
    wallet_table,
    with_risk_metrics,
)
from walletlens.operators.grouping import (
    Measure,
    count_measure,
    merge_partial_aggregates,
    aggregate_measures,
)


def between(transactions: DataFrame, start: date | None, end: date) -> DataFrame:
    """Return transactions from ``start`` (inclusive, if given) to ``end`` (exclusive)."""
    return transactions.filter(
        f"tx_time >= {time_literal(start or date.min)} AND tx_time < {time_literal(end)}"
    )


def build_snapshot(
    transactions: DataFrame, as_of: date, since: date | None = None
) -> DataFrame:
    """Build the wallet table at ``as_of``, optionally using only transactions from ``since`` onward."""
    return wallet_table(between(transactions, since, as_of), as_utc(as_of))


def build_snapshots(transactions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute the `build_snapshot` result for each ``snapshot_date`` in a single scan."""
    dates = sorted(set(dates))
    return _with_snapshot_date(
        _build_cumulative_tables(_with_first_date_span(transactions, dates), dates),
        dates,
    )


def build_proxy_snapshots(transactions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Like `build_snapshots`, but compute only the risk metrics and the behaviour proxy."""
    dates = sorted(set(dates))
    increments = aggregate_measures(
        _with_first_date_span(transactions, dates),
        ["user_wallet", "span"],
        RISK_MEASURES,
    )
    return _with_snapshot_date(
        with_risk_metrics(
            _accumulate_over_spans(increments, RISK_MEASURES, len(dates))
        ),
        dates,
    )


def build_trailing_windows(
    transactions: DataFrame, window_days: Sequence[int], as_of: datetime
) -> DataFrame:
    """Build the wallet table for each trailing window of ``window_days`` ending at ``as_of``, in a single scan."""
    window_lengths = sorted(set(window_days))
    conditions = [
        f"tx_time >= {time_literal(as_utc(as_of) - timedelta(days))}"
        for days in window_lengths
    ]
    tables = _build_cumulative_tables(
        _with_first_span(between(transactions, None, as_of), conditions),
        [as_of] * len(conditions),
    )
    return tables.selectExpr(
        f"array({', '.join(map(str, window_lengths))})[span] AS window_days",
        "* EXCEPT (span)",
    )


def _with_first_span(transactions: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Add ``span``, the index of the first matching condition. Each must match a superset of the previous one."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}" for index, condition in enumerate(conditions)
    )
    return transactions.filter(
        f"user_wallet IS NOT NULL AND {conditions[-1]}"
    ).selectExpr("*", f"CASE {when_clauses} END AS span")


def _with_first_date_span(transactions: DataFrame, dates: Sequence[date]) -> DataFrame:
    return _with_first_span(
        transactions, [f"tx_time < {time_literal(day)}" for day in dates]
    )


def _with_snapshot_date(tables: DataFrame, dates: Sequence[date]) -> DataFrame:
    date_literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return tables.selectExpr(
        f"array({date_literals})[span] AS snapshot_date", "* EXCEPT (span)"
    )


def _build_cumulative_tables(
    transactions: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Build one wallet table per ``span``. Each asset is counted in the first span in which the wallet used it."""
    new_asset_count = count_measure(
        "num_unique_assets", "span = first_span AND asset_symbol IS NOT NULL"
    )
    asset_aggregates = (
        asset_tallies(transactions, ["span"])
        # Each wallet has few aggregated rows, and all remaining steps reuse this partitioning.
        .repartition("user_wallet").selectExpr(
            "*", "min(span) OVER (PARTITION BY user_wallet, asset_symbol) AS first_span"
        )
    )
    increments = merge_partial_aggregates(
        asset_aggregates,
        ["user_wallet", "span"],
        WALLET_MEASURES,
        new_asset_count.over_rows,
    )
    totals = _accumulate_over_spans(
        increments, [*WALLET_MEASURES, new_asset_count], len(as_of_dates)
    )
    return features_from_totals(
        totals, f"array({', '.join(map(time_literal, as_of_dates))})[span]", ["span"]
    )


def _accumulate_over_spans(
    increments: DataFrame, measures: Sequence[Measure], num_spans: int
) -> DataFrame:
    """Convert each wallet's per-span increments to cumulative totals, forward-filled from its first span."""
    window_spec = "PARTITION BY user_wallet ORDER BY span"
    return increments.selectExpr(
        "user_wallet",
        f"sequence(span, lead(span, 1, {num_spans}) OVER ({window_spec}) - 1) AS valid_in",
        *(
            f"{m.combine}({m.name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {m.name}"
            for m in measures
        ),
    ).selectExpr("* EXCEPT (valid_in)", "explode(valid_in) AS span")


def with_liquidation_label(
    wallets: DataFrame, transactions: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Add ``liquidated``, which is true if the wallet had a liquidation in the ``horizon_days`` from ``start``."""
    liquidated = (
        between(transactions, start, start + timedelta(horizon_days))
        .filter(is_action("liquidationcall"))
        .selectExpr("user_wallet", "true AS liquidated")
        .distinct()
    )
    return wallets.join(liquidated, "user_wallet", "left").fillna({"liquidated": False})
