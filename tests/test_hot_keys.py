"""Test that operators that split hot keys match the naive results and distribute skewed data across tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.made_up import DAY, make_payload, transactions
from tests.sessions import TIGHT_LIMITS, create_session_with_settings
from walletlens.operators.frames import create_small_df
from walletlens.operators.grouping import Measure, count_measure
from walletlens.operators.joins import lookup_join
from walletlens.operators.patterns import bot_signals, quick_liquidations
from walletlens.operators.running import with_running_aggregates
from walletlens.operators.timelines import debt_positions, transaction_gaps
from walletlens.workspace import materialize_and_count


@pytest.fixture
def eight_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.adaptive.enabled": "false",
    }
    return create_session_with_settings(spark, {**TIGHT_LIMITS, **settings})


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas().task
    )
    return partition_ids.value_counts(normalize=True).max()


def test_running_aggregates_match_sequential_scan(any_spark):
    rng = random.Random(0)
    values_by_key = {
        key: [rng.choice([None, *range(9)]) for _ in range(size)]
        for key, size in enumerate([3, 500, 1, 90])
    }
    rows = [
        (key, step, value)
        for key, values in values_by_key.items()
        for step, value in enumerate(values)
    ]
    rng.shuffle(rows)
    actual = with_running_aggregates(
        materialize_and_count(
            create_small_df(any_spark, rows, "key INT, step INT, value INT")
        ),
        ["key"],
        ["step"],
        earlier=[
            Measure("total", "sum", "value"),
            Measure("last_zero", "max", "IF(value = 0, step, NULL)"),
        ],
        overall=[count_measure("size")],
    )
    expected = [
        (
            key,
            step,
            value,
            total,
            max((i for i in range(step) if values[i] == 0), default=None),
            len(values),
        )
        for key, values in values_by_key.items()
        for step, (value, total) in enumerate(
            zip(values, accumulate((v or 0 for v in values), initial=0))
        )
    ]
    assert list(map(tuple, actual.frame.orderBy("key", "step").collect())) == expected


def test_running_aggregates_distribute_hot_key_across_tasks(eight_tasks):
    skewed_input = materialize_and_count(
        eight_tasks.range(3000).selectExpr("'hot' AS key", "id")
    )
    assert (
        largest_task_share(
            with_running_aggregates(
                skewed_input, ["key"], ["id"], [count_measure("place")]
            ).frame
        )
        < 0.35
    )


def test_lookup_join_distributes_hot_key_across_tasks(eight_tasks):
    skewed_df = eight_tasks.range(3000).selectExpr(
        "id", "IF(id < 2900, 0, nullif(id % 20, 19)) AS key"
    )
    joined_df = lookup_join(
        skewed_df,
        materialize_and_count(
            eight_tasks.range(10).selectExpr("id AS key", "-id AS found")
        ),
        ["key"],
        "id",
    )
    assert largest_task_share(joined_df) < 0.2
    assert sorted((row.id, row.found) for row in joined_df.collect()) == [
        (row.id, -row.key if row.key in range(10) else None)
        for row in skewed_df.collect()
    ]


def test_large_overpayment_does_not_reduce_precision_of_later_debt(spark):
    events = [
        (0, "borrow", 5),
        (1, "repay", 1e30),
        (2, "borrow", 3),
        (DAY, "repay", 2),
        (DAY, "borrow", 4),
    ]
    transactions_df = transactions(
        spark,
        *(
            ("w", timestamp, action, make_payload(amount))
            for timestamp, action, amount in events
        ),
    )
    assert tuple(debt_positions(transactions_df).first()) == ("w", "USD", 12, 7, 5)


def test_constant_transaction_gaps_have_zero_deviation(spark):
    transactions_df = transactions(
        spark, *(("w", 1_700_000_001 + 33_333 * step, "deposit") for step in range(500))
    )
    assert tuple(transaction_gaps(transactions_df).first()) == ("w", 33_333, 0)


def test_peak_hour_window_can_span_midnight(spark):
    timestamps = [0, 1, DAY - 1, DAY + 5, DAY + 3598, DAY + 3605]
    signals = bot_signals(
        transactions(spark, *(("w", timestamp, "deposit") for timestamp in timestamps))
    ).first()
    assert (signals.peak_hour_records, signals.peak_hour_start.isoformat()) == (
        3,
        "1970-01-01T23:59:59",
    )


def test_alert_window_bounds_are_inclusive(spark):
    borrows = [
        ("w", timestamp, "borrow") for timestamp in (DAY - 1, DAY, 8 * DAY, 8 * DAY + 1)
    ]
    liquidations = [
        ("w", 8 * DAY, "liquidationcall"),
        ("w", 0, "liquidationcall"),
        ("x", 8 * DAY, "liquidationcall"),
    ]
    (alert,) = quick_liquidations(
        transactions(spark, *borrows, *liquidations)
    ).collect()
    assert (alert.record_id, alert.recent_borrows, alert.last_borrow_time) == (
        4,
        2,
        alert.liquidation_time,
    )
