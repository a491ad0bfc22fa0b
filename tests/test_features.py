"""Test the wallet feature table and feature scaling on synthetic transactions with hand-computed results."""

import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.comparing import assert_same_table
from tests.made_up import DAY, NEW_YEAR, make_payload, transactions
from walletlens import MODEL_FEATURES, NonFiniteFeatureError, Population, wallet_table
from walletlens.functions.times import unix_seconds
from walletlens.operators.features import with_proxy
from walletlens.operators.scaling import Scaler
from walletlens.operators.snapshots import build_snapshot, build_snapshots

AS_OF = datetime(2024, 1, 11)

ROWS = [
    ("a", NEW_YEAR, "deposit", make_payload("2000000000", "1.0", "USD")),
    ("a", NEW_YEAR + DAY, "borrow", make_payload(100, 2.0, "EUR")),
    ("a", NEW_YEAR + 3 * DAY - 1, "deposit", make_payload("1e9", "1.0", "USD")),
    ("a", NEW_YEAR + 5 * DAY, "repay", make_payload("50", "2.0", "EUR")),
    ("b", NEW_YEAR, "borrow", make_payload("10", "10", "ETH"), "shared"),
    ("b", NEW_YEAR + 2 * DAY, "borrow", make_payload("abc", "10", "ETH"), "shared"),
    ("b", NEW_YEAR + 4 * DAY, "liquidationcall", "{}", None),
    ("c", NEW_YEAR + 9 * DAY, "repay", make_payload("5", "1", None)),
    ("c", NEW_YEAR + 9 * DAY, "repay", '{"assetPriceUSD": "1", "assetSymbol": null}'),
    ("c", NEW_YEAR + 9 * DAY, "repay", make_payload(None, "1", None)),
    ("c", NEW_YEAR + 10 * DAY + 1, "liquidationcall", '"no object"'),
    (
        "d",
        NEW_YEAR + DAY - 60,
        "Deposit",
        make_payload("145000000000000000000", "1", "EUR"),
    ),
    ("d", NEW_YEAR + DAY + 60, "redeemunderlying", make_payload("7", "1", "EUR")),
    (None, NEW_YEAR, "deposit", None),
]

EXPECTED = {
    "user_wallet": ["a", "b", "c", "d"],
    "total_transactions": [4, 2, 4, 2],
    "wallet_age_days": [5, 4, 1, 0],
    "num_unique_assets": [2, 2, 1, 1],
    "deposit_total_amount_usd": [3e9, 0, 0, 0],
    "deposit_num_actions": [2, 0, 0, 0],
    "deposit_frequency_days": [1, 0, 0, 0],
    "deposit_last_action_age_days": [7, 0, 0, 0],
    "borrow_total_amount_usd": [200, 100, 0, 0],
    "borrow_num_actions": [1, 2, 0, 0],
    "borrow_frequency_days": [0, 1, 0, 0],
    "borrow_last_action_age_days": [9, 8, 0, 0],
    "repay_total_amount_usd": [100, 0, 5, 0],
    "repay_num_actions": [1, 0, 3, 0],
    "repay_frequency_days": [0, 0, 0, 0],
    "repay_last_action_age_days": [5, 0, 1, 0],
    "repay_to_borrow_ratio_usd": [0.5, 0, 0, 0],
    "liquidationcall_num_actions": [0, 1, 1, 0],
    "liquidation_ratio": [0, 0.5, 0, 0],
    "borrow_avg_amount_usd": [200, 100, 0, 0],
    "repay_avg_amount_usd": [100, 0, 2.5, 0],
    "redeemunderlying_total_amount_usd": [0, 0, 0, 7],
    "liquidationcall_last_action_age_days": [0, 6, -1, 0],
    "deposit_first_action_time": [datetime(2024, 1, 1), None, None, None],
    "behavior_proxy": [503, -2500, 0, 0],
}


def test_wallet_features_match_hand_computed_values(spark):
    wallets_df = with_proxy(wallet_table(transactions(spark, *ROWS), AS_OF)).orderBy(
        "user_wallet"
    )
    assert wallets_df.select(*EXPECTED).toArrow().to_pydict() == EXPECTED
    assert tuple(EXPECTED)[1:19] == MODEL_FEATURES


def test_schema_is_complete_when_action_types_are_absent(spark):
    (row,) = wallet_table(
        transactions(spark, ("a", None, "flashloan")), AS_OF
    ).collect()
    assert len(row) == 43
    assert [name for name in MODEL_FEATURES if row[name] != 0] == [
        "total_transactions",
        "num_unique_assets",
    ]


def test_recency_is_relative_to_current_time_by_default(spark):
    timestamp = unix_seconds(datetime.now(timezone.utc) - timedelta(days=3, hours=1))
    assert (
        wallet_table(transactions(spark, ("a", timestamp, "deposit")))
        .first()
        .deposit_last_action_age_days
        == 3
    )


def test_opposite_infinities_and_infinite_ratios_become_zero(spark):
    amounts = [("deposit", "inf"), ("deposit", "-inf"), ("repay", "inf"), ("borrow", 1)]
    row = wallet_table(
        transactions(
            spark, *(("a", 0, action, make_payload(v)) for action, v in amounts)
        ),
        AS_OF,
    ).first()
    assert (
        row.deposit_total_amount_usd,
        row.deposit_avg_amount_usd,
        row.repay_to_borrow_ratio_usd,
    ) == (0, 0, 0)


@pytest.mark.parametrize("magnitude", [1e6, 1e12, 1e24])
def test_totals_are_bitwise_identical_regardless_of_row_order(spark, magnitude):
    rng = random.Random(0)
    amounts = [rng.uniform(0.01, 1) * magnitude for _ in range(40)]
    rows = [
        (f"w{wallet}", 0, "deposit", make_payload(amount, 1, rng.choice("ABCD")))
        for wallet in range(20)
        for amount in rng.sample(amounts, len(amounts))
    ]
    wallets = wallet_table(transactions(spark, *rows), AS_OF).collect()
    assert {row.deposit_total_amount_usd for row in wallets} == {math.fsum(amounts)}


def test_single_scan_snapshots_match_individual_snapshots(spark):
    transactions_df = transactions(spark, *ROWS)
    dates = [date(2024, 1, day) for day in (1, 2, 6, 30)]
    all_snapshots = build_snapshots(transactions_df, dates).toArrow()
    for day in dates:
        snapshot = all_snapshots.filter(
            [
                snapshot_date == day
                for snapshot_date in all_snapshots["snapshot_date"].to_pylist()
            ]
        )
        assert_same_table(
            snapshot.drop_columns("snapshot_date"),
            build_snapshot(transactions_df, day).toArrow(),
        )


def test_scaler_maps_fitted_range_to_unit_interval(spark):
    schema = "user_wallet STRING, varying INT, constant INT"
    train_df = spark.createDataFrame([("a", 1, 7), ("b", 2, 7), ("c", 5, 7)], schema)
    unseen_df = spark.createDataFrame([("d", 9, 8)], schema)
    materialized_df, scaler = Scaler.fit(train_df, ["varying", "constant"])
    scaled_df = scaler.columns(materialized_df.union(unseen_df))
    assert sorted(map(tuple, scaled_df.collect())) == [
        ("a", 0, 0),
        ("b", 0.25, 0),
        ("c", 1, 0),
        ("d", 2, 0),
    ]


def test_non_finite_feature_error_includes_feature_name(spark):
    wallets_df = wallet_table(
        transactions(
            spark, ("a", 0, "deposit", make_payload("inf")), ("b", 0, "deposit")
        ),
        AS_OF,
    )
    with pytest.raises(
        NonFiniteFeatureError, match="not finite: deposit_total_amount_usd$"
    ):
        Population.of(wallets_df)
