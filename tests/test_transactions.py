"""Tests for parsing raw records into typed columns. The malformed payloads and messages are synthetic."""

import math
from datetime import datetime

import pytest

from tests.made_up import make_arrow_table, make_payload, transactions
from tests.sessions import create_session_with_settings
from walletlens.operators.transactions import validate_messages
from walletlens.sources.tables import FEED_MESSAGES


def parse_payloads(spark, payloads, *columns):
    parsed_df = transactions(
        spark, *(("w", 0, "deposit", payload) for payload in payloads)
    ).orderBy("record_id")
    return dict(zip(payloads, map(tuple, parsed_df.select(*columns).collect())))


def test_parses_numeric_formats_and_returns_null_for_invalid_values(spark):
    valid_values = {
        "12": 12,
        " 12 ": 12,
        "+5": 5,
        "-3": -3,
        "1.2E+09": 1.2e9,
        ".5": 0.5,
        "5.": 5,
        7: 7,
        0.25: 0.25,
    }
    valid_values.update(
        {
            "145000000000000000000": 1.45e20,
            10**45: 1e45,
            "inf": math.inf,
            " -Infinity": -math.inf,
        }
    )
    invalid_values = [
        "abc",
        "NaN",
        "1d",
        "1f",
        "0x1f",
        "0x1p3",
        "1,000",
        "",
        " ",
        ".",
        "1e",
        "1.2.3",
        "1\n",
        "١٢",
        True,
        None,
    ]
    expected = {
        make_payload(value): (number,)
        for value, number in {**valid_values, **dict.fromkeys(invalid_values)}.items()
    }
    expected.update({make_payload([1]): (None,), make_payload({"hex": "0x1"}): (None,)})
    assert parse_payloads(spark, list(expected), "amount") == expected


def test_missing_keys_use_defaults_and_explicit_nulls_are_preserved(spark):
    defaults = (0, 0, "", 0)
    expected = {
        '{"amount": "2", "assetPriceUSD": 1.5, "assetSymbol": " usd "}': (
            2,
            1.5,
            " usd ",
            3,
        ),
        '{"assetPriceUSD": 2}': (0, 2, "", 0),
        '{"amount": null, "assetPriceUSD": 2, "assetSymbol": null}': (
            None,
            2,
            None,
            None,
        ),
        '{"amount": "inf"}': (math.inf, 0, "", None),
        '{"assetSymbol": [1, "a"]}': (0, 0, '[1,"a"]', 0),
        '{"amount": 1, "amount": 2, "assetSymbol": null}': (2, 0, None, 0),
        '{"amount":5,"assetPriceUSD":2},{"end_of_document":1}': defaults,
        '{"Amount": 5, "debt": {"amount": 5}}': defaults,
        **dict.fromkeys(
            [None, "", "null", "5", '"{\\"amount\\": 5}"', '[{"amount": 5}]'], defaults
        ),
        **dict.fromkeys(
            ['{"amount": 5', '{"amount": 5} x', '{"amount": 5},{}]', "{'amount': 5}"],
            defaults,
        ),
    }
    assert (
        parse_payloads(
            spark, list(expected), "amount", "price_usd", "asset_symbol", "amount_usd"
        )
        == expected
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_are_utc_and_null_when_out_of_range(spark, zone):
    expected = {
        1678588200: datetime(2023, 3, 12, 2, 30),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        -62135596800: datetime(1, 1, 1),
        253402300799: datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys([None, -62135596801, 253402300800, 2**63 - 1]),
    }
    session = create_session_with_settings(spark, {"spark.sql.session.timeZone": zone})
    actual = transactions(
        session, *(("w", epoch, "deposit") for epoch in expected)
    ).toArrow()
    assert (
        dict(zip(actual["tx_epoch"].to_pylist(), actual["tx_time"].to_pylist()))
        == expected
    )


def test_message_validation_uses_first_matching_rule(spark):
    expected = {
        **dict.fromkeys(
            [None, "", "[]", "null", '{"userWallet": "w"', '{"userWallet": "w"}{}'],
            "malformed",
        ),
        **dict.fromkeys(
            ["{}", '{"userWallet": 5, "timestamp": 5}', '{"userwallet": "w"}'],
            "no_wallet",
        ),
        **{
            f'{{"userWallet": "w", "timestamp": {t}}}': "bad_time"
            for t in ("null", '"5"', 5.0, -1, 10**10, "1e3")
        },
        '{"userWallet":"a","timestamp":5.0,"x":1,"x":2}': "bad_time",
        '{"userWallet":"a","timestamp":5,"x":1,"x":2}': "accepted",
        **{
            f'{{"userWallet": "", "timestamp": {t}, "actionData": 1}}': "accepted"
            for t in (0, 9999999999)
        },
    }
    messages_df = spark.createDataFrame(
        make_arrow_table(FEED_MESSAGES, [{"body": body} for body in expected])
    )
    assert (
        dict(validate_messages(messages_df).select("body", "verdict").collect())
        == expected
    )
