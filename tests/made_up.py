"""Test data generators. All wallets, hashes and malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import ACTIONS
from walletlens.functions.times import unix_seconds
from walletlens.operators.frames import create_small_df
from walletlens.operators.transactions import normalize_log
from walletlens.sources.tables import INPUT_TABLES, WALLET_TXS, InputTable

DAY = 86400
NEW_YEAR = unix_seconds(datetime(2024, 1, 1))

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_WALLETS = [
    "",
    " ",
    " 0xa",
    "0xa ",
    "0xA",
    "0xa",
    'a,"b"',
    "a\\",
    "#a",
    "a\nb",
    "a\r\nb",
    "null",
    "￮",
    "😀",
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def make_arrow_table(table: InputTable, rows: Sequence[dict]) -> pa.Table:
    fields = (field.split() for field in table.schema.split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in fields),
    )


def append_parquet_file(
    data_dir: Path, table: InputTable, rows: Sequence[dict]
) -> None:
    """Append ``rows`` as a new Parquet file to a table under ``data_dir``."""
    path = Path(table.path(str(data_dir)))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write rows by table name to ``data_dir`` and return its path. Unspecified input tables are written empty."""
    for table in INPUT_TABLES:
        append_parquet_file(data_dir, table, rows_by_table.get(table.name, ()))
    return str(data_dir)


def make_payload(amount: object = 1, price: object = 1, symbol: object = "USD") -> str:
    return json.dumps({"amount": amount, "assetPriceUSD": price, "assetSymbol": symbol})


def make_log_rows(*rows: tuple) -> list[dict]:
    """Build log rows with sequential IDs from ``(wallet, epoch_seconds, action[, payload[, tx_hash]])`` tuples."""
    columns = ("user_wallet", "tx_epoch", "action_name", "action_data", "tx_hash")
    defaults = {"action_data": make_payload(), "received_at": datetime(2024, 1, 1)}
    return [
        {
            "record_id": record_id,
            "tx_hash": f"h{record_id}",
            **defaults,
            **dict(zip(columns, row)),
        }
        for record_id, row in enumerate(rows)
    ]


def transactions(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Return the output of `make_log_rows` as a normalized, typed DataFrame."""
    return normalize_log(
        spark.createDataFrame(make_arrow_table(WALLET_TXS, make_log_rows(*rows)))
    )


def make_wallet_vectors_df(
    spark: SparkSession, vectors: Sequence[Sequence[float]]
) -> DataFrame:
    """Build one ``(user_wallet, vector)`` row per vector, with wallet IDs that sort in input order."""
    rows = [(f"w{i:05d}", vector) for i, vector in enumerate(vectors)]
    return create_small_df(
        spark, rows, "user_wallet STRING, vector ARRAY<DOUBLE>"
    ).coalesce(2)


class _RecordGenerator:
    """Generate records with assorted data quality issues and timestamps clustered at window and period boundaries.

    Amounts are integers and prices are multiples of 0.25, so floating-point sums are exact in any order.
    """

    _MOMENTS = [
        (2023, 2, 1),
        (2023, 4, 1, 15),
        (2023, 7, 1),
        (2023, 7, 15),
        (2023, 10, 1),
        (2023, 10, 1, 2),
    ]
    _MOMENTS += [
        (2023, 10, 13),
        (2023, 12, 12),
        (2023, 12, 30),
        (2024, 1, 1),
        (2024, 1, 11),
    ]
    _OFFSETS = [
        0,
        0,
        -1,
        1,
        1800,
        1801,
        -1800,
        3599,
        3600,
        -3599,
        7 * DAY,
        7 * DAY + 1,
        -7 * DAY,
    ]
    _NUMBERS = [
        None,
        "abc",
        "NaN",
        "1d",
        "0x1f4",
        " 12 ",
        "1.2E+03",
        "+5",
        "-3",
        0,
        "",
        "1,000",
        [1],
        True,
        ".5",
    ]
    _SYMBOLS = [None, "", "usd", " USD", "NEW", 7, ["x"]]
    _PAYLOADS = [
        None,
        5,
        "text",
        '{"amount":"9"}',
        [],
        [{"amount": "9"}],
        {},
        {"debt": {"amount": "9"}},
    ]

    def __init__(self, seed: int, prefix: str) -> None:
        self.random = random.Random(seed)
        self.wallets = [
            None,
            *EDGE_CASE_WALLETS,
            *(f"0x{prefix}{i:039x}" for i in range(24)),
        ]

    def _either(
        self, default: object, alternatives: Sequence[object], probability: float = 0.08
    ) -> object:
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def record(self) -> dict:
        choice = self.random.choice
        boundary = unix_seconds(datetime(*choice(self._MOMENTS))) + choice(
            self._OFFSETS
        )
        payload = {
            "amount": self._either(
                str(self.random.randrange(1, 50) * choice([1, 10**3, 10**9])),
                self._NUMBERS,
            ),
            "assetPriceUSD": self._either(
                self.random.randrange(1, 9) / 4, self._NUMBERS, 0.15
            ),
            "assetSymbol": self._either(
                choice(["USD", "USD", "GLDΩ", "ETH"]), self._SYMBOLS
            ),
            "memo": 'a "quoted" } ] \\ text 😀',
        }
        payload.pop(self._either("memo", list(payload), 0.15))
        return {
            "userWallet": self._either(choice(self.wallets), ["0x" + "f" * 40], 1 / 3),
            "txHash": self._either(f"h{self.random.randrange(300)}", [None]),
            "timestamp": self._either(
                choice([boundary, NEW_YEAR - self.random.randrange(365 * DAY)]),
                [None, 10**13],
            ),
            "action": self._either(
                choice([*ACTIONS, "borrow"]),
                [None, "Borrow", "repay ", "flashloan", ""],
            ),
            "actionData": self._either(payload, self._PAYLOADS),
        }

    def quiet_records(self, prefix: str, num_wallets: int) -> list[dict]:
        """Generate two records for each low-activity wallet. Many of the wallets have identical histories."""
        return [
            {
                "userWallet": f"{prefix}{i}",
                "txHash": "h0",
                "timestamp": NEW_YEAR - (i % 7 * 9 + i % 2 * 250) * DAY,
                "action": action,
                "actionData": {
                    "amount": ["1e3", 1000, 7][i % 3],
                    "assetPriceUSD": 1,
                    "assetSymbol": "USD",
                },
            }
            for i in range(num_wallets)
            for action in ("deposit", "borrow")
        ]


def _to_log_row(record: dict, record_id: int, rng: random.Random) -> dict:
    payload = json.dumps(record["actionData"], ensure_ascii=False)
    tx_epoch = record["timestamp"]
    base_epoch = (
        tx_epoch if tx_epoch is not None and 0 < tx_epoch < 2 * NEW_YEAR else NEW_YEAR
    )
    return {
        "record_id": record_id,
        "user_wallet": record["userWallet"],
        "tx_hash": record["txHash"],
        "tx_epoch": tx_epoch,
        "action_name": record["action"],
        "action_data": (
            rng.choice([None, "", payload[:-1], f"{payload} x"])
            if rng.random() < 0.03
            else payload
        ),
        "received_at": datetime(1970, 1, 1)
        + timedelta(seconds=base_epoch + rng.choice([5, 3600, 3600.5, 20 * DAY])),
    }


def _make_edge_case_log(rng: random.Random) -> list[dict]:
    generator = _RecordGenerator(1, "a")
    records = [generator.record() for _ in range(700)] + generator.quiet_records(
        "quiet", 60
    )
    for wallet, event_time in (
        ("ancient", datetime.min),
        ("ancient", datetime.max),
        ("untimed", None),
    ):
        epoch = event_time and unix_seconds(event_time)
        records.append(
            {
                **generator.record(),
                "userWallet": wallet,
                "timestamp": epoch,
                "action": "redeemunderlying",
            }
        )
    log = [_to_log_row(record, i, rng) for i, record in enumerate(records)]
    log += rng.sample(log, 30) + 40 * log[:1]
    log += [{**row, "record_id": 5000 + i} for i, row in enumerate(rng.sample(log, 20))]
    rng.shuffle(log)
    return log


def _make_edge_case_files() -> list[dict]:
    generator = _RecordGenerator(2, "b")
    bodies = [
        json.dumps([generator.record() for _ in range(40)], indent=indent)
        for indent in (None, 2, None, 1)
    ]
    bodies.append(json.dumps(generator.quiet_records("calm", 30)))
    bodies += [
        bodies[0],
        '[{}, {"userWallet": 5, "timestamp": "7"}, {"userWallet": "0xa", "timestamp": 7.0}]',
    ]
    bodies += [
        None,
        "",
        " ",
        "[]",
        " [ ] ",
        "{}",
        "<html>",
        "null",
        "[{}, 1]",
        "[null]",
        "[{}] x",
        bodies[0][:-9],
    ]
    return [
        {"file_name": f"export-{i}.json", "body": body} for i, body in enumerate(bodies)
    ]


def _make_edge_case_feed(rng: random.Random) -> list[dict]:
    generator = _RecordGenerator(3, "a")
    records = [generator.record() for _ in range(120)] + generator.quiet_records(
        "fresh", 3
    )
    records += [
        {"userWallet": "0xa", "timestamp": t}
        for t in (0, -1, 9999999999, 10**10, "5", 5.0, 10**30)
    ]
    bodies = [
        *map(json.dumps, records),
        json.dumps(records[0]),
        None,
        "",
        "[]",
        "null",
        "{}",
        '{"a":',
        "{}{}",
    ]
    feed = [
        {
            "message_id": message_id,
            "received_at": datetime(2024, 1, rng.randrange(1, 11)),
            "body": body,
        }
        for message_id, body in enumerate(bodies)
    ]
    return feed + rng.sample(feed, 25) + 50 * feed[:1]


def _make_edge_case_corrections(log: Sequence[dict], rng: random.Random) -> list[dict]:
    generator = _RecordGenerator(4, "c")
    deleted_ids = {row["record_id"] for row in log if row["user_wallet"] == "quiet5"}
    changes = [
        (rng.choice([*range(25), *range(9000, 9005)]), rng.random() < 0.3)
        for _ in range(60)
    ]
    corrections = [
        {
            **_to_log_row(generator.record(), record_id, rng),
            "correction_id": i,
            "change_kind": (
                "delete" if is_delete else rng.choice(["upsert", "upsert", "Delete"])
            ),
        }
        for i, (record_id, is_delete) in enumerate(
            [*changes, *((record_id, True) for record_id in deleted_ids)]
        )
    ]
    return rng.sample(corrections, len(corrections)) + corrections[-10:]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small tables with nulls, duplicates, edge-case strings and boundary timestamps.

    The data is skewed: one wallet accounts for about a third of the rows.
    """
    rng = random.Random(0)
    log = _make_edge_case_log(rng)
    segmented_wallets = sorted({row["user_wallet"] for row in log} - {None, "0xA"})
    segments = {
        wallet: rng.choice([9, 9, 9, 0, 0, 4, 4, -1, -7, None])
        for wallet in segmented_wallets
    }
    segments.update({"never transacted": 12, "quiet0": 30})
    assets = [("USD", 2, "stable"), ("GLDΩ", 0, "collateral"), ("ETH", 18, "volatile")]
    return {
        "wallet_txs": log,
        "export_files": _make_edge_case_files(),
        "feed_messages": _make_edge_case_feed(rng),
        "tx_corrections": _make_edge_case_corrections(log, rng),
        "wallet_segments": [
            {"user_wallet": wallet, "segment_no": segment}
            for wallet, segment in segments.items()
        ],
        "reserve_assets": [
            dict(zip(("asset_symbol", "token_decimals", "asset_kind"), row))
            for row in assets
        ],
    }


def make_single_wallet_tables() -> dict[str, list[dict]]:
    """Build tables containing a single wallet whose ID is the empty string."""
    return {
        "wallet_txs": make_log_rows(("", NEW_YEAR - 300 * DAY, "borrow")),
        "export_files": [{"file_name": "export.json", "body": '[{"userWallet": ""}]'}],
        "wallet_segments": [{"user_wallet": "", "segment_no": 3}],
    }
