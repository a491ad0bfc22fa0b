"""Test reading JSON export files, whole and in chunks. The malformed files are synthetic."""

import gzip
import json
import random
from collections import Counter

import pytest

from tests.made_up import make_arrow_table
from tests.sessions import create_session_with_settings
from walletlens import InvalidExportError, limits, load_export
from walletlens.domain import TRANSACTION_COLUMNS
from walletlens.operators.large_files import assign_record_numbers, parse_bodies
from walletlens.sources.exports import parse_export
from walletlens.sources.tables import EXPORT_FILES

# Strings and nested values that could be mistaken for record boundaries.
RECORDS = [
    {
        "userWallet": 'a"},{"b',
        "timestamp": 1,
        "list": [{"x": 1}, {"y": [2, {}]}],
        "actionData": {"amount": "12"},
    },
    {"userWallet": "ends in \\", "actionData": [1, {"amount": 2}]},
    {"userWallet": '}}]\\"},[{Ω😀', "actionData": "},{"},
    {},
]


def generate_malformed_bodies(count):
    rng = random.Random(1)
    for i in range(count):
        body = json.dumps(RECORDS, indent=[None, 1][i % 2], ensure_ascii=False)
        if i % 3 == 0:
            body = body.replace('"timestamp"', '"list"')
        offset = rng.randrange(len(body) + 1)
        delete_count = rng.choice([0, 0, 1, 1, 30])
        yield body[:offset] + rng.choice(["", *'{}[]",:\\ 0x\t']) + body[
            offset + delete_count :
        ]
    yield from [
        "[{},]",
        "[,{}]",
        "[{},,{}]",
        "[{},{}]}",
        "[{}],[{}]",
        '{"a":{},"b":{}}',
        "[" + " " * 99 + "]",
    ]
    yield '[{"userWallet":"a"}],[{"end_of_document":1}]'


def expected_rows(file_name, body):
    try:
        records = json.loads(body)
    except ValueError:
        records = None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return [(file_name, "invalid", None)]
    wallets = [record.get("userWallet") for record in records]
    return [(file_name, "ok", w if isinstance(w, str) else None) for w in wallets] or [
        (file_name, "empty", None)
    ]


def assert_matches_stdlib_json(parsed_df, bodies):
    actual = Counter(
        (name.split("/")[-1], *rest)
        for name, *rest in parsed_df.select(parsed_df.columns[:3]).collect()
    )
    assert actual == Counter(
        row for name, body in bodies.items() for row in expected_rows(name, body)
    )


@pytest.mark.parametrize("piece_bytes", [1, 60, 10**6])
def test_body_is_valid_iff_array_of_objects(spark, piece_bytes):
    session = create_session_with_settings(spark, {limits.PIECE_BYTES.key: piece_bytes})
    bodies = {str(i): body for i, body in enumerate(generate_malformed_bodies(1500))}
    files = make_arrow_table(
        EXPORT_FILES,
        [{"file_name": name, "body": body} for name, body in bodies.items()],
    )
    assert_matches_stdlib_json(parse_bodies(session.createDataFrame(files)), bodies)


@pytest.mark.parametrize(("piece_bytes", "split_bytes"), [(1, 97), (50, 211)])
def test_large_files_are_read_in_splits(spark, tmp_path, piece_bytes, split_bytes):
    settings = {
        limits.PIECE_BYTES.key: piece_bytes,
        "spark.sql.files.maxPartitionBytes": split_bytes,
    }
    session = create_session_with_settings(
        spark, {**settings, "spark.sql.files.maxPartitionNum": 4}
    )
    bodies = {
        f"{i}.json": body
        for i, body in enumerate(
            [json.dumps(RECORDS * 40), *generate_malformed_bodies(40)]
        )
    }
    for name, body in bodies.items():
        (tmp_path / name).write_text(body, encoding="utf-8")
    assert_matches_stdlib_json(parse_export(session, str(tmp_path)), bodies)


@pytest.mark.parametrize("piece_bytes", [40, 10**6])
def test_duplicate_json_key_does_not_affect_other_records(spark, piece_bytes):
    records = (
        '{"timestamp":1700000000.0,"actionData":{"amount":null,"assetSymbol":5.0}}'
    )
    records += ',{"timestamp":7},{"actionData":1}'
    bodies = {"plain": f"[{records}]", "repeated": f'[{records},{{"x":1,"x":2}}]'}
    files = make_arrow_table(
        EXPORT_FILES,
        [{"file_name": name, "body": body} for name, body in bodies.items()],
    )
    parsed_df = parse_bodies(
        create_session_with_settings(
            spark, {limits.PIECE_BYTES.key: piece_bytes}
        ).createDataFrame(files)
    )
    rows = (
        assign_record_numbers(parsed_df)
        .orderBy("file_name", "record_no")
        .drop("file_name")
        .collect()
    )
    assert len(rows) == 7 and rows[:3] == rows[3:6]
    assert [row.tx_time is None for row in rows[:2]] == [True, False]


@pytest.mark.parametrize("piece_bytes", [50, 10**6])
def test_statuses_and_record_numbers_are_independent_of_chunk_size(
    spark, tmp_path, piece_bytes
):
    body = json.dumps(
        [{**RECORDS[i % 4], "txHash": str(i)} for i in range(60)]
    ).encode()
    (tmp_path / "deep" / "er").mkdir(parents=True)
    files = {
        "plain.json": (body, "ok"),
        "packed.json.gz": (gzip.compress(body), "ok"),
        "cut.json.gz": (gzip.compress(body)[:-40], "invalid"),
        "fake.json.gz": (body, "invalid"),
        "_part.json": (body, "skipped"),
        "deep/er/.hidden.json": (body, "skipped"),
    }
    for name, (content, _) in {**files, "_SUCCESS": (b"", None)}.items():
        (tmp_path / name).write_bytes(content)
    settings = {
        limits.PIECE_BYTES.key: piece_bytes,
        "spark.sql.files.maxPartitionBytes": 1500,
    }
    parsed_df = parse_export(
        create_session_with_settings(spark, settings), str(tmp_path)
    )
    statuses = {
        (name.split(f"{tmp_path.name}/")[1], status)
        for name, status, *_ in parsed_df.collect()
    }
    assert statuses == {(name, status) for name, (_, status) in files.items()}
    record_counts = Counter(
        (row.record_no, row.tx_hash)
        for row in assign_record_numbers(parsed_df).collect()
    )
    assert record_counts == {(i, str(i)): 2 for i in range(60)}


@pytest.fixture
def paths(tmp_path):
    export_dir = tmp_path / "exports"
    (export_dir / "nested").mkdir(parents=True)
    bodies = {
        "one line.json": json.dumps(RECORDS),
        "nested/indented.json": json.dumps(RECORDS, indent=2),
    }
    for name, body in {
        **bodies,
        "cut.json": '[{"userWallet": "lost"}, {',
        "blank.json": "",
        "none.json": "[]",
    }.items():
        (export_dir / name).write_text(body)
    return [str(export_dir), str(tmp_path / "absent.json")]


def test_rejected_files_are_reported_by_name_and_excluded(
    spark, paths, tmp_path, caplog
):
    export = load_export(spark, paths, report_dir=str(tmp_path / "out"))
    written_df = spark.read.csv(str(tmp_path / "out" / "rejected_files"), header=True)
    expected = {
        "absent.json": "missing",
        "blank.json": "invalid",
        "cut.json": "invalid",
    }
    for report_df in (export.rejected_files, written_df):
        assert {
            name.split("/")[-1]: status for name, status in report_df.collect()
        } == expected
    assert all(name in caplog.text for name in expected)
    assert export.transactions.count() == 2 * len(RECORDS)


def test_strict_load_raises_on_invalid_file(spark, paths):
    with pytest.raises(InvalidExportError, match=r"cut\.json \(invalid\)"):
        load_export(spark, paths, strict=True)


def test_load_without_valid_files_returns_empty_df_with_all_columns(spark, paths):
    transactions_df = load_export(spark, paths[1]).transactions
    assert transactions_df.columns == ["file_name", *TRANSACTION_COLUMNS]
    assert transactions_df.isEmpty()
