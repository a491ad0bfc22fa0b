"""Stored tables change in whole steps, and take a repeated write once."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_table, run_sql
from tests.made_up import (
    DAY,
    append_parquet_file,
    make_arrow_table,
    make_log_rows,
    make_payload,
    transactions,
    write_tables,
)
from tests.sessions import create_session_with_settings
from walletlens import wallet_table
from walletlens.operators.corrections import CorrectedLog
from walletlens.operators.frames import create_small_df
from walletlens.operators.transactions import normalize_log
from walletlens.plans import upkeep, upkeep_sql
from walletlens.sources.daily_log import DailyLog
from walletlens.sources.deliveries import discover_new_batches
from walletlens.sources.merges import publish_scores, refresh_wallets
from walletlens.sources.score_csv import write_csv
from walletlens.sources.stored import AppendTable, KeyedTable
from walletlens.sources.tables import FEED_MESSAGES, TX_CORRECTIONS, WALLET_TXS
from walletlens.sources.wallet_state import WalletStore
from walletlens.workspace import materialize_and_count

SCHEMA = "name STRING, value INT"


def frame(spark, **values):
    return create_small_df(spark, values.items(), SCHEMA).coalesce(1)


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_upserts_and_deletes_apply_in_order(any_spark, tmp_path):
    table = KeyedTable(any_spark, str(tmp_path), ["name"])
    table.merge(frame(any_spark, a=1, b=1, c=1))
    table.merge(
        frame(any_spark, a=2, d=2), deletes=frame(any_spark, a=0, b=0, unknown=0)
    )
    assert read_sorted_rows(table) == [("a", 2), ("c", 1), ("d", 2)]
    table.merge(frame(any_spark, b=3), deletes=frame(any_spark, d=0), label="third")
    table.merge(frame(any_spark, b=4))
    table.merge(frame(any_spark, b=3), label="third")
    assert read_sorted_rows(KeyedTable(any_spark, str(tmp_path), ["name"])) == [
        ("a", 2),
        ("b", 4),
        ("c", 1),
    ]


def test_changes_are_folded_into_a_snapshot(tight_spark, tmp_path):
    table = KeyedTable(tight_spark, str(tmp_path), ["name"])
    for value in range(3):
        table.merge(frame(tight_spark, a=value))
    assert len(table.read().inputFiles()) == 1
    assert read_sorted_rows(table) == [("a", 2)]


def test_small_changes_are_rolled_up_without_rewriting_a_large_table(
    tight_spark, tmp_path
):
    table = KeyedTable(tight_spark, str(tmp_path), ["name"])
    table.replace(
        tight_spark.range(0, 20_000, 1, 1).selectExpr(
            "string(id) AS name", "0 AS value"
        )
    )
    for value in range(1, 5):
        table.merge(
            frame(tight_spark, a=value), deletes=frame(tight_spark, **{str(value): 0})
        )
    reopened = KeyedTable(tight_spark, str(tmp_path), ["name"])
    assert len(list(tmp_path.glob("*.snapshot.*"))) == 1
    assert len({name.split("/")[-2] for name in reopened.read().inputFiles()}) == 2
    assert read_sorted_rows(reopened) == sorted(
        [("a", 4), *((str(n), 0) for n in range(20_000) if not 1 <= n <= 4)]
    )


def test_appends_are_rolled_up_and_keep_their_labels(tight_spark, tmp_path):
    for value in [*range(5), 0]:
        AppendTable(tight_spark, str(tmp_path)).append(
            frame(tight_spark, a=value), f"batch-{value}"
        )
    table = AppendTable(tight_spark, str(tmp_path))
    assert len({name.split("/")[-2] for name in table.read().inputFiles()}) == 2
    assert read_sorted_rows(table) == [("a", value) for value in range(5)]
    assert table.written_as("batch-1").collect() == [("a", 1)]


def test_one_key_is_read_from_a_small_part_of_the_table(spark, tmp_path):
    rows = spark.range(600_000).selectExpr("string(id) AS name", "int(id) AS value")
    KeyedTable(spark, str(tmp_path), ["name"], found_by="name").replace(rows)
    session = create_session_with_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    )
    found = KeyedTable(session, str(tmp_path), ["name"], found_by="name").read(
        materialize_and_count(frame(session, **{"77": 0}))
    )
    assert found.collect() == [("77", 77)]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 600_000 / 10


def test_a_failed_rerun_leaves_the_earlier_csv_in_place(spark, tmp_path):
    write_csv(frame(spark, a=1), str(tmp_path), "report")
    with pytest.raises(PySparkException):
        write_csv(
            spark.range(4).selectExpr("IF(id = 3, raise_error('stop'), id) AS id"),
            str(tmp_path),
            "report",
        )
    assert spark.read.csv(str(tmp_path / "report"), header=True).collect() == [
        ("a", "1")
    ]


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"])
    table.replace(frame(spark, a=1))
    failing = spark.range(4).selectExpr(
        "string(id) AS name", "IF(id = 3, raise_error('stop'), 2) AS value"
    )
    with pytest.raises(PySparkException):
        table.merge(failing, deletes=frame(spark, a=0), label="next")
    assert read_sorted_rows(table) == [("a", 1)]
    table.merge(frame(spark, b=2), label="next")
    assert read_sorted_rows(table) == [("a", 1), ("b", 2)]


def test_files_without_a_success_marker_do_not_count(spark, tmp_path):
    AppendTable(spark, str(tmp_path)).append(frame(spark, a=1), "first")
    # As if the writer had been stopped just before its last step.
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert read_sorted_rows(table) == []
    for _ in range(2):
        table.append(frame(spark, a=1), "first")
    assert read_sorted_rows(table) == [("a", 1)]


def test_a_label_cannot_escape_the_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path)).append(frame(spark, a=1), "../other")


def test_late_rows_join_their_own_day(spark, tmp_path):
    log = DailyLog(spark, str(tmp_path))
    log.load(transactions(spark, ("a", 0, "deposit"), ("a", DAY, "deposit")), "first")
    log.load(
        transactions(spark, ("b", 5, "deposit"), (None, None, "deposit")), "second"
    )
    assert sorted(map(tuple, log.summary().collect())) == [
        ("1970-01-01", 2, 2, 2),
        ("1970-01-02", 1, 1, 1),
        ("unknown", 1, 0, 1),
    ]
    assert len(list(tmp_path.glob("*/tx_day=1970-01-01/*.parquet"))) == 2


def test_wallet_batches_count_once_and_in_any_order(spark, tmp_path):
    early = [("a", DAY, "borrow", make_payload(4, 1, "ETH")), ("b", 0, "deposit")]
    late = [
        ("a", 9 * DAY, "borrow", make_payload(2, 1, "ETH")),
        ("a", 5 * DAY, "repay", make_payload(3, 1, None)),
    ]
    store = WalletStore(spark, str(tmp_path))
    as_of = datetime(1970, 2, 1)
    for rows, name in ((late, "late"), (early, "early"), (late, "late")):
        store.add(transactions(spark, *rows), name)
    expected = wallet_table(transactions(spark, *early, *late), as_of)
    assert_same_table(store.wallet_table(as_of).toArrow(), expected.toArrow())


def test_a_refresh_moves_a_record_and_can_be_repeated(spark, tmp_path):
    log = spark.createDataFrame(
        make_arrow_table(
            WALLET_TXS, make_log_rows(("a", 0, "deposit"), ("c", 0, "deposit"))
        )
    )
    move = {
        **make_log_rows(("b", DAY, "borrow"))[0],
        "correction_id": 1,
        "change_kind": "upsert",
    }
    corrected = CorrectedLog.of(
        log, spark.createDataFrame(make_arrow_table(TX_CORRECTIONS, [move]))
    )
    table = KeyedTable(spark, str(tmp_path), ["user_wallet"])
    as_of = datetime(1970, 2, 1)
    table.replace(wallet_table(normalize_log(log), as_of))
    expected = wallet_table(
        transactions(spark, ("b", DAY, "borrow"), ("c", 0, "deposit")), as_of
    ).toArrow()
    for _ in range(2):
        touched = refresh_wallets(table, corrected, as_of)
        assert {row.user_wallet for row in touched.frame.collect()} == {"a", "b"}
        assert_same_table(table.read().toArrow(), expected)


def test_publishing_leaves_exactly_the_new_scores(spark, tmp_path):
    schema = "user_wallet STRING, credit_score INT, cluster INT"
    old = [("dropped", 1, 0), ("moved", 2, 0), ("relabelled", 3, 0), ("same", 4, 0)]
    new = [("added", 5, 0), ("moved", 9, 0), ("relabelled", 3, 1), ("same", 4, 0)]
    table = KeyedTable(spark, str(tmp_path), ["user_wallet"])
    table.replace(create_small_df(spark, old, schema))
    changes = publish_scores(table, create_small_df(spark, new, schema)).orderBy(
        "user_wallet"
    )
    assert [row.outcome for row in changes.collect()] == [
        "inserted",
        "deleted",
        "updated",
        "unchanged",
        "unchanged",
    ]
    assert read_sorted_rows(table) == new


@pytest.mark.parametrize(
    ("job", "sql", "source"),
    [
        (upkeep.daily_log_store, upkeep_sql.DAILY_LOG_STORE, WALLET_TXS),
        (
            upkeep.incremental_feature_merge,
            upkeep_sql.INCREMENTAL_FEATURE_MERGE,
            FEED_MESSAGES,
        ),
    ],
    ids=["log", "feed"],
)
def test_a_rerun_loads_just_what_has_arrived_since(spark, tmp_path, job, sql, source):
    def arrivals(*days):
        body = '{"userWallet": "a", "txHash": "h", "timestamp": 5}'
        row = {**make_log_rows(("a", 5, "deposit"))[0], "body": body}
        return [
            {**row, "message_id": day, "received_at": datetime(2024, 1, day)}
            for day in days
        ]

    data = write_tables(tmp_path / "data", **{source.name: arrivals(1, 3, 4)})
    output = str(tmp_path / "out")
    job(spark, data, output, cut_off=date(2024, 1, 3))
    earlier_repeated_and_later = arrivals(2, 3, 5, 9)
    tied = {**arrivals(4)[0], "message_id": 40}
    append_parquet_file(tmp_path / "data", source, [*earlier_repeated_and_later, tied])
    for cut_off in (date(2024, 1, 2), date(2024, 1, 7)):
        assert_same_table(
            job(spark, data, output, cut_off=cut_off).toArrow(), run_sql(sql, data)
        )


def test_a_stopped_load_is_finished_with_its_own_files_and_cut_off(spark, tmp_path):
    def rows(*days):
        return [
            {"record_id": day, "received_at": datetime(2024, 1, day)} for day in days
        ]

    def pending(loaded, day):
        deliveries = discover_new_batches(
            WALLET_TXS.read(spark, data),
            str(tmp_path / "files"),
            loaded,
            [date(2024, 1, day)],
        )
        return {
            name: sorted(row.record_id for row in own.collect())
            for own, name in deliveries
        }

    data = write_tables(tmp_path / "data", wallet_txs=rows(1, 3, 5))
    first = pending([], 3)
    append_parquet_file(tmp_path / "data", WALLET_TXS, rows(2, 9))
    assert [*first.values(), *pending([min(first)], 6).values()] == [
        [1],
        [3, 5],
        [3, 5],
        [2],
        [9],
    ]

    loaded, other = sorted((tmp_path / "data" / "wallet_txs.parquet").iterdir())
    loaded.write_bytes(other.read_bytes())
    with pytest.raises(ValueError, match="has changed"):
        pending([], 3)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upkeep.apply_tx_corrections, "corrected_log"),
        (upkeep.corrected_feature_refresh, "wallets"),
        (upkeep.score_table_upsert, "scores"),
    ],
)
def test_a_rerun_with_more_corrections_writes_no_second_base(
    spark, tmp_path, job, table
):
    def deletion(record):
        return [{"correction_id": record, "record_id": record, "change_kind": "delete"}]

    log = make_log_rows(("a", 0, "deposit"), ("b", 0, "deposit"), ("c", 0, "deposit"))
    data = write_tables(tmp_path / "data", wallet_txs=log, tx_corrections=deletion(0))
    output = tmp_path / "out"
    job(spark, data, str(output))
    append_parquet_file(tmp_path / "data", TX_CORRECTIONS, deletion(1))
    assert_same_table(
        job(spark, data, str(output)).toArrow(),
        run_sql(getattr(upkeep_sql, job.__name__.upper()), data),
    )
    assert [
        ".changes." in commit.name for commit in sorted((output / table).iterdir())
    ] == [False, True, True]


def test_a_new_base_shows_only_together_with_its_changes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"])
    table.merge(
        frame(spark), frame(spark, a=0), table.rebase(frame(spark, a=1, b=1), "first")
    )
    second = table.rebase(frame(spark, a=1, b=1, c=1), "second")
    assert read_sorted_rows(table) == [("b", 1)]
    table.merge(frame(spark), frame(spark, a=0), second)
    assert read_sorted_rows(table) == [("b", 1), ("c", 1)]
