"""Tests that streaming results match batch results despite out-of-order, incremental input and a mid-batch restart."""

import json
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import made_up
from tests.comparing import assert_same_table, run_sql
from tests.sessions import create_session_with_settings
from walletlens import limits
from walletlens.plans import streams, streams_sql
from walletlens.plans.inputs import AS_OF
from walletlens.sources.stored import AppendTable
from walletlens.sources.tables import EXPORT_FILES, FEED_MESSAGES, WALLET_TXS
from walletlens.streaming.ingest import watch_exports
from walletlens.streaming.wallets import build_live_features_job

SOURCES = {
    streams.stream_feed_ingest: FEED_MESSAGES,
    streams.stream_file_arrivals: EXPORT_FILES,
    streams.stream_wallet_features: WALLET_TXS,
    streams.stream_frozen_scores: WALLET_TXS,
    streams.stream_hourly_volume: WALLET_TXS,
    streams.stream_liquidation_alerts: WALLET_TXS,
    streams.stream_wallet_sessions: WALLET_TXS,
}


def remove_last_commit(output):
    """Delete the last checkpoint commit to simulate a failure after the sink write but before Spark commits."""
    (commits_dir,) = output.glob("*/progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def run_in_parts(spark, job, data, output):
    session = create_session_with_settings(
        spark, {limits.BATCH_BYTES.key: 1, limits.TABLE_CHANGE_SETS.key: 2}
    )
    source = SOURCES[job]
    tables = made_up.make_edge_case_tables()
    rows = tables[source.name]
    initial_rows = rows[::4]
    remaining_rows = [row for index, row in enumerate(rows) if index % 4]
    if job is streams.stream_frozen_scores:
        # The score bands are fitted on the initial rows, so these must include the entire training snapshot.
        rows = sorted(
            rows,
            key=lambda row: (row["tx_epoch"] or 0)
            > made_up.NEW_YEAR - 90 * made_up.DAY,
        )
        initial_rows = rows[:-200]
        remaining_rows = rows[-200:]
    made_up.write_tables(data, **{**tables, source.name: initial_rows})
    made_up.append_parquet_file(data, source, remaining_rows[0::3])
    job(session, str(data), str(output))
    remove_last_commit(output)
    made_up.append_parquet_file(data, source, remaining_rows[1::3])
    made_up.append_parquet_file(data, source, remaining_rows[2::3])
    return job(session, str(data), str(output)).toArrow(), data, output


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            job: pool.submit(
                run_in_parts,
                spark,
                job,
                *map(tmp_path_factory.mktemp, ("data", "output")),
            )
            for job in SOURCES
        }


@pytest.mark.parametrize("job", SOURCES)
def test_resumed_stream_processes_rows_exactly_once(resumed, job):
    actual, data_dir, _ = resumed[job].result()
    assert_same_table(
        actual, run_sql(getattr(streams_sql, job.__name__.upper()), str(data_dir))
    )


def test_live_scoring_resumes_with_same_model_and_deduplicates_messages(
    spark, tmp_path
):
    def make_message(message_id, wallet):
        body = json.dumps({"userWallet": wallet, "timestamp": 0, "action": "deposit"})
        return {"message_id": message_id, "received_at": AS_OF, "body": body}

    log_rows = made_up.make_log_rows(*((f"w{n}", 0, "deposit") for n in range(5)))
    data_dir = made_up.write_tables(
        tmp_path / "data",
        wallet_txs=log_rows,
        feed_messages=[make_message(1, "w0"), make_message(2, None)],
    )
    output_dir = tmp_path / "output"
    streams.stream_live_scoring(spark, data_dir, str(output_dir), cut_offs=())
    remove_last_commit(output_dir)
    made_up.append_parquet_file(
        tmp_path / "data",
        WALLET_TXS,
        made_up.make_log_rows(("not in the model", 0, "borrow")),
    )
    made_up.append_parquet_file(
        tmp_path / "data",
        FEED_MESSAGES,
        [make_message(1, "w0"), make_message(3, "w0"), make_message(4, "new")],
    )
    rows = streams.stream_live_scoring(
        spark, data_dir, str(output_dir), cut_offs=()
    ).collect()
    unchanged_rows = [(f"w{n}", 0, 500) for n in range(1, 5)]
    assert sorted(row[:3] for row in rows) == [
        ("new", 1, None),
        ("w0", 2, 500),
        *unchanged_rows,
    ]
    quarantined_df = AppendTable(spark, f"{output_dir}/live_scoring/quarantine").read()
    assert [row.verdict for row in quarantined_df.collect()] == ["no_wallet"]


def test_quarantine_preserves_raw_body(spark, resumed):
    _, _, output_dir = resumed[streams.stream_feed_ingest].result()
    quarantined_df = AppendTable(
        spark, str(output_dir / "feed_ingest" / "quarantine")
    ).read()
    verdicts = dict(quarantined_df.select("body", "verdict").collect())
    assert (verdicts['{"a":'], verdicts["{}"]) == ("malformed", "no_wallet")


def test_empty_input_dir_produces_empty_table(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    log_stream = spark.readStream.schema(WALLET_TXS.schema).parquet(str(input_dir))
    for job in (
        watch_exports(spark, str(input_dir), str(tmp_path / "a")),
        build_live_features_job(log_stream, str(tmp_path / "b"), AS_OF),
    ):
        result_df = job.catch_up()
        assert result_df.isEmpty() and "liquidation_ratio" in result_df.columns


@pytest.mark.parametrize("piece_bytes", [20, 10**6])
def test_running_stream_ingests_new_files(spark, tmp_path, piece_bytes):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    export = json.dumps([{"userWallet": "w", "txHash": "h"}] * 2)
    job = watch_exports(
        create_session_with_settings(spark, {limits.PIECE_BYTES.key: piece_bytes}),
        str(input_dir),
        str(output_dir),
    )
    query = job.start(every="100 milliseconds")
    try:
        # Two files are deliberately malformed, and the last has a much older modification time than the others.
        for name, body in {
            "[1].json": export,
            "blank.json": "",
            "cut.json": export[:-1],
            "last.json": export,
        }.items():
            (tmp_path / name).write_text(body)
            if name == "last.json":
                os.utime(tmp_path / name, (made_up.NEW_YEAR, made_up.NEW_YEAR))
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert tuple(job.result().first())[:3] == ("w", 2, 4)
    rejected_files = (
        AppendTable(spark, str(output_dir / "rejected_files")).read().collect()
    )
    assert sorted((name.split("/")[-1], status) for name, status in rejected_files) == [
        ("blank.json", "invalid"),
        ("cut.json", "invalid"),
    ]
