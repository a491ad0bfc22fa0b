"""Tests for converting cluster labels to scores, score reports and the scoring entry points."""

import csv
import json
from datetime import datetime

import pytest

from tests import made_up
from tests.comparing import assert_same_table
from walletlens import (
    ALGORITHMS,
    MODEL_FEATURES,
    ModelSettings,
    Population,
    ProxyWeights,
    ScoringModel,
    cli,
    credit_scores,
    histogram,
    preview,
    read_scores,
    run_scoring,
    wallet_table,
    write_scores,
)
from walletlens.operators.bands import apply_bands, fit_bands, with_scores
from walletlens.operators.frames import create_small_df

AS_OF = datetime(2024, 1, 11)
SCORE_SCHEMA = "user_wallet STRING, credit_score INT, cluster INT"
LABELS = [(7, 10), (2, 5), (7, 30), (7, 20), (-1, 99), (0, -10), (0, 0)]


def make_labelled_df(spark, labels):
    rows = [(f"w{index:04d}", *label) for index, label in enumerate(labels)]
    return create_small_df(
        spark, rows, "user_wallet STRING, cluster INT, behavior_proxy DOUBLE"
    )


def collect_scores(scores_df):
    return [row.credit_score for row in scores_df.orderBy("user_wallet").collect()]


def read_csv_rows(directory):
    """Return the header and the rows of all CSV part files, read in filename order."""
    header, rows = None, []
    for part_path in sorted(directory.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *part_rows = csv.reader(csv_file)
        rows += part_rows
    return header, rows


@pytest.fixture(scope="module")
def four_wallets(spark):
    rows = [
        (wallet, 0, "deposit", made_up.make_payload(amount))
        for wallet, amount in zip("abcd", (1e9, 1e9, 2e9, 9e9))
    ]
    return wallet_table(made_up.transactions(spark, *rows), AS_OF).checkpoint()


@pytest.mark.parametrize(
    ("band_order", "expected"),
    [
        ("first_seen", [0, 500, 333, 166, 0, 666, 1000]),
        ("proxy_mean", [666, 500, 1000, 833, 0, 0, 333]),
    ],
)
def test_scores_match_hand_computed_values(spark, band_order, expected):
    assert (
        collect_scores(with_scores(make_labelled_df(spark, LABELS), band_order))
        == expected
    )


@pytest.mark.parametrize("bands", [19, 300])
def test_band_boundary_scores_have_no_rounding_error(tight_spark, bands):
    labels = [(bands - band, proxy) for band in range(bands) for proxy in (0.1, 0.7)]
    expected = [
        1000 * (band + offset) // bands for band in range(bands) for offset in (0, 1)
    ]
    assert (
        collect_scores(with_scores(make_labelled_df(tight_spark, labels))) == expected
    )


def test_only_highest_proxy_gets_band_maximum(spark):
    assert collect_scores(
        with_scores(make_labelled_df(spark, [(0, -1e30), (0, 1), (0, 2)]))
    ) == [0, 999, 1000]


def test_new_wallet_scores_are_clipped_to_fitted_bands(spark):
    new_wallets = make_labelled_df(
        spark, [(7, -5), (7, 500), (2, 123), (4, 1), (-1, 1)]
    )
    assert collect_scores(
        apply_bands(new_wallets, fit_bands(make_labelled_df(spark, LABELS)))
    ) == [0, 333, 500, 0, 0]


def test_histogram_keeps_empty_bins_and_counts_max_score_only_in_closed_bin(spark):
    bins = histogram(with_scores(make_labelled_df(spark, LABELS))).toArrow().to_pydict()
    assert bins["score_range"] == [f"{low}-{low + 100}" for low in range(0, 1000, 100)]
    assert bins["num_wallets"] == [2, 1, 0, 1, 0, 1, 1, 0, 0, 0]
    assert bins["num_wallets_closed"] == [2, 1, 0, 1, 0, 1, 1, 0, 0, 1]


def test_csv_round_trips_edge_case_wallets_in_sorted_order(spark, tmp_path):
    wallets = [
        *made_up.EDGE_CASE_WALLETS,
        "\ta",
        "a\rb",
        '"',
        '""',
        "userWallet",
        "﻿a",
        "a\x00b",
    ]
    rows = [(wallet, score, -1) for score, wallet in enumerate(wallets)]
    write_scores(
        create_small_df(spark, [("replaced", 1, 1)], SCORE_SCHEMA), str(tmp_path), "gmm"
    )
    write_scores(create_small_df(spark, rows, SCORE_SCHEMA), str(tmp_path), "gmm")
    header, written_rows = read_csv_rows(tmp_path / "scored_wallets_gmm")
    assert header == ["userWallet", "credit_score", "cluster"]
    assert written_rows == [list(map(str, row)) for row in sorted(rows)]
    assert read_csv_rows(next((tmp_path / "_superseded").iterdir()))[1] == [
        ["replaced", "1", "1"]
    ]
    loaded_df = read_scores(spark, str(tmp_path), "gmm")
    assert sorted(map(tuple, loaded_df.collect())) == sorted(rows)
    assert list(map(tuple, preview(loaded_df).collect())) == sorted(rows)[:5]


@pytest.mark.parametrize("choice", [{"algorithm": "other"}, {"band_order": "other"}])
def test_unknown_option_fails_fast(choice):
    with pytest.raises(ValueError, match="Unknown"):
        credit_scores(None, **choice)


def test_at_least_one_feature_must_exist(four_wallets):
    with pytest.raises(ValueError, match="None of the features"):
        credit_scores(four_wallets, ["flashloan_num_actions"])


def test_features_must_be_numeric(four_wallets):
    with pytest.raises(ValueError, match="not numbers: first_tx_time"):
        credit_scores(four_wallets, ["wallet_age_days", "first_tx_time"])


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_fewer_wallets_than_clusters(four_wallets, algorithm):
    expected = [0, 0, 0, 0] if algorithm == "dbscan" else [166, 166, 500, 833]
    assert (
        collect_scores(
            credit_scores(four_wallets, algorithm=algorithm, num_clusters=10)
        )
        == expected
    )


def test_model_save_and_load_preserves_scores(spark, four_wallets, tmp_path):
    model = ScoringModel.fit(
        Population.of(four_wallets, ["wallet_age_days", "deposit_total_amount_usd"]), 2
    )
    model.save(spark, str(tmp_path))
    loaded = ScoringModel.load(spark, str(tmp_path))
    assert (loaded.scaler, loaded.bands.frame.collect()) == (
        model.scaler,
        model.bands.frame.collect(),
    )
    assert_same_table(
        loaded.score(four_wallets).toArrow(), model.score(four_wallets).toArrow()
    )
    assert collect_scores(loaded.score(four_wallets)) == [0, 0, 500, 750]


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_saved_model_preserves_settings_across_sessions(
    spark, four_wallets, tmp_path, algorithm
):
    settings = ModelSettings(radii=[0.3], min_wallets=2, weights=ProxyWeights(1, 2, -3))
    ScoringModel.fit(
        Population.of(four_wallets), 2, "proxy_mean", algorithm, settings
    ).save(spark, str(tmp_path))
    new_session = spark.newSession()
    wallets_copy = new_session.createDataFrame(four_wallets.toArrow())
    expected = credit_scores(
        four_wallets, MODEL_FEATURES, algorithm, 2, "proxy_mean", settings
    )
    assert_same_table(
        ScoringModel.load(new_session, str(tmp_path)).score(wallets_copy).toArrow(),
        expected.toArrow(),
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"starts": 0},
        {"radii": []},
        {"radii": [0.1, 0]},
        {"weights": ProxyWeights(1, 1, 0)},
    ],
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        ModelSettings(**setting)


def test_cli_imports_files_and_forwards_settings(spark, data_dirs, tmp_path):
    (tmp_path / "export.json").write_text('[{"userWallet": "a"}, {"userWallet": "b"}]')
    cli.main(["import", str(tmp_path / "export.json"), "--output", str(tmp_path)])
    imported = spark.read.parquet(str(tmp_path / "transactions")).select(
        "record_no", "user_wallet"
    )
    assert sorted(imported.collect()) == [(0, "a"), (1, "b")]
    cli.main(
        [
            "job",
            "dbscan_scores",
            data_dirs["lone"],
            "--output",
            str(tmp_path),
            "--min-wallets",
            "1",
        ]
    )
    assert read_csv_rows(tmp_path / "scored_wallets_dbscan")[1] == [["", "500", "0"]]


def test_cli_writes_all_outputs_and_rerun_overwrites_them(spark, tmp_path, capsys):
    records = [
        {
            "userWallet": f"w{n}",
            "txHash": "h",
            "timestamp": n % 3 * made_up.DAY,
            "action": "deposit",
        }
        for n in range(30)
    ]
    (tmp_path / "export.json").write_text(json.dumps(records))
    output_dir = tmp_path / "out"
    cli.main(
        [
            "score",
            str(tmp_path / "export.json"),
            "--output",
            str(output_dir),
            "--as-of",
            "2024-01-11",
        ]
    )
    assert "900-1000" in capsys.readouterr().out
    # The three groups are exactly one radius apart, so DBSCAN merges them into one cluster.
    separate_scores = ["166", "500", "833"]
    merged_scores = ["500"] * 3
    for algorithm, scores in {
        "kmeans": separate_scores,
        "dbscan": merged_scores,
        "gmm": separate_scores,
    }.items():
        _, rows = read_csv_rows(output_dir / f"scored_wallets_{algorithm}")
        assert [row[:2] for row in rows] == sorted(
            [f"w{n}", scores[n % 3]] for n in range(30)
        )
    assert len(read_csv_rows(output_dir / "score_preview")[1]) == 15
    assert [
        int(row[2]) for row in read_csv_rows(output_dir / "score_distribution")[1]
    ] == [0, 10, 0, 0, 0, 10, 0, 0, 10, 0]

    (output_dir / "notes.txt").write_text("not ours")
    rerun = run_scoring(spark, str(tmp_path / "absent.json"), str(output_dir), AS_OF)
    assert all(scores.isEmpty() for scores in rerun.scores.values())
    assert [row[2] for row in read_csv_rows(output_dir / "score_distribution")[1]] == [
        "0"
    ] * 10
    assert (output_dir / "notes.txt").exists()


def test_cli_lists_and_runs_jobs(spark, data_dirs, tmp_path, capsys):
    cli.main(["jobs"])
    assert "wallet_features" in capsys.readouterr().out
    cli.main(["job", "tx_quality_report", data_dirs["odd"], "--output", str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path / "results" / "tx_quality_report")).count()
        == 10
    )
    assert (
        spark.read.parquet(str(tmp_path / "flagged_rows"))
        .filter("array_contains(checks, 'null_wallet')")
        .count()
    )
