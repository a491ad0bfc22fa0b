"""Check that physical plans retain the optimizations needed for large inputs."""

import re

import pytest

from tests.sessions import create_session_with_settings
from walletlens.plans import behaviour, features, segments


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(job):
        session = create_session_with_settings(
            spark, {"spark.sql.maxMetadataStringLength": 1000}
        )
        job(session, data_dirs["sample"]).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (features.behavior_proxy, 1),
        (features.wallet_features, 2),
        (features.monthly_feature_snapshots, 2),
        (features.trailing_window_features, 2),
        (behaviour.approx_amount_quantiles, 1),
        (behaviour.wallet_debt_positions, 3),
    ],
)
def test_log_is_scanned_and_parsed_once_and_partially_aggregated_before_shuffle(
    plan_of, job, shuffles
):
    plan = plan_of(job)
    assert plan.count("FileScan") == 1
    assert plan.count("from_json") == 1
    assert plan.count("Exchange") == shuffles
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_time_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(tx_epoch",
        plan_of(features.trailing_window_features),
    )


def test_unused_payload_column_is_pruned(plan_of):
    assert "action_data" not in plan_of(behaviour.bot_activity_signals)


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert (
        len(
            re.findall("WindowGroupLimit .*Partial", plan_of(segments.segment_extremes))
        )
        == 2
    )
