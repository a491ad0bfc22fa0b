"""Tests for checkpoint directories, materialization of intermediate results and execution limits."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.sessions import create_session_with_settings
from walletlens import limits
from walletlens.workspace import (
    materialize,
    resolve_output_dir,
    get_checkpoint_dir,
    materialize_and_count,
    write_out,
)


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_shared_folder(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = session_without_shared_folder("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_default_output_dir_is_unique_and_under_checkpoint_dir(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("store", [materialize, write_out])
def test_materialized_rows_are_on_disk_and_independent_of_source(
    spark, tmp_path, store
):
    (tmp_path / "source.txt").write_text("first")
    files_before = set(Path(get_checkpoint_dir(spark)).rglob("part-*"))
    materialized_df = store(spark.read.text(str(tmp_path)))
    (tmp_path / "source.txt").write_text("other")
    assert materialized_df.first().value == "first"
    assert set(Path(get_checkpoint_dir(spark)).rglob("part-*")) - files_before


@pytest.mark.parametrize("rows", [0, 1000])
def test_materialize_and_count_returns_row_count(spark, rows):
    materialized = materialize_and_count(
        spark.range(1000).filter(f"id < {rows}").repartition(3)
    )
    assert materialized.rows == materialized.frame.count() == rows
    assert materialize_and_count(spark.range(1).filter("false")).rows == 0


def test_limit_is_read_from_session_config_and_must_be_positive(spark):
    assert limits.TASK_ROWS.of(spark) == limits.TASK_ROWS.default
    assert (
        limits.TASK_ROWS.of(
            create_session_with_settings(spark, {limits.TASK_ROWS.key: 7})
        )
        == 7
    )
    with pytest.raises(ValueError, match=limits.TASK_ROWS.key):
        limits.TASK_ROWS.of(
            create_session_with_settings(spark, {limits.TASK_ROWS.key: 0})
        )
