"""Shared fixtures for the Spark session, data directories and cached job results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.sessions import (
    TIGHT_LIMITS,
    NON_DEFAULT_SETTINGS,
    create_session_with_settings,
)
from walletlens import build_session

# Run the edge-case dataset with the data layouts intended for very large inputs.
_DATASET_SETTINGS = {"odd": {**TIGHT_LIMITS, **NON_DEFAULT_SETTINGS}}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tight_spark(spark: SparkSession) -> SparkSession:
    """Return a session with thresholds low enough that a few dozen rows trigger the large-input code paths."""
    return create_session_with_settings(spark, TIGHT_LIMITS)


@pytest.fixture(params=["usual limits", "tight limits"])
def any_spark(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    return (
        create_session_with_settings(spark, TIGHT_LIMITS)
        if request.param == "tight limits"
        else spark
    )


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": made_up.write_tables(
            tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
        ),
        "lone": made_up.write_tables(
            tmp_path_factory.mktemp("lone"), **made_up.make_single_wallet_tables()
        ),
        "empty": made_up.write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def dataset(request: pytest.FixtureRequest) -> str:
    return request.param


@pytest.fixture
def data_dir(data_dirs: dict[str, str], dataset: str) -> str:
    return data_dirs[dataset]


@pytest.fixture(scope="module")
def run_job(
    request: pytest.FixtureRequest, spark: SparkSession, data_dirs: dict[str, str]
) -> Iterator[Callable[..., pa.Table]]:
    """Yield a function that runs a job on a dataset, caching the result per module.

    A single small job leaves most cores idle, so the selected tests' jobs are submitted to a thread pool up front.
    """
    pool = ThreadPoolExecutor(max_workers=5)

    @cache
    def submit_job(job, dataset: str) -> Future:
        settings = _DATASET_SETTINGS.get(dataset, {})
        return pool.submit(
            lambda: job(
                create_session_with_settings(spark, settings), data_dirs[dataset]
            ).toArrow()
        )

    for item in request.session.items:
        if item.module is request.module and "result" in item.fixturenames:
            submit_job(item.callspec.params["job"], item.callspec.params["dataset"])
    yield lambda job, dataset: submit_job(job, dataset).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(run_job: Callable[..., pa.Table], job, dataset: str) -> pa.Table:
    """Return the output of the test's ``job`` on its ``dataset``."""
    return run_job(job, dataset)
