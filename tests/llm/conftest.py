"""Fixtures for loading the sample corpus and capturing executed query plans."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpora import read_rows


@pytest.fixture(scope="session")
def corpus_dir(data_dirs: dict[str, str]) -> str:
    return data_dirs["sample"]


@pytest.fixture(scope="session")
def sample_texts(corpus_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(corpus_dir, "documents")
    }


@pytest.fixture
def executed_plans(spark: SparkSession) -> Callable[[], str]:
    """Return a function that fetches the physical plans of the queries executed since the test started."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions(limit: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList(
            max(store.executionsCount() - limit, 0), limit
        )
        return [executions.apply(i) for i in range(executions.size())]

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions(1)), default=-1
    )
    return lambda: "\n".join(
        e.physicalPlanDescription()
        for e in get_recent_executions(100)
        if e.executionId() > baseline_id
    )
