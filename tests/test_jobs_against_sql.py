"""Check that every job with a reference SQL query returns the same result as that query."""

import inspect

import pytest

from tests.comparing import assert_same_table, run_sql
from walletlens.plans import (
    behaviour,
    behaviour_sql,
    diagnostics,
    diagnostics_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)

# Each reference query is a constant named after its job, in upper case.
SQL_BY_JOB = {
    job: getattr(sql_module, name.upper())
    for job_module, sql_module in (
        (upkeep, upkeep_sql),
        (ingest, ingest_sql),
        (features, features_sql),
        (segments, segments_sql),
        (behaviour, behaviour_sql),
        (diagnostics, diagnostics_sql),
        (streams, streams_sql),
    )
    for name, job in inspect.getmembers(job_module, inspect.isfunction)
    if job.__module__ == job_module.__name__ and hasattr(sql_module, name.upper())
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(job, data_dir, result):
    assert_same_table(result, run_sql(SQL_BY_JOB[job], data_dir))
