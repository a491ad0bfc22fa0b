"""Helpers for comparing a job's result with an expected table."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from walletlens.sources.tables import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(table.path(data_dir))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _equal_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return both_null | np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-12
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert schema == expected_schema, f"columns {schema}, expected {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        diff_idx = np.flatnonzero(~_equal_values(actual[name], expected[name]))[:1]
        assert not len(
            diff_idx
        ), f"{name} differs: {actual.take(diff_idx).to_pylist()} != {expected.take(diff_idx).to_pylist()}"
