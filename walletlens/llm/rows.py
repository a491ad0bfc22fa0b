"""Schema-agnostic column expressions and DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.workspace import SizedFrame


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``. ``name`` must be lowercase."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_expr: Column, column_to_field: dict[str, str]
) -> DataFrame:
    """Evaluate a struct once and add its fields as columns. ``column_to_field`` maps output columns to fields."""
    temp_col = unique_column_name(df, "fields")
    new_columns = {
        name: F.col(temp_col)[field] for name, field in column_to_field.items()
    }
    return df.withColumn(temp_col, struct_expr).withColumns(new_columns).drop(temp_col)


def row_hash(df: DataFrame) -> Column:
    """Hash all columns to distinguish rows with duplicate or missing ids."""
    columns = [column(name) for name in df.columns]
    return F.xxhash64(
        *(expr for col in columns for expr in (col.isNull(), col.cast("string")))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def deterministic_sample(
    table: SizedFrame, key_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of their unique key, independent of partitioning and row order."""
    sample_key = uniform(F.xxhash64(F.lit(seed), column(key_col)))
    # Prefilter so that the final sort sees on the order of `max_rows` rows, regardless of the number of tasks.
    return (
        table.frame.filter(sample_key * table.rows < 2 * max_rows + 100)
        .orderBy(sample_key, column(key_col))
        .limit(max_rows)
    )


def require_positive(**settings: float) -> None:
    """Raise ValueError if any setting is less than 1."""
    for name, value in settings.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
