"""Build DataFrames from local rows, a report's fixed keys, or a union of labelled DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of known size via Arrow. Unlike ``createDataFrame`` on a list, it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_all_keys(
    df: DataFrame, keys: Iterable[Sequence[Any]], key_schema: str
) -> DataFrame:
    """Left-join the expected keys to ``df`` so that every key has a row, with nulls for unmatched keys."""
    keys_df = create_small_df(df.sparkSession, keys, key_schema)
    return keys_df.join(df, keys_df.columns, "left")


def union_with_label(
    dfs_by_label: Mapping[Any, DataFrame], label_col: str
) -> DataFrame:
    """Union the DataFrames by name, adding each one's label as the first column."""
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        ),
    )
