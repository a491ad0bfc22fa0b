"""Small corpora, all made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.operators.frames import create_small_df

# Names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "key",
        "row",
        "note",
        "copy",
        "draw",
        "range",
        "start",
        "digest",
        "fetch",
        "entry",
        "fields",
    ),
    *("statistics", "position", "chunk", "hash", "a.b", "c`d"),
)


def random_line(seed: int, num_words: int) -> str:
    """Generate one line of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def random_lines(seed: int, num_lines: int) -> str:
    return "\n".join(random_line(seed * 100_003 + i, 8) for i in range(num_lines))


EDGE_CASE_ROWS = (
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (None, None),
    (4, "A repeated ROW"),
    (4, "A repeated ROW"),
    (5, "two texts"),
    (5, "under one id"),
    (-6, " Größe ÉTÉ 中文字符 🙂 \x00 ▁marked  "),
    (7, "one"),
    (2**62, random_lines(7, 60_000)),
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id BIGINT, text STRING").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each conflicting or extra name, with the name as its value, plus one map column."""
    literal_cols = (
        F.lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
    )
    return df.select(
        "*", *literal_cols, F.create_map(F.lit(1), F.lit(2)).alias("pairs")
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
