"""Helpers for materializing intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


class SizedFrame(NamedTuple):
    """A DataFrame that is cheap to reread, with a guaranteed upper bound on its row count."""

    frame: DataFrame
    rows: int

    def select(self, *expressions: str) -> SizedFrame:
        """Select SQL expressions, preserving the row count bound."""
        return SizedFrame(self.frame.selectExpr(*expressions), self.rows)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="walletlens-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/walletlens-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage so that every later use sees the same rows."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def write_out(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Use this instead of `materialize` for iterative joins.

    A checkpoint retains its plan's size estimate, and each join multiplies the estimates of its inputs. After a
    few iterations the estimates have millions of digits and planning stalls. A Parquet table reports its actual size.
    """
    path = resolve_output_dir(frame.sparkSession, None)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def count_materialized(df: DataFrame) -> SizedFrame:
    """Return an already materialized DataFrame with its row count."""
    return SizedFrame(df, df.count())


def materialize_and_aggregate(
    frame: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and compute aggregates over it in the same pass."""
    observation = Observation()
    metrics = (F.expr(expr).alias(str(i)) for i, expr in enumerate(agg_exprs))
    materialized = materialize(frame.observe(observation, *metrics))
    values = observation.get
    return materialized, [values[str(i)] for i in range(len(agg_exprs))]


def materialize_and_count(frame: DataFrame) -> SizedFrame:
    """Materialize a DataFrame and count its rows."""
    materialized, (row_count,) = materialize_and_aggregate(frame, "count(*)")
    return SizedFrame(materialized, row_count)


def write_and_count(frame: DataFrame) -> SizedFrame:
    """Materialize a DataFrame as Parquet and count its rows."""
    return count_materialized(write_out(frame))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, func: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Apply ``func`` to each item in a thread pool so that independent Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
