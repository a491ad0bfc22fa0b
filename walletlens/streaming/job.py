"""A streaming job defined by a source stream, a ``foreachBatch`` sink and a result table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from walletlens.workspace import is_local

# State is unbounded without a watermark, so keep it on disk in RocksDB. Explicit session settings take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A job that passes each micro-batch of ``changes`` to ``sink`` with a label and checkpoints under ``folder``.

    After a restart, Spark replays the last batch with the same label. Table writes are idempotent per label, so no
    rows are lost or duplicated.
    """

    changes: DataFrame
    sink: Callable[[DataFrame, str], None]
    folder: str
    result: Callable[[], DataFrame]
    stateful: bool = False

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._take_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _state_store_defaults(self.changes.sparkSession):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query and return the result table."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            if self.stateful:
                # State is updated only when the batch is evaluated, so evaluate it once in full even if the sink skips it.
                batch_df.persist().write.format("noop").mode("append").save()
            self.sink(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for unset config keys. A query copies them when it starts."""
    defaults = dict(_STATE_STORE_CONF)
    if is_local(spark):
        # Each shuffle partition has its own state store, and these partitions are never coalesced.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
