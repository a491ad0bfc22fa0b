"""Size limits that control how work is partitioned and batched. None of them drops rows or changes the methodology.

Each can be configured per session as ``spark.walletlens.<name>``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A positive integer config setting with a default."""

    name: str
    default: int

    @property
    def key(self) -> str:
        return f"spark.walletlens.{self.name}"

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Maximum row count for broadcasting a table. Larger tables are shuffled.
BROADCAST_ROWS = Limit("broadcastRows", 50_000)

# Maximum rows that one task sorts or holds at once. Larger groups are split.
TASK_ROWS = Limit("taskRows", 200_000)

# JSON files larger than this many bytes are parsed in splits of about this size.
PIECE_BYTES = Limit("pieceBytes", 8 * 1024**2)

# Points per block of the spatial index, and children per node of its tree.
BLOCK_POINTS = Limit("blockPoints", 1024)
BLOCK_FAN_OUT = Limit("blockFanOut", 256)

# Maximum partial results collected directly. Above this, they are pre-aggregated on the executors.
COLLECTED_PARTS = Limit("collectedParts", 64)

# Maximum precomputed clusters that a task holds at once. Above this, they are compared block by block.
BLOCK_CLUSTERS = Limit("blockClusters", 1000)

# Number of change sets that a stored table accumulates before compacting them into one.
TABLE_CHANGE_SETS = Limit("tableChangeSets", 16)

# Appended rows are compacted only if that rewrites at most this many bytes.
ROLLUP_BYTES = Limit("rollupBytes", 16 * 1024**3)

# Bytes of input files read per streaming micro-batch.
BATCH_BYTES = Limit("batchBytes", 16 * 1024**3)
