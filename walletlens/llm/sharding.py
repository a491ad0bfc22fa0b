"""Shard a corpus by proportional stratified interleaving, so that each shard preserves the source distribution.

The rows of each source are shuffled by a seeded hash (the shuffle key, column ``draw``) and ranked. Dividing the rank
by the source's row count spreads every source evenly from 0 to 1, so any contiguous range of rows sorted by that
fractional rank has the corpus's source distribution. The shards are equal-sized ranges.

Both rankings process only keys, split into about sqrt(n) blocks with cumulative offsets, so neither a large source
nor the corpus is ever sorted in one task. The documents themselves are shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlens.llm.rows import column, require_positive, row_hash, uniform
from walletlens.workspace import (
    SizedFrame,
    get_shuffle_partitions,
    write_out,
    write_and_count,
)

# A duplicate id is a hot key if it covers more than 1 / _MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 50_000


def interleave(
    docs: DataFrame,
    num_shards: int,
    seed: int = 42,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a gapless, zero-based ``slot`` in that shard's read order.

    Shard sizes differ by at most one row. A row's position is derived from its id, its source and the seed, so texts
    may be null, empty or of any length. Null is treated as its own source, and rows with a null id are shuffled by
    their content. Rows with a duplicate id within a source are all kept. They get consecutive slots if they make up at
    most 1/50,000 of all rows, and are otherwise shuffled individually. Existing ``shard`` and ``slot`` columns are
    replaced, and empty input returns an empty result.
    """
    require_positive(num_shards=num_shards)
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]

    def with_shuffle_key(row_id: Column, df: DataFrame) -> DataFrame:
        return df.select(
            F.xxhash64(F.lit(seed), column(source_col), row_id).alias("draw"),
            F.xxhash64(F.lit(seed), column(source_col)).alias("source"),
            F.struct(*map(column, passthrough_cols)).alias("row"),
        )

    # Use two filtered scans so that ranking reads texts only from files that contain a null id.
    id_is_null = column(id_col).isNull()
    keyed = with_shuffle_key(column(id_col), docs.filter(~id_is_null)).union(
        with_shuffle_key(row_hash(docs), docs.filter(id_is_null))
    )
    key_counts = _count_by_shuffle_key(keyed)
    total, max_key_count = key_counts.frame.selectExpr(
        "coalesce(sum(copies), 0)", "coalesce(max(copies), 0)"
    ).first()
    if max_key_count > (hot_key_threshold := max(total // _MAX_HOT_KEYS, 1)):
        keyed = _salt_hot_keys(
            keyed,
            F.broadcast(
                key_counts.frame.filter(F.col("copies") > hot_key_threshold).select(
                    "draw"
                )
            ),
        )
        key_counts = _count_by_shuffle_key(keyed)
    return (
        _assign_positions(keyed.drop("source"), _compute_start_positions(key_counts))
        .withColumn("shard", F.expr(f"position * {num_shards} DIV {max(total, 1)}L"))
        .selectExpr(
            "row.*",
            "INT(shard) AS shard",
            f"position - (shard * {total}L + {num_shards - 1}) DIV {num_shards} AS slot",
        )
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the result of `interleave` to a new directory and read it back.

    Each shard is a partition directory ``shard=N`` of Parquet files, each sorted by slot.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return (
        sharded.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .select(*map(column, sharded.columns))
    )


def _count_by_shuffle_key(keyed: DataFrame) -> SizedFrame:
    return write_and_count(
        keyed.groupBy("draw").agg(
            F.min("source").alias("source"), F.count("*").alias("copies")
        )
    )


def _salt_hot_keys(keyed: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt the shuffle key of each hot-key row with its content and its row number among identical rows.

    Identical rows are numbered per partition, plus an offset. They are interchangeable, so their order does not matter.
    """
    salt_cols = {
        "draw": F.xxhash64("draw", F.col("row").cast("string")),
        "part": F.spark_partition_id(),
    }
    hot_rows = write_out(keyed.join(hot_keys, "draw", "semi").withColumns(salt_cols))
    partition_keys = ["draw", "part"]
    offset = F.sum("count").over(Window.partitionBy("draw").orderBy("part")) - F.col(
        "count"
    )
    salt = F.col("earlier") + F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("part")
    )
    return (
        hot_rows.join(
            hot_rows.groupBy(*partition_keys)
            .count()
            .select(*partition_keys, offset.alias("earlier")),
            partition_keys,
        )
        .select(F.xxhash64("draw", salt).alias("draw"), "source", "row")
        .unionByName(keyed.join(hot_keys, "draw", "anti"))
    )


def _compute_start_positions(key_counts: SizedFrame) -> DataFrame:
    """Return the start position of each shuffle key's rows in the interleaved order."""
    num_blocks = math.isqrt(key_counts.rows) + 1
    ranked = _with_rank(
        key_counts.frame.withColumn("fraction", uniform(F.col("draw"))),
        ["source"],
        num_blocks,
    )
    # Give each source its own offset. With a shared offset, all tiny sources would end up in the same shard.
    fraction = (F.col("rank") + uniform(F.col("source"))) / F.col("total")
    fractional_ranks = write_out(
        ranked.select("draw", "copies", fraction.alias("fraction"))
    )
    return _with_rank(fractional_ranks, [], num_blocks).select(
        "draw", F.col("rank").alias("start")
    )


def _with_rank(
    key_counts: DataFrame, group_cols: Sequence[str], num_blocks: int
) -> DataFrame:
    """Add ``rank``, the number of preceding rows in the group by ``fraction``, and ``total``, the group's row count."""
    keys = [*group_cols, "block"]
    with_block = key_counts.withColumn("block", F.floor(F.col("fraction") * num_blocks))
    group_window = Window.partitionBy(*group_cols)
    block_offsets = (
        with_block.groupBy(*keys)
        .agg(F.sum("copies").alias("copies"))
        .select(
            *keys,
            (
                F.sum("copies").over(group_window.orderBy("block")) - F.col("copies")
            ).alias("carried"),
            F.sum("copies").over(group_window).alias("total"),
        )
    )
    rank_in_block = F.sum("copies").over(
        Window.partitionBy(*keys).orderBy("fraction", "draw")
    ) - F.col("copies")
    return with_block.join(block_offsets, keys).withColumn(
        "rank", F.col("carried") + rank_in_block
    )


def _assign_positions(df: DataFrame, start_positions: DataFrame) -> DataFrame:
    """Add each row's ``position`` in the interleaved order.

    A row's shuffle key approximates its fractional rank. Range partitioning rows and start positions by that key,
    instead of hash joining them, gives each task adjacent shards that it can write without a second shuffle.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_window = Window.partitionBy("range", "draw").orderBy(
        F.col("start").asc_nulls_last()
    )
    return (
        df.unionByName(start_positions, allowMissingColumns=True)
        .withColumn("range", (uniform(F.col("draw")) * num_partitions).cast("int"))
        .repartitionById(num_partitions, "range")
        .withColumn(
            "position",
            F.first("start").over(key_window) + F.row_number().over(key_window) - 2,
        )
        .filter("start IS NULL")
    )
