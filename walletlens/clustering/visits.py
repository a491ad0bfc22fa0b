"""Skew-tolerant comparison of probe rows with the bounded group of build rows that shares their join key."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import takewhile
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from walletlens import limits
from walletlens.operators.grouping import group_and_aggregate
from walletlens.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from walletlens.workspace import SizedFrame, materialize_and_count, write_out

# After a shuffle, a task holds one slice of probe rows and all of its results in memory at a time.
_SLICE_ROWS = 20_000
_SLICE_RESULTS = 200_000

# Number of (probe row, build row) pairs compared per chunk.
_PAIRS_PER_CHUNK = 1 << 19

# Output rows per batch. Each holds a copy of its probe row's columns.
_BATCH_ROWS = 10_000

# The probe row index of each output row, and the added columns by name.
Matches = tuple[np.ndarray, Mapping[str, Any]]


class Comparison(NamedTuple):
    """A comparison between the probe rows and build rows of a node. A probe row may produce any number of rows.

    ``run`` takes the probe and build tables, and ``adds`` is the DDL schema of the columns it adds. Probe rows
    without build rows produce no output unless ``runs_alone`` is set. Set ``pairwise`` if memory grows with the
    number of probe-build pairs, so that probe rows are passed in chunks. If a probe row may produce many rows,
    set ``fan_out`` to that number, so that a task holds the results of fewer probe rows.
    """

    run: Callable[[pa.Table, pa.Table], Matches]
    adds: str
    runs_alone: bool = False
    pairwise: bool = True
    fan_out: int = 1


def probe_nodes(
    probe_df: DataFrame,
    build_side: SizedFrame,
    comparison: Comparison,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Compare each probe row with the build rows of the same ``node``; return ``keep_cols`` and the added columns.

    A node has a bounded number of build rows but any number of probe rows, each with a ``point_id``. A small build
    side is broadcast. Otherwise both sides are shuffled, and skewed nodes are salted: their probe rows are split
    into slices, and their build rows are replicated to each slice.
    """
    return probe_levels(probe_df, [build_side], comparison, keep_cols)


def probe_levels(
    probe_df: DataFrame,
    levels: Sequence[SizedFrame],
    comparison: Comparison,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Like `probe_nodes`, but over several build-side levels. Each level's output is the probe side of the next.

    Leading levels that can be broadcast share one Python worker per task instead of starting one each.
    """
    schema = StructType(
        [
            *(probe_df.schema[name] for name in keep_cols),
            *StructType.fromDDL(comparison.adds),
        ]
    )
    if broadcast_levels := list(takewhile(fits_broadcast, levels)):
        probe_df = _compare_by_broadcast(probe_df, broadcast_levels, comparison, schema)
    for build_side in levels[len(broadcast_levels) :]:
        probe_df = _compare_by_shuffle(probe_df, build_side, comparison, schema)
    return probe_df


def _compare(
    comparison: Comparison, schema: pa.Schema, probe: pa.Table, build: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Run the comparison for one node and yield the results in batches of bounded size."""
    if not probe.num_rows or not (build.num_rows or comparison.runs_alone):
        return
    chunk_size = (
        max(1, _PAIRS_PER_CHUNK // max(1, build.num_rows))
        if comparison.pairwise
        else probe.num_rows
    )
    pending, pending_rows = [], 0
    for start in range(0, probe.num_rows, chunk_size):
        probe_indices, added_cols = comparison.run(
            probe.slice(start, chunk_size), build
        )
        if len(probe_indices):
            pending.append(pa.table({"_guest": probe_indices + start, **added_cols}))
            pending_rows += len(probe_indices)
        if pending_rows >= _BATCH_ROWS or (
            pending_rows and start + chunk_size >= probe.num_rows
        ):
            yield from _with_probe_columns(pa.concat_tables(pending), probe, schema)
            pending, pending_rows = [], 0


def _with_probe_columns(
    matches: pa.Table, probe: pa.Table, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Fill in the columns missing from ``matches`` from the probe rows indexed by ``_guest``."""
    for batch in matches.combine_chunks().to_batches(_BATCH_ROWS):
        added_cols = batch.column_names
        columns = {
            name: (
                batch[name] if name in added_cols else probe[name].take(batch["_guest"])
            )
            for name in schema.names
        }
        yield from pa.table(columns, schema=schema).to_batches()


def _group_by_node(table: pa.Table) -> dict[int, pa.Table]:
    nodes = table["node"].to_numpy()
    order = np.argsort(nodes, kind="stable")
    node_ids, starts = np.unique(nodes[order], return_index=True)
    return {
        int(node_id): table.take(indices)
        for node_id, indices in zip(node_ids, np.split(order, starts[1:]))
    }


def _compare_by_broadcast(
    probe_df: DataFrame,
    levels: Sequence[SizedFrame],
    comparison: Comparison,
    schema: StructType,
) -> DataFrame:
    tables = [build_side.frame.toArrow() for build_side in levels]
    arrow_schema = to_arrow_schema(schema)
    build_bc = probe_df.sparkSession.sparkContext.broadcast(
        [_group_by_node(table) for table in tables]
    )
    empty_tables = [table.schema.empty_table() for table in tables]

    def compare_level(
        batches: Iterator[pa.RecordBatch], level: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, probe in _group_by_node(pa.Table.from_batches([batch])).items():
                yield from _compare(
                    comparison,
                    arrow_schema,
                    probe,
                    build_bc.value[level].get(node, empty_tables[level]),
                )

    return probe_df.mapInArrow(
        lambda batches: reduce(compare_level, range(len(empty_tables)), batches), schema
    )


def _compare_by_shuffle(
    probe_df: DataFrame,
    build_side: SizedFrame,
    comparison: Comparison,
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def compare(probe: pa.Table, build: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _compare(comparison, arrow_schema, probe, build), arrow_schema
        )

    probe_df = write_out(probe_df)
    max_slice_rows = min(_SLICE_ROWS, max(1, _SLICE_RESULTS // comparison.fan_out))
    slice_rows = min(limits.TASK_ROWS.of(probe_df.sparkSession), max_slice_rows)
    slice_counts = materialize_and_count(
        group_and_aggregate(
            probe_df, ["node"], f"ceil(count(*) / {slice_rows}) AS slices"
        )
    )
    slice_lookup = (
        slice_counts
        if fits_broadcast(slice_counts)
        else materialize_and_count(slice_counts.frame.where("slices > 1"))
    )
    salted_probe_df = lookup_join(
        probe_df, slice_lookup, ["node"], "point_id"
    ).selectExpr(
        "* EXCEPT (slices)", "pmod(xxhash64(point_id), coalesce(slices, 1)) AS slice"
    )
    build_df = build_side.frame.join(
        broadcast_if_small(slice_counts), "node"
    ).selectExpr("* EXCEPT (slices)", "explode(sequence(0L, slices - 1)) AS slice")
    # Both sides may derive from the same DataFrame, and cogroup needs unambiguous column references.
    build_df = build_df.toDF(*build_df.columns)
    return (
        salted_probe_df.groupBy("node", "slice")
        .cogroup(build_df.groupBy("node", "slice"))
        .applyInArrow(compare, schema)
    )
