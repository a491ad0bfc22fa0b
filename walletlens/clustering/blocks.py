"""Spatial index that partitions points into compact, bounded-size blocks, so searches scan only blocks in range.

A grid is impractical in 18 dimensions, where a cell has 3^18 neighbours. Instead, points are split along their
highest-variance axes into up to a few hundred partitions, and oversized partitions are split again. This forms a
shallow tree: with the default limits, three levels hold about twenty billion points. Searches traverse the tree
using bounding boxes computed from the points themselves, so results are exact regardless of the split positions.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walletlens import limits
from walletlens.clustering.arrays import find_boxes_in_range, to_matrix
from walletlens.clustering.visits import Comparison, Matches, probe_nodes, probe_levels
from walletlens.functions.numbers import unit_hash
from walletlens.operators.grouping import group_and_aggregate
from walletlens.operators.joins import lookup_join
from walletlens.workspace import (
    SizedFrame,
    materialize_and_aggregate,
    materialize_and_count,
    write_out,
)

# Splits are chosen from a sample with this many points per target-size block.
_SAMPLE_PER_BLOCK = 32

# A block may exceed the target size by this factor before another level is added.
_OVERSIZE_FACTOR = 4

# The lowest ranks in a node each get their own bounding box. The last box covers all remaining ranks.
_BOXES_PER_NODE = 8


@dataclass(frozen=True)
class BlockIndex:
    """Spatial index over points with ``point_id`` and ``vector`` columns, with each point's block ID in ``node``.

    A node's parent is ``node div fan_out``. Blocks are ``depth`` levels below the root, node 0.
    """

    points: SizedFrame
    dimensions: int
    blocks: int
    depth: int
    fan_out: int

    @classmethod
    def build(cls, points: SizedFrame, dimensions: int) -> BlockIndex:
        """Build an index over the points, assuming no vector occurs more than a few times."""
        spark = points.frame.sparkSession
        target_size = limits.BLOCK_POINTS.of(spark)
        fan_out = max(2, limits.BLOCK_FAN_OUT.of(spark))
        assigned_df = points.frame.selectExpr("*", "0L AS node")
        with_node_size_df = assigned_df.selectExpr("*", f"{points.rows}L AS size")
        num_blocks = 1
        max_block_size = points.rows
        depth = 0
        while (
            max_block_size > _OVERSIZE_FACTOR * target_size
            and fan_out ** (depth + 1) < 2**63
        ):
            sample = _sample_per_node(
                with_node_size_df, target_size, fan_out, seed=depth
            )
            split = Comparison(
                partial(_assign_children, fan_out),
                "node BIGINT",
                runs_alone=True,
                pairwise=False,
            )
            assigned_df = write_out(
                probe_nodes(assigned_df, sample, split, points.frame.columns)
            )
            node_counts_df = group_and_aggregate(
                assigned_df, ["node"], "count(*) AS size"
            )
            sizes_df, (num_blocks, max_block_size) = materialize_and_aggregate(
                node_counts_df, "count(*)", "max(size)"
            )
            with_node_size_df = lookup_join(
                assigned_df, SizedFrame(sizes_df, num_blocks), ["node"], "point_id"
            )
            depth += 1
        return cls(
            SizedFrame(assigned_df, points.rows), dimensions, num_blocks, depth, fan_out
        )

    def over(self, points: DataFrame) -> BlockIndex:
        """Return an index with the same blocks over a subset of the points or a different set of columns."""
        return replace(self, points=SizedFrame(points, self.points.rows))

    def search(
        self,
        probes: DataFrame,
        comparison: Comparison,
        keep_columns: Sequence[str],
        width: int | None = None,
    ) -> DataFrame:
        """Compare each probe ``(point_id, vector, reach)`` with every block that may have a point within ``reach``.

        If the points have a ``rank``, each probe also has ``below_rank`` and only considers lower-ranked boxes.
        If ``width`` is set, only that many nearest boxes are followed per node. Callers use this cheap
        approximate pass to narrow the full search.
        """
        probes = probes.selectExpr("*", "0L AS node")
        routing = Comparison(
            partial(_route_probes_to_children, width),
            "node BIGINT",
            fan_out=self.fan_out,
        )
        probes = probe_levels(
            probes,
            self._boxes,
            routing,
            [name for name in probes.columns if name != "node"],
        )
        return probe_nodes(probes, self.points, comparison, keep_columns)

    @cached_property
    def _boxes(self) -> list[SizedFrame]:
        """Bounding boxes and their minimum ranks for each ``child`` of a ``node``, by level from the root down.

        A single box around several ranks would span the gaps between them and admit probes that have no matches.
        """
        is_ranked = "rank" in self.points.frame.columns
        rank_expr = "rank" if is_ranked else "0L"
        lower_level_df = self.points.frame.selectExpr(
            "node", "vector AS low", "vector AS high", f"{rank_expr} AS rank"
        )
        axes = range(self.dimensions)
        bounds_exprs = (
            f"array({', '.join(f'min(low[{axis}])' for axis in axes)}) AS low",
            f"array({', '.join(f'max(high[{axis}])' for axis in axes)}) AS high",
        )
        box_expr = f"least(row_number() OVER (PARTITION BY child ORDER BY rank), {_BOXES_PER_NODE}) AS box"
        levels = []
        for _ in range(self.depth):
            boxes = group_and_aggregate(
                lower_level_df, ["node AS child", "rank"], *bounds_exprs
            )
            if is_ranked:
                boxes = group_and_aggregate(
                    boxes.selectExpr("*", box_expr),
                    ["child", "box"],
                    "min(rank) AS rank",
                    *bounds_exprs,
                )
            level = materialize_and_count(
                boxes.selectExpr(
                    "child", "low", "high", "rank", f"child div {self.fan_out} AS node"
                )
            )
            levels.insert(0, level)
            lower_level_df = level.frame
        return levels


def _route_probes_to_children(
    width: int | None, probes: pa.Table, boxes: pa.Table
) -> Matches:
    """Route each probe in a node to the child nodes it needs to search."""
    allowed = np.ones((probes.num_rows, boxes.num_rows), dtype=bool)
    if "below_rank" in probes.column_names:
        allowed = boxes["rank"].to_numpy() < probes["below_rank"].to_numpy()[:, None]
    vectors = to_matrix(probes["vector"])
    radii = probes["reach"].to_numpy()
    rows, box_indices, squared_distances = find_boxes_in_range(
        vectors, radii, to_matrix(boxes["low"]), to_matrix(boxes["high"]), allowed
    )
    if width is not None:
        nearest = np.lexsort((squared_distances, rows))[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < width
        ]
        rows = rows[nearest]
        box_indices = box_indices[nearest]
    # Deduplicate (probe, child) pairs, since a probe can match several boxes of the same child.
    children, box_to_child = np.unique(boxes["child"].to_numpy(), return_inverse=True)
    route_mask = np.zeros((probes.num_rows, len(children)), dtype=bool)
    route_mask[rows, box_to_child[box_indices]] = True
    rows, child_indices = np.nonzero(route_mask)
    return rows, {"node": children[child_indices]}


def _sample_per_node(
    points: DataFrame, target_size: int, fan_out: int, seed: int
) -> SizedFrame:
    """Draw a bounded sample from each node, regardless of ``size``. ``per_block`` samples represent one block."""
    rate_expr = f"least(1D, {_SAMPLE_PER_BLOCK} / {target_size}, {_SAMPLE_PER_BLOCK * fan_out} / size)"
    sample_df = points.filter(f"{unit_hash(f'point_id, {seed}')} < {rate_expr}")
    return materialize_and_count(
        sample_df.selectExpr(
            "node", "point_id", "vector", f"{rate_expr} * {target_size} AS per_block"
        )
    )


def _assign_children(fan_out: int, points: pa.Table, sample: pa.Table) -> Matches:
    """Assign each point in a node to a child node."""
    nodes = points["node"].to_numpy() * fan_out
    if sample.num_rows:
        sample_vectors = to_matrix(sample.sort_by("point_id")["vector"])
        nodes += _partition_vectors(
            to_matrix(points["vector"]),
            sample_vectors,
            sample["per_block"][0].as_py(),
            fan_out,
        )
    return np.arange(points.num_rows), {"node": nodes}


def _partition_vectors(
    vectors: np.ndarray, sample: np.ndarray, samples_per_block: float, fan_out: int
) -> np.ndarray:
    """Assign each vector a child index by repeatedly splitting the sample's largest partition in two.

    The same splits are applied to the vectors, until all partitions are small enough or ``fan_out`` is reached.
    """
    children = np.zeros(len(vectors), dtype=np.int64)
    heap = [(-len(sample), 0, sample, np.arange(len(vectors)))]
    num_children = 1
    while heap and num_children < fan_out and len(heap[0][2]) > samples_per_block:
        _, child, sample, indices = heapq.heappop(heap)
        if split := _choose_split(sample):
            axis, threshold = split
            sample_above = sample[:, axis] > threshold
            vectors_above = vectors[indices, axis] > threshold
            children[indices[vectors_above]] = num_children
            heapq.heappush(
                heap,
                (
                    -sample_above.sum(),
                    num_children,
                    sample[sample_above],
                    indices[vectors_above],
                ),
            )
            heapq.heappush(
                heap,
                (
                    -(~sample_above).sum(),
                    child,
                    sample[~sample_above],
                    indices[~vectors_above],
                ),
            )
            num_children += 1
    return children


def _choose_split(vectors: np.ndarray) -> tuple[int, float] | None:
    """Return the highest-variance axis where ties allow a roughly balanced split, and a threshold near its median.

    Fall back to an unbalanced split, or return ``None`` if all vectors are identical.
    """
    fallback_split = None
    for axis in np.argsort(-vectors.var(axis=0)):
        values = np.sort(vectors[:, axis])
        boundaries = np.flatnonzero(values[1:] > values[:-1]) + 1
        if len(boundaries):
            split_index = boundaries[np.abs(2 * boundaries - len(values)).argmin()]
            if min(split_index, len(values) - split_index) * 5 >= len(values):
                return axis, values[split_index - 1]
            fallback_split = fallback_split or (axis, values[split_index - 1])
    return fallback_split
