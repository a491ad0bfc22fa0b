"""Exact DBSCAN (Ester et al., 1996) without materializing all neighbour pairs.

At a radius of 0.5 in the unit cube most wallets are neighbours of each other, so the number of pairs is quadratic
in the number of wallets. The labels can be computed with far fewer comparisons:

1. Cluster each block locally. This identifies nearly every point in a dense region as a core point and groups
   the block's core points into a few *fragments* (partial clusters).
2. Search other blocks only for unresolved points, and only until they have enough neighbours.
3. Merge fragments through *leaders*, a downsampled set of core points that is clustered recursively.
4. Find any remaining edges by searching from each fragment towards larger ones only. This skips the search for
   the bulk of a cluster without missing any edge.

Runtime is roughly linear in the number of points. The exception is two dense clusters separated by a gap very close
to the radius: along that gap, step 4 compares every point with every block in range.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens import limits
from walletlens.clustering.arrays import to_matrix, within_radius
from walletlens.clustering.blocks import BlockIndex
from walletlens.clustering.components import component_roots
from walletlens.clustering.visits import Comparison, Matches
from walletlens.domain import NOISE
from walletlens.functions.numbers import double_literal
from walletlens.operators.grouping import (
    count_measure,
    top_n_per_group,
    group_and_aggregate,
)
from walletlens.operators.joins import broadcast_if_small, lookup_join
from walletlens.operators.running import with_running_aggregates
from walletlens.workspace import (
    SizedFrame,
    materialize,
    materialize_and_aggregate,
    materialize_and_count,
    write_out,
)

# DBSCAN defaults: the neighbourhood radius (eps) and the minimum wallets within it, including the point itself.
RADIUS = 0.5
MIN_WALLETS = 5

# Number of children visited per node in the approximate first pass that precedes the full search.
_FIRST_LOOK_WIDTH = 2

_SCAN_RESULTS = "fragment STRING, is_leader BOOLEAN, is_crowded BOOLEAN"


def label_points(
    index: BlockIndex, radius: float = RADIUS, min_wallets: int = MIN_WALLETS
) -> BlockIndex:
    """Return the indexed non-noise points with their ``cluster`` and ``point_kind`` (core or border).

    Clusters are numbered from 0 in order of their smallest core point. A border point gets the lowest cluster ID
    among its core neighbours. This makes the labels independent of input order and partitioning.
    """
    if not radius > 0 or min_wallets < 1:
        raise ValueError(
            "DBSCAN needs a positive radius and a neighbourhood of at least one wallet"
        )
    scanned, has_dense_block = _cluster_blocks_locally(index, radius, min_wallets)
    core_status = _resolve_core_status(
        scanned.filter("fragment IS NULL"), index, radius, min_wallets
    )
    cross_block_cores = core_status.filter("is_core").selectExpr(
        "node", "point_id", "vector", "point_id AS fragment", "true AS is_leader"
    )
    fragments = index.over(
        scanned.filter("fragment IS NOT NULL").unionByName(cross_block_cores)
    )
    clusters = _merge_fragments(fragments, radius, has_dense_block)

    cluster_ids = with_running_aggregates(
        clusters.sizes, [], ["fragment"], [count_measure("place")]
    )
    cores = clusters.points_with(
        cluster_ids.select("fragment", "CAST(place AS INT) AS cluster")
    )
    core_clusters = SizedFrame(
        cores.selectExpr("point_id AS neighbour", "cluster"), index.points.rows
    )
    border_neighbours = (
        core_status.filter("NOT is_core")
        .selectExpr("node", "point_id", "vector", "explode(neighbours) AS neighbour")
        .join(broadcast_if_small(core_clusters), "neighbour")
    )
    columns = ["node", "point_id", "vector"]
    borders = group_and_aggregate(
        border_neighbours, columns, "min(cluster) AS cluster", "'border' AS point_kind"
    )
    return index.over(
        cores.selectExpr(*columns, "cluster", "'core' AS point_kind").unionByName(
            borders
        )
    )


def label_wallets(wallets: DataFrame, labels: BlockIndex) -> DataFrame:
    """Add ``cluster`` and ``point_kind`` to the wallets whose distinct vectors were passed to `label_points`."""
    joined = lookup_join(
        wallets,
        labels.points.select("vector", "cluster", "point_kind"),
        ["vector"],
        "user_wallet",
    )
    return joined.fillna({"cluster": NOISE, "point_kind": "noise"})


@dataclass(frozen=True)
class CorePoints:
    """Fitted model for labelling new wallets: the indexed core points, ranked by cluster ID, and the radius."""

    index: BlockIndex
    radius: float

    SCHEMA = "node BIGINT, vector ARRAY<DOUBLE>, rank BIGINT"

    @classmethod
    def of(cls, labels: BlockIndex, radius: float = RADIUS) -> CorePoints:
        """Extract the core points from the result of `label_points`."""
        cores = labels.points.frame.filter("point_kind = 'core'")
        return cls(
            labels.over(
                materialize(
                    cores.selectExpr("node", "vector", "BIGINT(cluster) AS rank")
                )
            ),
            radius,
        )

    def place(self, wallets: DataFrame) -> DataFrame:
        """Assign each wallet the lowest ``cluster`` among core points within the radius, or noise if there are none.

        A wallet in a dense region is in range of a large share of all blocks. To prune the search, take an initial
        cluster from one nearby block, then search only the blocks that may contain a lower cluster ID.
        """
        lowest_rank = Comparison(
            partial(_lowest_rank_in_reach, self.radius), "found BIGINT"
        )
        assigned = wallets.withColumn("cluster", F.lit(None).cast("int"))
        for width in (1, None) if self.index.depth else (None,):
            assigned, wallet_count = materialize_and_count(assigned)
            probes = assigned.filter("cluster IS DISTINCT FROM 0").selectExpr(
                "user_wallet AS point_id",
                "vector",
                f"{double_literal(self.radius)} AS reach",
                f"coalesce(cluster, {2**31}) AS below_rank",
            )
            matches = self.index.search(probes, lowest_rank, ["point_id"], width)
            min_clusters = group_and_aggregate(
                matches, ["point_id AS user_wallet"], "CAST(min(found) AS INT) AS found"
            )
            assigned = assigned.join(
                broadcast_if_small(SizedFrame(min_clusters, wallet_count)),
                "user_wallet",
                "left",
            )
            assigned = assigned.withColumn("cluster", F.least("cluster", "found")).drop(
                "found"
            )
        return assigned.fillna({"cluster": NOISE})


def _get_search_widths(index: BlockIndex) -> tuple[int | None, ...]:
    """Return the width of each search pass. On deep indexes, a narrow first pass usually resolves every probe."""
    return (_FIRST_LOOK_WIDTH, None) if index.depth > 1 else (None,)


def _cluster_blocks_locally(
    index: BlockIndex, radius: float, min_wallets: int, *extra_columns: str
) -> tuple[DataFrame, bool]:
    """Cluster each block independently. Only points that are core within their own block get a fragment.

    Also return whether downsampling removes most core points of any large block. If not, a direct search is cheap.
    """
    points = index.points.frame
    passthrough_columns = ["node", "point_id", "vector", *extra_columns]
    core_count_threshold = limits.BLOCK_POINTS.of(points.sparkSession) // 4

    def cluster_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("point_id")
        vectors = to_matrix(block["vector"])
        adjacency = within_radius(vectors, vectors, radius)
        is_core = (
            np.einsum("ij,j->i", adjacency, block["weight"].to_numpy()) >= min_wallets
        )
        root_indices = pa.array(_find_core_roots(adjacency, is_core), mask=~is_core)
        is_leader = _downsample_core_points(vectors, is_core, radius / 2)
        return pa.table(
            {
                **{name: block[name] for name in passthrough_columns},
                "vector": block["vector"].cast(pa.list_(pa.float64())),
                "fragment": block["point_id"].take(root_indices),
                "is_leader": is_leader,
                "is_crowded": np.full(
                    len(vectors),
                    is_core.sum() > max(core_count_threshold, 4 * is_leader.sum()),
                ),
            }
        )

    schema = f"{points.select(*passthrough_columns).schema.toNullable().toDDL()}, {_SCAN_RESULTS}"
    scanned, (has_dense_block,) = materialize_and_aggregate(
        points.groupBy("node").applyInArrow(cluster_block, schema), "max(is_crowded)"
    )
    return scanned.drop("is_crowded"), bool(has_dense_block)


def _find_core_roots(adjacency: np.ndarray, is_core: np.ndarray) -> np.ndarray:
    """Return the lowest index in each core point's component, using breadth-first search over core points."""
    roots = np.zeros(len(adjacency), dtype=np.int64)
    unvisited = is_core.copy()
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _downsample_core_points(
    vectors: np.ndarray, is_core: np.ndarray, spacing: float
) -> np.ndarray:
    """Select core points more than ``spacing`` apart, such that every core point is within ``spacing`` of one."""
    adjacency = within_radius(vectors, vectors, spacing)
    is_leader = np.zeros(len(vectors), dtype=bool)
    uncovered = is_core.copy()
    while uncovered.any():
        leader = uncovered.argmax()
        is_leader[leader] = True
        uncovered &= ~adjacency[leader]
    return is_leader


def _resolve_core_status(
    unresolved: DataFrame, index: BlockIndex, radius: float, min_wallets: int
) -> DataFrame:
    """Compute ``is_core`` for the unresolved points and list all ``neighbours`` of the non-core ones."""
    capped_neighbours = Comparison(
        partial(_find_capped_neighbours, radius, min_wallets),
        "neighbour STRING, weight BIGINT",
    )

    def classify_points(points: DataFrame, width: int | None) -> DataFrame:
        probes = points.selectExpr(
            "node AS home", "point_id", "vector", f"{double_literal(radius)} AS reach"
        )
        # Every point matches at least itself, so the search drops no points.
        matches = index.search(
            probes, capped_neighbours, ["home", "point_id", "vector"], width
        )
        core_status = group_and_aggregate(
            top_n_per_group(matches, ["point_id"], ["neighbour"], min_wallets),
            ["point_id", "home AS node", "vector"],
            f"sum(weight) >= {min_wallets} AS is_core",
            "collect_list(neighbour) AS neighbours",
        )
        return materialize(core_status)

    if index.depth <= 1:
        return classify_points(unresolved, None)
    # A point next to a dense region is in range of many blocks, but the nearest few are enough to classify it.
    first_pass = classify_points(unresolved, _FIRST_LOOK_WIDTH)
    return first_pass.filter("is_core").unionByName(
        classify_points(first_pass.filter("NOT is_core"), None)
    )


def _find_capped_neighbours(
    radius: float, enough: int, probes: pa.Table, block: pa.Table
) -> Matches:
    """Return each probe's neighbours in a block, capped at the core point threshold ``enough``."""
    adjacency = within_radius(
        to_matrix(probes["vector"]), to_matrix(block["vector"]), radius
    )
    probe_rows, block_rows = np.nonzero(
        adjacency & (adjacency.cumsum(axis=1, dtype=np.int32) <= enough)
    )
    return probe_rows, {
        "neighbour": block["point_id"].take(block_rows),
        "weight": block["weight"].take(block_rows),
    }


@dataclass(frozen=True)
class _Fragments:
    """Materialized core points, plus a mapping from each subsequently merged fragment (``node``) to its ``root``."""

    points: DataFrame
    roots: SizedFrame | None = None

    @classmethod
    def linked(cls, points: DataFrame, edges: DataFrame) -> _Fragments:
        """Merge fragments connected by the two-column ``edges``, keeping the smallest ID in each component."""
        roots = component_roots(edges)
        return cls(points, roots if roots.rows else None)

    def renamed(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replace each merged ``fragment`` ID in ``df`` with its root."""
        if self.roots is None:
            return df
        joined = lookup_join(
            df, self.roots.select("node AS fragment", "root"), ["fragment"], salt_column
        )
        return joined.withColumn("fragment", F.coalesce("root", "fragment")).drop(
            "root"
        )

    @cached_property
    def sizes(self) -> SizedFrame:
        """The point ``count`` of each merged ``fragment``."""
        return materialize_and_count(
            self.renamed(self.points, "point_id").groupBy("fragment").count()
        )

    def points_with(self, fragment_attributes: SizedFrame) -> DataFrame:
        """Join each merged fragment's attributes to its points. Roots are resolved per fragment, not per point."""
        lookup = fragment_attributes.select("fragment AS stored_as", "*")
        if self.roots is not None:
            root_mapping = self.roots.frame.selectExpr(
                "node AS stored_as", "root AS fragment"
            )
            root_attributes = lookup_join(
                root_mapping, fragment_attributes, ["fragment"], "stored_as"
            )
            lookup = SizedFrame(
                lookup.frame.unionByName(root_attributes), lookup.rows + self.roots.rows
            )
        points = self.points.withColumnRenamed("fragment", "stored_as")
        return lookup_join(points, lookup, ["stored_as"], "point_id").drop("stored_as")


def _merge_fragments(
    cores: BlockIndex, radius: float, has_dense_block: bool
) -> _Fragments:
    """Merge fragments into complete clusters, each identified by its smallest point ID."""
    fragments = _Fragments(cores.points.frame)
    if cores.depth == 0:
        return fragments
    if has_dense_block:
        leaders = fragments.points.filter("is_leader")
        leader_index = BlockIndex.build(
            materialize_and_count(
                leaders.selectExpr(
                    "point_id", "vector", "1L AS weight", "fragment AS origin"
                )
            ),
            cores.dimensions,
        )
        scanned, has_dense_leader_block = _cluster_blocks_locally(
            leader_index, radius, 1, "origin"
        )
        leader_clusters = _merge_fragments(
            leader_index.over(scanned), radius, has_dense_leader_block
        )
        edges = leader_clusters.renamed(
            leader_clusters.points.select("origin", "fragment"), "origin"
        )
        fragments = _Fragments.linked(fragments.points, edges)

    larger_fragments = Comparison(partial(_find_fragment_edges, radius), "found STRING")
    for width in _get_search_widths(cores):
        if fragments.sizes.rows <= 1:
            break
        ranks = with_running_aggregates(
            fragments.sizes, [], ["-count", "fragment"], [count_measure("rank")]
        )
        ranked = write_out(fragments.points_with(ranks.select("fragment", "rank")))
        probes = ranked.filter("rank > 0").selectExpr(
            "point_id",
            "vector",
            "fragment",
            f"{double_literal(radius)} AS reach",
            "rank AS below_rank",
        )
        edges = cores.over(ranked).search(probes, larger_fragments, ["fragment"], width)
        merged = _Fragments.linked(ranked.drop("rank"), edges)
        if merged.roots is not None:
            fragments = merged
    return fragments


def _find_lower_ranks_in_radius(
    radius: float, probes: pa.Table, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe row and a representative block row for each lower rank with a point in a probe's radius."""
    order = np.argsort(block["rank"].to_numpy(), kind="stable")
    ranks, group_offsets = np.unique(block["rank"].to_numpy()[order], return_index=True)
    adjacency = within_radius(
        to_matrix(probes["vector"]), to_matrix(block["vector"])[order], radius
    )
    is_match = np.logical_or.reduceat(adjacency, group_offsets, axis=1) & (
        ranks < probes["below_rank"].to_numpy()[:, None]
    )
    probe_rows, groups = np.nonzero(is_match)
    return probe_rows, order[group_offsets[groups]]


def _lowest_rank_in_reach(radius: float, probes: pa.Table, block: pa.Table) -> Matches:
    probe_rows, block_rows = _find_lower_ranks_in_radius(radius, probes, block)
    probe_rows, first_indices = np.unique(probe_rows, return_index=True)
    return probe_rows, {"found": block["rank"].take(block_rows[first_indices])}


def _find_fragment_edges(radius: float, probes: pa.Table, block: pa.Table) -> Matches:
    """Return edges between adjacent fragments, deduplicated to one per fragment pair."""
    probe_rows, block_rows = _find_lower_ranks_in_radius(radius, probes, block)
    _, first_indices = np.unique(
        probes["below_rank"].to_numpy()[probe_rows] * block.num_rows + block_rows,
        return_index=True,
    )
    return probe_rows[first_indices], {
        "found": block["fragment"].take(block_rows[first_indices])
    }
