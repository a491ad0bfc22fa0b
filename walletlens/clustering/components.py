"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from walletlens import limits
from walletlens.operators.grouping import group_and_aggregate
from walletlens.operators.joins import lookup_join
from walletlens.workspace import (
    SizedFrame,
    count_materialized,
    materialize,
    materialize_and_count,
    write_out,
)


def component_roots(edges: DataFrame) -> SizedFrame:
    """Map each ``node`` in the two-column ``edges`` to its ``root``, the smallest node in its component.

    Root nodes are omitted. Large graphs are contracted by alternating large-star and small-star steps, which
    converge in O(log^2 n) rounds (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    Once the remaining edges fit in a single task, that task computes the components locally.
    """
    links = materialize_and_count(_canonicalize_edges(edges))
    while links.rows > limits.TASK_ROWS.of(edges.sparkSession):
        contracted = count_materialized(
            write_out(_small_star(materialize(_large_star(links.frame))))
        )
        if (
            contracted.rows == links.rows
            and contracted.frame.subtract(links.frame).isEmpty()
        ):
            return contracted
        links = contracted
    return (
        materialize_and_count(
            links.frame.coalesce(1)
            .groupBy()
            .applyInArrow(_find_local_roots, links.frame.schema)
        )
        if links.rows
        else links
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger node to its smaller one, and deduplicate."""
    pairs = edges.toDF("one", "other").filter("one != other")
    return pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    ).distinct()


def _with_smallest_neighbour(edges: DataFrame, links: DataFrame) -> DataFrame:
    min_neighbours = materialize_and_count(
        group_and_aggregate(links, ["node"], "min(root) AS smallest")
    )
    return lookup_join(edges, min_neighbours, ["node"], "root")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    reversed_edges = links.selectExpr("root AS node", "node AS root")
    return _canonicalize_edges(
        _with_smallest_neighbour(reversed_edges, links).selectExpr(
            "root", "coalesce(smallest, node)"
        )
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    return _canonicalize_edges(
        _with_smallest_neighbour(links, links).selectExpr(
            "IF(root = smallest, node, root)", "smallest"
        )
    )


def _find_local_roots(links: pa.Table) -> pa.Table:
    node_ids = pc.unique(
        pa.chunked_array([*links["node"].chunks, *links["root"].chunks])
    ).sort()
    src, dst = (
        pc.index_in(links[column], node_ids).to_numpy() for column in ("node", "root")
    )
    parents = np.arange(len(node_ids))
    while (parents[src] != parents[dst]).any():
        endpoint_roots = parents[src], parents[dst]
        np.minimum.at(parents, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    non_root_indices = np.flatnonzero(parents != np.arange(len(node_ids)))
    return pa.table(
        {
            "node": node_ids.take(non_root_indices),
            "root": node_ids.take(parents[non_root_indices]),
        }
    )
