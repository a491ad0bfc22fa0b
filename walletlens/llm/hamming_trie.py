"""Hamming distance self-join of 64-bit fingerprints by traversing node pairs in a binary trie.

Each node pair tracks the Hamming distance between its prefixes and is pruned, along with its descendants, once that
exceeds the threshold. By the pigeonhole principle, two matching fingerprints are within half the threshold on at
least one 32-bit half. We therefore use two tries, one starting with each half, and apply half the threshold in their
top 32 levels. This keeps the number of candidate pairs per node roughly linear in the depth rather than cubic.

Spark traverses the upper levels by joining node tables. A pair is assigned to a task once it is small enough, so
dense regions are split at deeper levels. Each task finishes the traversal in NumPy and emits a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.limits import Limit
from walletlens.operators.frames import create_small_df
from walletlens.operators.joins import lookup_join
from walletlens.workspace import write_out, write_and_count

# Maximum fingerprints per node for a node pair to be processed by a single task.
TRIE_TASK_FINGERPRINTS = Limit("trieTaskFingerprints", 32_768)

_BITS = 64
_HALF = _BITS // 2
_LEVELS_PER_JOIN = 4
_PAIRS_PER_BATCH = 1 << 15


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``one``, ``other``) spanning the connected components of pairs within ``max_distance``.

    ``fingerprints`` must be cheap to read and have distinct values in its ``fingerprint`` column.
    """
    if not 0 <= max_distance <= _BITS:
        raise ValueError(
            f"max_distance must lie between 0 and {_BITS}, not {max_distance}"
        )
    swapped = F.shiftleft("fingerprint", _HALF).bitwiseOR(
        F.shiftrightunsigned("fingerprint", _HALF)
    )
    keys = fingerprints.select(
        F.posexplode(F.array("fingerprint", swapped)).alias("trie", "key")
    )

    pairs, depths = _task_pairs(keys, max_distance)
    tasks_by_node = write_and_count(
        pairs.withColumn("node", F.explode(F.array_distinct(F.array("one", "other"))))
        .groupBy("trie", "depth", "node")
        .agg(F.collect_list(F.struct("one", "other")).alias("tasks"))
    )
    key_prefixes = keys.withColumn("depth", F.explode(F.lit(depths))).withColumn(
        "node", _prefix(F.col("depth"))
    )

    def traverse_pair(group: pa.Table) -> pa.Table:
        sorted_keys = np.sort(group["key"].to_numpy().view(np.uint64))
        src, dst = _build_spanning_forest(
            sorted_keys,
            near_pairs(sorted_keys, group["depth"][0].as_py(), max_distance),
        )
        if group["trie"][0].as_py():
            src, dst = (key << _HALF | key >> _HALF for key in (src, dst))
        return pa.table({"one": src.view(np.int64), "other": dst.view(np.int64)})

    return (
        lookup_join(
            key_prefixes, tasks_by_node, ["trie", "depth", "node"], "key", "inner"
        )
        .select("trie", "depth", "key", F.inline("tasks"))
        .groupBy("trie", "depth", "one", "other")
        .applyInArrow(traverse_pair, "one BIGINT, other BIGINT")
    )


def near_pairs(
    keys: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for keys within ``max_distance`` under a node pair at the given depth.

    ``keys`` must be distinct and sorted, with one ``depth``-bit prefix (a node paired with itself) or two. Pairs
    whose first halves differ by more than half of ``max_distance`` may be skipped; the other trie finds them.
    """
    cumulative_ones = np.zeros((_BITS, len(keys) + 1), np.int32)
    for level in range(depth, _BITS):
        np.cumsum(keys >> (_BITS - 1 - level) & 1, out=cumulative_ones[level, 1:])

    # A node is an index range into `keys`. Each column of `pairs` holds two ranges and their prefix Hamming distance.
    prefixes = keys >> (_BITS - depth)
    right_start = int(np.searchsorted(prefixes, prefixes[-1]))
    root_pair = [
        0,
        right_start or len(keys),
        right_start,
        len(keys),
        int(prefixes[0] ^ prefixes[-1]).bit_count(),
    ]
    stack = [(depth, np.array(root_pair, np.int32)[:, None])]
    while stack:
        level, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            threshold = max_distance // 2 if level < _HALF else max_distance
            children = _child_pairs(
                pairs[:, ~is_leaf_pair], cumulative_ones[level], threshold
            )
            starts = range(0, children.shape[1], _PAIRS_PER_BATCH)
            stack.extend(
                (level + 1, children[:, start : start + _PAIRS_PER_BATCH])
                for start in starts
            )


def _child_pairs(
    pairs: np.ndarray, cumulative_ones: np.ndarray, threshold: int
) -> np.ndarray:
    """Return the unique pairs of non-empty child nodes within the distance threshold."""

    def split_node(
        start: np.ndarray, stop: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        middle = stop - (cumulative_ones[stop] - cumulative_ones[start])
        return (start, middle), (middle, stop)

    candidates = []
    right_children = split_node(pairs[2], pairs[3])
    for left_bit, left in enumerate(split_node(pairs[0], pairs[1])):
        for right_bit, right in enumerate(right_children):
            dist = pairs[4] + (left_bit ^ right_bit)
            valid = np.flatnonzero(
                (dist <= threshold)
                & (left[0] < left[1])
                & (right[0] < right[1])
                & (left[0] <= right[0])
            )
            candidates.append(np.stack([row[valid] for row in (*left, *right, dist)]))
    return np.hstack(candidates)


def _build_spanning_forest(
    keys: np.ndarray, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Use union-find to pair each non-root key with the smallest key in its connected component."""
    roots = np.arange(len(keys))
    for src, dst in edges:
        while (roots[src] != roots[dst]).any():
            endpoint_roots = roots[src], roots[dst]
            np.minimum.at(
                roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(keys))
    return keys[has_parent], keys[roots[has_parent]]


def _prefix(depth: Column) -> Column:
    return F.call_function("shiftrightunsigned", F.col("key"), _BITS - depth)


def _task_pairs(keys: DataFrame, max_distance: int) -> tuple[DataFrame, list[int]]:
    """Return the shallowest candidate node pairs that fit in a single task, and their depths."""
    max_node_size = TRIE_TASK_FINGERPRINTS.of(keys.sparkSession)
    parent_pairs = create_small_df(
        keys.sparkSession,
        [(0, 0, 0), (1, 0, 0)],
        "trie INT, one_parent BIGINT, other_parent BIGINT",
    )
    pairs_by_depth = {}
    for depth in range(_LEVELS_PER_JOIN, _BITS + 1, _LEVELS_PER_JOIN):
        nodes = (
            keys.groupBy("trie", _prefix(F.lit(depth)).alias("node"))
            .count()
            .withColumn("parent", F.shiftrightunsigned("node", _LEVELS_PER_JOIN))
        )
        diff_bits = F.col("one").bitwiseXOR(F.col("other"))
        pairs = write_out(
            parent_pairs.join(
                nodes.toDF("trie", "one", "one_size", "one_parent"),
                ["trie", "one_parent"],
            )
            .join(
                nodes.toDF("trie", "other", "other_size", "other_parent"),
                ["trie", "other_parent"],
            )
            .filter("one_parent != other_parent OR one <= other")
            .filter(F.bit_count(diff_bits) <= max_distance)
            .filter(
                F.bit_count(F.shiftrightunsigned(diff_bits, max(depth - _HALF, 0)))
                <= max_distance // 2
            )
            .withColumn("fits", F.greatest("one_size", "other_size") <= max_node_size)
            .select("trie", F.lit(depth).alias("depth"), "one", "other", "fits")
        )
        any_fit, all_fit = pairs.selectExpr(
            "any(fits) IS NOT FALSE", "every(fits) IS NOT FALSE"
        ).first()
        if any_fit:
            pairs_by_depth[depth] = pairs.filter("fits")
        if all_fit:
            break
        parent_pairs = pairs.filter("NOT fits").selectExpr(
            "trie", "one AS one_parent", "other AS other_parent"
        )
    return reduce(DataFrame.unionByName, pairs_by_depth.values()), list(pairs_by_depth)
