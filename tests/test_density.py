"""Test DBSCAN and nearest neighbours against brute force, using small blocks to force a multi-level index."""

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.made_up import make_wallet_vectors_df
from tests.sessions import create_session_with_settings
from walletlens import limits
from walletlens.clustering import dbscan
from walletlens.clustering.arrays import nearest_centre, nearest_targets, within_radius
from walletlens.clustering.blocks import BlockIndex
from walletlens.clustering.components import component_roots
from walletlens.clustering.neighbours import (
    core_distances,
    nearest_wallets,
    similar_wallets,
)
from walletlens.clustering.population import distinct_points
from walletlens.clustering.visits import Comparison, probe_nodes
from walletlens.operators.frames import create_small_df
from walletlens.workspace import SizedFrame, run_concurrently

SMALL_BLOCKS = {limits.BLOCK_POINTS.key: 16, limits.BLOCK_FAN_OUT.key: 6}
NO_BROADCASTS = {
    **SMALL_BLOCKS,
    limits.BROADCAST_ROWS.key: 3,
    limits.TASK_ROWS.key: 150,
}


def generate_mixed_density_vectors(seed):
    """Generate dense blobs, a thin chain, a lattice spaced at exactly the radius, scattered points and duplicates."""
    rng = np.random.default_rng(seed)
    blobs = [
        rng.normal(rng.uniform(0, 6, 3), stddev, (150, 3))
        for stddev in (0.05, 0.1, 0.5)
    ]
    chain = np.outer(np.arange(80) * 0.25, [1, 0, 0]) + [0, 9, 0]
    lattice = rng.integers(0, 6, (150, 3)) * 0.5 + 10
    scattered = rng.uniform(0, 5, (250, 3))
    return rng.permutation(
        np.vstack([*blobs, chain, lattice, scattered, np.full((400, 3), 3.0)])
    )


def label(spark, vectors):
    wallets_df = make_wallet_vectors_df(spark, vectors)
    labels = dbscan.label_points(
        BlockIndex.build(distinct_points(wallets_df), len(vectors[0]))
    )
    return (
        labels,
        dbscan.label_wallets(wallets_df, labels)
        .orderBy("user_wallet")
        .toArrow()
        .to_pydict(),
    )


def make_core_point_index(spark, rows, blocks):
    """Build a two-level index over 2D core points, given as ``(block, vector, cluster)`` rows."""
    core_points_df = create_small_df(
        spark, rows, "node BIGINT, vector ARRAY<DOUBLE>, cluster INT"
    )
    return BlockIndex(
        SizedFrame(core_points_df.selectExpr("*", "'core' AS point_kind"), len(rows)),
        2,
        blocks,
        depth=2,
        fan_out=4,
    )


def assign_and_count_comparisons(spark, monkeypatch, labels, vectors):
    """Return the clusters assigned to new wallets and the total number of wallet-to-block comparisons."""
    comparison_count = spark.sparkContext.accumulator(0)
    original_compare = dbscan._lowest_rank_in_reach

    def count_and_compare(radius, probes, block):
        comparison_count.add(probes.num_rows)
        return original_compare(radius, probes, block)

    monkeypatch.setattr(dbscan, "_lowest_rank_in_reach", count_and_compare)
    assigned_df = (
        dbscan.CorePoints.of(labels)
        .place(make_wallet_vectors_df(spark, vectors))
        .select("user_wallet", "cluster")
    )
    return [
        cluster for _, cluster in sorted(assigned_df.collect())
    ], comparison_count.value


def test_shared_border_point_does_not_merge_clusters(spark):
    _, actual = label(
        spark, [[2.0]] * 4 + [[1.5], [1.0], [0.5]] + [[0.0]] * 4 + [[5.0]]
    )
    assert actual["cluster"] == [0] * 6 + [1] * 5 + [-1]
    assert actual["point_kind"] == ["core"] * 5 + ["border"] + ["core"] * 5 + ["noise"]


def test_labels_and_assignments_match_brute_force(spark):
    def check_case(case):
        seed, settings = case
        session = create_session_with_settings(spark, settings)
        vectors = generate_mixed_density_vectors(seed)
        labels, actual = label(session, vectors)
        expected, is_core = brute_force.dbscan(vectors)
        assert labels.depth >= 2
        assert actual["cluster"] == list(expected)
        assert actual["point_kind"] == brute_force.classify_points(expected, is_core)

        new_vectors = vectors + np.random.default_rng(seed).choice(
            [0, 0.25, 0.5], vectors.shape
        )
        assigned_df = (
            dbscan.CorePoints.of(labels)
            .place(make_wallet_vectors_df(session, new_vectors))
            .orderBy("user_wallet")
        )
        is_core_neighbour = (
            brute_force.squared_distances(new_vectors, vectors) <= 0.25
        ) & is_core
        assert [row.cluster for row in assigned_df.collect()] == [
            min(expected[mask], default=-1) for mask in is_core_neighbour
        ]

    run_concurrently(
        spark, check_case, [(0, NO_BROADCASTS), (1, SMALL_BLOCKS), (2, SMALL_BLOCKS)]
    )


def test_dense_cluster_assignment_probes_one_block_per_wallet(spark, monkeypatch):
    session = create_session_with_settings(spark, {limits.BLOCK_POINTS.key: 16})
    vectors = np.random.default_rng(0).uniform(0, 0.3, (300, 2))
    labels, _ = label(session, vectors)
    assert labels.depth == 1 and labels.blocks > 10
    assert assign_and_count_comparisons(
        session, monkeypatch, labels, vectors + 0.01
    ) == ([0] * 300, 300)


def test_distant_lower_id_cluster_in_shared_blocks_adds_no_comparisons(
    spark, monkeypatch
):
    dense_vectors = np.random.default_rng(0).uniform(0, 0.3, (200, 2))
    rows = [(i % 10, vector, 1) for i, vector in enumerate(dense_vectors.tolist())]
    rows += [(block, [5.0, block / 100], 0) for block in range(10)]
    labels = make_core_point_index(spark, rows, blocks=10)
    assert assign_and_count_comparisons(spark, monkeypatch, labels, dense_vectors) == (
        [1] * 200,
        200,
    )


def test_assigns_lowest_cluster_within_radius_when_block_has_more_clusters_than_bounding_boxes(
    spark, monkeypatch
):
    labels = make_core_point_index(
        spark,
        [(cluster % 2, [float(cluster), 0.0], cluster) for cluster in range(40)],
        blocks=2,
    )
    clusters, _ = assign_and_count_comparisons(
        spark, monkeypatch, labels, [[step + 0.5, 0.0] for step in range(41)]
    )
    assert clusters == [*range(40), -1]


def test_single_pair_at_exact_radius_merges_dense_clusters(spark):
    rng = np.random.default_rng(0)
    cluster_vectors = np.vstack(
        [rng.uniform(0.01, 0.24, (200, 2)), [[0, 0], [0.25, 0]]]
    )
    vectors = np.vstack(
        [
            cluster_vectors,
            cluster_vectors + [0.75, 0],
            cluster_vectors + [1.5 + 1e-9, 0],
        ]
    )
    _, actual = label(
        create_session_with_settings(spark, {limits.BLOCK_POINTS.key: 32}), vectors
    )
    assert actual["cluster"] == [0] * 404 + [1] * 202


@pytest.mark.parametrize(
    "settings", [SMALL_BLOCKS, NO_BROADCASTS], ids=["broadcast", "shuffled"]
)
def test_nearest_wallets_match_brute_force(spark, settings):
    vectors = generate_mixed_density_vectors(3)
    neighbours_df = nearest_wallets(
        make_wallet_vectors_df(create_session_with_settings(spark, settings), vectors),
        3,
        5,
    )
    actual = (
        neighbours_df.orderBy("user_wallet", "place")
        .toArrow()["distance"]
        .to_numpy()
        .reshape(-1, 5)
    )
    expected = np.sqrt(
        np.sort(brute_force.squared_distances(vectors, vectors), axis=1)[:, :5]
    )
    assert actual == pytest.approx(expected, abs=1e-12)


def test_deep_index_uses_no_extra_python_workers_per_task(spark, capsys):
    nearest_wallets(
        make_wallet_vectors_df(
            create_session_with_settings(spark, SMALL_BLOCKS),
            generate_mixed_density_vectors(3),
        ),
        3,
        5,
    ).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 2


def test_slack_prunes_blocks_within_approximation_bound(spark):
    vectors = np.random.default_rng(4).random((600, 18)) ** 4
    neighbours_df = nearest_wallets(
        make_wallet_vectors_df(
            create_session_with_settings(spark, SMALL_BLOCKS), vectors
        ),
        18,
        5,
        slack=1.0,
    )
    approximate = (
        neighbours_df.orderBy("user_wallet", "place")
        .toArrow()["distance"]
        .to_numpy()
        .reshape(-1, 5)
    )
    exact = np.sqrt(
        np.sort(brute_force.squared_distances(vectors, vectors), axis=1)[:, :5]
    )
    assert (approximate > exact + 1e-9).any() and (
        approximate <= 2 * exact + 1e-12
    ).all()


def test_too_few_wallets_yield_fewer_neighbours_and_null_core_distance(spark):
    wallets_df = make_wallet_vectors_df(spark, [[0.0], [0.0], [3.0]])
    assert [
        row.core_distance for row in core_distances(wallets_df, 1, 5).collect()
    ] == [None] * 3
    neighbours = (
        similar_wallets(wallets_df, 1, 5).orderBy("user_wallet", "place").collect()
    )
    assert [row.distance for row in neighbours] == [0, 3, 0, 3, 3, 3]


def test_block_sizes_stay_bounded_when_most_values_tie(spark):
    rng = np.random.default_rng(0)
    vectors = rng.random((3000, 8)) * (rng.random((3000, 8)) < 0.15)
    session = create_session_with_settings(
        spark, {limits.BLOCK_POINTS.key: 64, limits.BLOCK_FAN_OUT.key: 8}
    )
    points = distinct_points(make_wallet_vectors_df(session, vectors))
    block_sizes = [
        row["count"]
        for row in BlockIndex.build(points, 8)
        .points.frame.groupBy("node")
        .count()
        .collect()
    ]
    assert sum(block_sizes) == points.rows
    assert max(block_sizes) <= 4 * 64


@pytest.mark.parametrize("broadcast_rows", [1000, 1], ids=["broadcast", "shuffled"])
def test_task_memory_stays_bounded_with_high_probe_fan_out(spark, broadcast_rows):
    session = create_session_with_settings(
        spark, {limits.BROADCAST_ROWS.key: broadcast_rows}
    )
    columns = ["0L AS node", "id AS point_id", "array_repeat(DOUBLE(id), 18) AS vector"]
    probes_df = session.range(5000, numPartitions=1).selectExpr(*columns)

    def cross_join(probes, targets):
        probe_indices = np.repeat(np.arange(probes.num_rows), targets.num_rows)
        return probe_indices, {
            "pairs": np.full(len(probe_indices), len(probe_indices)),
            "held": np.full(len(probe_indices), pa.total_allocated_bytes()),
        }

    comparison = Comparison(cross_join, "pairs BIGINT, held BIGINT", fan_out=256)
    pairs_df = probe_nodes(
        probes_df,
        SizedFrame(session.range(256).selectExpr(*columns), 256),
        comparison,
        ["point_id", "vector"],
    )
    row_count, total, max_batch_pairs, max_allocated_bytes = pairs_df.selectExpr(
        "count(*)", "sum(vector[17])", "max(pairs)", "max(held)"
    ).first()
    assert (row_count, total) == (256 * 5000, 256 * sum(range(5000)))
    assert max_batch_pairs < 600_000 and max_allocated_bytes < 60e6


def test_connected_components_of_path_and_star_graphs(any_spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 220)),
        (7, 7),
        (900, 900),
        (500, 100),
    ]
    roots = component_roots(create_small_df(any_spark, edges, "one INT, other INT"))
    expected = {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 220), 500], 100),
    }
    assert sorted(map(tuple, roots.frame.collect())) == sorted(expected.items())


def test_near_ties_in_distance_are_resolved_exactly_far_from_origin():
    targets = np.array([[0.0], [1e6 + 0.5], [1e6 - 0.5], [1e6 + 0.5 + 1e-9]])
    query = np.array([[1e6]])
    assert within_radius(query, targets, 0.5).tolist() == [[False, True, True, False]]
    assert nearest_targets(query, targets, 3)[0].tolist() == [[1, 2, 3]]
    assert nearest_centre(query, targets[::-1]).tolist() == [1]
