"""Tests for K-Means, Gaussian mixtures, agreement metrics and the risk model on synthetic data."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.comparing import assert_same_table
from tests.made_up import make_wallet_vectors_df
from tests.sessions import create_session_with_settings
from walletlens import limits
from walletlens.clustering import existing
from walletlens.clustering.kmeans import fit_kmeans, refine_kmeans
from walletlens.clustering.mixture import RIDGE, Mixture, fit_mixture, log_likelihoods
from walletlens.clustering.population import distinct_points
from walletlens.clustering.selection import agreement
from walletlens.operators.distributions import correlations
from walletlens.operators.frames import create_small_df
from walletlens.operators.risk import liquidation_risk
from walletlens.workspace import SizedFrame, materialize_and_count

RNG = np.random.default_rng(0)
CLUSTERED_VECTORS = np.repeat(
    [[0.1, 0.1], [0.5, 0.9], [0.9, 0.1]], 100, axis=0
) + RNG.uniform(-0.02, 0.02, (300, 2))
UNCLUSTERED_VECTORS = np.vstack([RNG.random((300, 3)), np.full((150, 3), 0.25)])


def make_partitioned_points(wallets):
    points = distinct_points(wallets)
    return SizedFrame(points.frame.repartition(3).checkpoint(), points.rows)


def collect_labels(wallets, cluster_expr):
    return (
        wallets.withColumn("cluster", cluster_expr)
        .orderBy("user_wallet")
        .toArrow()["cluster"]
        .to_numpy()
    )


@pytest.mark.parametrize("fit", [fit_kmeans, fit_mixture])
def test_fit_recovers_well_separated_clusters(tight_spark, fit):
    wallets = make_wallet_vectors_df(tight_spark, CLUSTERED_VECTORS)
    labels = collect_labels(
        wallets, fit(make_partitioned_points(wallets), 3).cluster()
    ).reshape(3, 100)
    assert sorted(map(set, labels.tolist()), key=min) == [{0}, {1}, {2}]


def test_kmeans_selects_best_initialization_and_reports_correct_cost(spark):
    points = distinct_points(make_wallet_vectors_df(spark, UNCLUSTERED_VECTORS))
    single_start = fit_kmeans(points, 8, starts=1)
    multi_start = fit_kmeans(points, 8)
    assert multi_start.costs.sum() < single_start.costs.sum()
    assert multi_start.costs.sum() == pytest.approx(
        brute_force.squared_distances(UNCLUSTERED_VECTORS, multi_start.centres)
        .min(axis=1)
        .sum()
    )
    assert multi_start.sizes.sum() == len(UNCLUSTERED_VECTORS)


@pytest.mark.parametrize("fit", [fit_kmeans, fit_mixture])
def test_fit_is_independent_of_partitioning_and_size_limits(spark, tight_spark, fit):
    default_df = make_wallet_vectors_df(spark, UNCLUSTERED_VECTORS)
    tight_df = make_wallet_vectors_df(tight_spark, UNCLUSTERED_VECTORS)
    default_model = fit(distinct_points(default_df), 5)
    tight_model = fit(make_partitioned_points(tight_df), 5)
    assert default_model.iterations == tight_model.iterations
    assert list(collect_labels(default_df, default_model.cluster())) == list(
        collect_labels(tight_df, tight_model.cluster())
    )
    centres_attr = "centres" if fit is fit_kmeans else "means"
    assert getattr(default_model, centres_attr) == pytest.approx(
        getattr(tight_model, centres_attr), abs=1e-12
    )


def test_kmeans_initialization_finds_single_outlier(tight_spark):
    vectors = np.vstack(
        [np.random.default_rng(1).random((2000, 2)) / 1000, [[1.0, 1.0]]]
    )
    assert sorted(
        fit_kmeans(
            distinct_points(make_wallet_vectors_df(tight_spark, vectors)), 2
        ).sizes
    ) == [1, 2000]


def test_refine_kmeans_breaks_ties_by_lowest_id_and_keeps_empty_cluster_centre(spark):
    wallets = make_wallet_vectors_df(spark, [[0.0], [1.0], [2.0]])
    model = refine_kmeans(
        distinct_points(wallets), np.array([[2.0], [0.0], [9.0]]), np.array([3, 5, 8])
    )
    assert list(collect_labels(wallets, model.cluster())) == [5, 3, 3]
    assert model.centres.ravel().tolist() == [1.5, 0, 9]


def test_single_component_gmm_matches_global_gaussian(tight_spark):
    points = make_partitioned_points(
        make_wallet_vectors_df(tight_spark, UNCLUSTERED_VECTORS)
    )
    mixture = fit_mixture(points, 1)
    assert mixture.means[0] == pytest.approx(UNCLUSTERED_VECTORS.mean(axis=0))
    assert mixture.covariances[0] == pytest.approx(
        np.cov(UNCLUSTERED_VECTORS.T, ddof=0) + RIDGE * np.eye(3)
    )
    _, log_densities = brute_force.mixture_step(
        UNCLUSTERED_VECTORS, np.ones((len(UNCLUSTERED_VECTORS), 1)), UNCLUSTERED_VECTORS
    )
    assert log_likelihoods(points, [mixture]) == pytest.approx([log_densities.sum()])


def test_posterior_is_independent_of_batch_size():
    vectors = np.random.default_rng(3).random((400, 18))
    splits = np.array_split(vectors, 3)
    means = [split.mean(axis=0) for split in splits]
    covariances = [np.cov(split.T) for split in splits]
    mixture = Mixture(
        np.arange(3), np.full(3, 1 / 3), np.array(means), np.array(covariances)
    )
    posteriors = np.hstack(
        [
            mixture.posterior(np.tile(vectors[0], (size, 1)))[0]
            for size in (1, 2, 7, 101)
        ]
    )
    assert np.unique(posteriors, axis=1).shape == (3, 1)


def test_refinement_finds_no_clusters_when_all_labels_are_noise(spark):
    wallets = make_wallet_vectors_df(spark, CLUSTERED_VECTORS).selectExpr(
        "*", "-1 AS cluster"
    )
    points = distinct_points(wallets)
    assert {
        row.cluster for row in existing.kmeans_from_labels(wallets, points).collect()
    } == {-1}
    assert existing.mixture_from_labels(wallets, points, 10).isEmpty()


@pytest.mark.parametrize("cluster", ["0", "CAST(right(user_wallet, 1) AS INT) % 2"])
def test_silhouettes_are_zero_for_single_cluster_or_identical_points(spark, cluster):
    wallets = make_wallet_vectors_df(spark, [[0.1, 0.7]] * 7).selectExpr(
        "*", f"{cluster} AS cluster"
    )
    assert {
        (row.mean_silhouette, row.within_cost)
        for row in existing.silhouettes(wallets).collect()
    } == {(0, 0)}


def test_constant_features_have_zero_variance_across_partitions(spark):
    df = spark.range(0, 196, 1, 4).selectExpr(
        "0.1D AS a", "0.7D AS b", "id / 7 AS c", "INT(id % 3 % 2) AS cluster"
    )
    assert [row.correlation for row in correlations(df, "abc").collect()] == [None] * 3
    silhouettes_df = existing.silhouettes(
        df.selectExpr("cluster", "array(a, b) AS vector")
    )
    assert [row.mean_silhouette for row in silhouettes_df.collect()] == [0, 0]


def test_results_are_independent_of_cluster_block_size(spark):
    def compute_results(clusters_per_block):
        session = create_session_with_settings(
            spark, {limits.BLOCK_CLUSTERS.key: clusters_per_block}
        )
        index_expr = "INT(right(user_wallet, 5))"
        label_expr = f"CASE WHEN {index_expr} = 0 THEN 40 WHEN {index_expr} % 9 = 0 THEN -1 ELSE INT({index_expr} div 6) * 3 END"
        wallets = make_wallet_vectors_df(session, CLUSTERED_VECTORS[::10]).selectExpr(
            "*", f"{label_expr} AS cluster"
        )
        points = distinct_points(wallets)
        refined = existing.kmeans_from_labels(wallets, points).drop("vector")
        tables = (
            refined,
            existing.mixture_from_labels(wallets, points, 2),
            existing.silhouettes(wallets),
        )
        return [table.toArrow() for table in tables]

    for multi_block, single_block in zip(compute_results(2), compute_results(100)):
        assert_same_table(multi_block, single_block)


def test_agreement_metrics_match_reference_formulas(spark):
    rng = np.random.default_rng(2)
    clusters = rng.integers(-1, 3, 60)
    a = pd.DataFrame({"score": rng.integers(0, 9, 60), "cluster": clusters})
    b = pd.DataFrame(
        {
            "score": a.score + rng.integers(0, 9, 60),
            "cluster": clusters + rng.integers(0, 2, 60),
        }
    )
    schema = "user_wallet INT, credit_score INT, cluster INT"
    tables = {"a": a, "b": b, "renamed": a.assign(cluster=5 - a.cluster)}
    agreement_df = agreement(
        {
            name: create_small_df(spark, table.itertuples(), schema)
            for name, table in tables.items()
        }
    )
    metrics_by_pair = {
        (row.algorithm_a, row.algorithm_b): list(row)[2:]
        for row in agreement_df.collect()
    }

    same_cluster_a, same_cluster_b = (
        np.array([x == y for x, y in combinations(table.cluster, 2)])
        for table in (a, b)
    )
    chance_agreement = same_cluster_a.mean() * same_cluster_b.mean()
    adjusted_rand_index = (
        (same_cluster_a & same_cluster_b).mean() - chance_agreement
    ) / ((same_cluster_a.mean() + same_cluster_b.mean()) / 2 - chance_agreement)

    def entropy(labels):
        return -sum(p * math.log(p) for p in labels.value_counts(normalize=True))

    normalized_mutual_info = 2 - 2 * entropy(10 * a.cluster + b.cluster) / (
        entropy(a.cluster) + entropy(b.cluster)
    )
    expected = [
        60,
        adjusted_rand_index,
        normalized_mutual_info,
        a.score.rank().corr(b.score.rank()),
        (b.score - a.score).mean(),
    ]
    assert metrics_by_pair["a", "b"] == pytest.approx(expected)
    assert metrics_by_pair["a", "renamed"] == pytest.approx([60, 1, 1, 1, 0])


@pytest.mark.parametrize(
    ("outcomes", "risk"), [([], 0), ([False, False], 0), ([True], 1)]
)
def test_risk_is_constant_for_empty_or_single_class_training_data(
    spark, outcomes, risk
):
    train_df = create_small_df(
        spark, enumerate(outcomes), "debt DOUBLE, liquidated BOOLEAN"
    )
    wallets = create_small_df(
        spark, [("a", 1), ("b", 5)], "user_wallet STRING, debt DOUBLE"
    )
    assert dict(liquidation_risk(train_df, wallets, ["debt"]).collect()) == {
        "a": risk,
        "b": risk,
    }


def test_risk_prediction_works_in_session_with_observed_metrics(spark):
    rows = [(f"w{debt:02d}", debt, debt >= 30) for debt in range(40)]
    wallets = materialize_and_count(
        create_small_df(
            create_session_with_settings(spark, {}),
            rows,
            "user_wallet STRING, debt DOUBLE, liquidated BOOLEAN",
        )
    )
    risks = [
        risk
        for _, risk in sorted(
            liquidation_risk(wallets.frame, wallets.frame, ["debt"]).collect()
        )
    ]
    assert len(risks) == 40 and (np.diff([0, *risks, 1]) > 0).all()
    assert np.mean(risks) == pytest.approx(0.25, abs=1e-3)
