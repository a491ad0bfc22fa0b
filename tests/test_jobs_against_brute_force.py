"""Validate jobs with no SQL equivalent against brute-force reference implementations or model fit invariants."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests import brute_force
from tests.brute_force import load_export_wallets, load_log_wallets, squared_distances
from tests.comparing import run_sql
from walletlens import ModelSettings
from walletlens.domain import MODEL_FEATURES
from walletlens.plans import (
    behaviour,
    density,
    diagnostics,
    features,
    inputs_sql,
    models,
    run,
    streams,
)

CHECKED_JOBS = []


def checks_job(job):
    """Register the job in CHECKED_JOBS and parametrize the test over the non-empty datasets."""
    CHECKED_JOBS.append(job)
    return pytest.mark.parametrize(("job", "dataset"), [(job, "sample"), (job, "odd")])


def get_rows_by_wallet(
    table: pa.Table, wallets: brute_force.WalletTable, **filters: str
) -> pd.DataFrame:
    """Return the rows matching the filters, sorted by wallet, and assert there is exactly one per wallet."""
    for column, value in filters.items():
        table = table.filter(pc.field(column) == value)
    rows = table.sort_by("user_wallet").to_pandas()
    assert list(rows.user_wallet) == wallets.names
    return rows


def assert_scores_follow_labels(rows, wallets, train_wallets=None, train_labels=None):
    labels = rows.cluster.to_numpy()
    exact_scores = brute_force.exact_scores(
        train_wallets or wallets,
        labels if train_labels is None else train_labels,
        wallets.proxies,
        labels,
    )
    assert list(rows.credit_score) == [math.floor(score) for score in exact_scores]


def assert_good_kmeans(rows, wallets, k=10):
    vectors = wallets.vectors
    labels = rows.cluster.to_numpy()
    cluster_ids, means = brute_force.cluster_means(vectors, labels)
    assert list(cluster_ids) == list(range(k))
    assert (squared_distances(vectors, means).argmin(axis=1) == labels).mean() >= 0.99
    assert brute_force.kmeans_cost(
        vectors, labels
    ) <= 1.2 * brute_force.best_kmeans_cost(vectors, k)
    assert len(np.unique(np.c_[vectors, labels], axis=0)) == len(
        np.unique(vectors, axis=0)
    )
    assert_scores_follow_labels(rows, wallets)


def assert_good_mixture(labels, vectors):
    memberships, log_densities = brute_force.mixture_step(
        vectors, brute_force.one_hot_encode(labels), vectors
    )
    _, baseline_log_densities = brute_force.mixture_step(
        vectors, np.ones((len(vectors), 1)), vectors
    )
    assert set(labels) <= set(range(10))
    assert (np.unique(labels)[memberships.argmax(axis=1)] == labels).mean() >= 0.97
    assert log_densities.mean() > baseline_log_densities.mean()
    assert len(np.unique(np.c_[vectors, labels], axis=0)) == len(
        np.unique(vectors, axis=0)
    )


def expected_dbscan_assignments(train_wallets, new_wallets):
    labels, is_core = brute_force.dbscan(train_wallets.vectors)
    within_radius = (
        squared_distances(
            train_wallets.scale(new_wallets.features), train_wallets.vectors
        )
        <= 0.25
    )
    return [
        min(labels[is_neighbour & is_core], default=-1)
        for is_neighbour in within_radius
    ]


@checks_job(run.credit_scoring_run)
def test_full_run_scores_every_wallet_with_each_algorithm(job, data_dir, result):
    wallets = load_export_wallets(data_dir)
    assert result.column_names == [
        "algorithm",
        "user_wallet",
        "credit_score",
        "cluster",
    ]
    kmeans, dbscan, gmm = (
        get_rows_by_wallet(result, wallets, algorithm=name)
        for name in ("kmeans", "dbscan", "gmm")
    )
    assert_good_kmeans(kmeans, wallets)
    assert list(dbscan.cluster) == list(brute_force.dbscan(wallets.vectors)[0])
    assert_scores_follow_labels(dbscan, wallets)
    assert_good_mixture(gmm.cluster.to_numpy(), wallets.vectors)
    assert_scores_follow_labels(gmm, wallets)


@checks_job(run.tuned_scoring_run)
def test_tuned_run_applies_all_settings(job, data_dir, result):
    wallets = load_log_wallets(data_dir)
    raw_df = pd.DataFrame(wallets.features, columns=MODEL_FEATURES)
    proxies = (
        500 * raw_df.repay_to_borrow_ratio_usd
        - 8000 * raw_df.liquidation_ratio
        + raw_df.deposit_total_amount_usd / 1e10
    )
    wallets = wallets._replace(proxies=proxies.to_numpy())
    kmeans, dbscan, gmm = (
        get_rows_by_wallet(result, wallets, algorithm=name)
        for name in ("kmeans", "dbscan", "gmm")
    )
    labels_by_radius = {
        radius: brute_force.dbscan(wallets.vectors, radius / 100, 4)[0]
        for radius in (10, 20, 30, 40)
    }
    selected_radius = min(
        (
            radius
            for radius, labels in labels_by_radius.items()
            if 10 * (labels < 0).sum() <= len(labels)
        ),
        default=40,
    )
    assert list(dbscan.cluster) == list(labels_by_radius[selected_radius]) and set(
        dbscan.radius_hundredths
    ) == {selected_radius}
    assert_good_kmeans(kmeans, wallets, k=6)
    assert_good_mixture(gmm.cluster.to_numpy(), wallets.vectors)
    assert gmm.cluster.max() <= 5 and gmm.radius_hundredths.isna().all()
    for rows in (kmeans, dbscan, gmm):
        assert rows.weighted_proxy.to_numpy() == pytest.approx(wallets.proxies)
        # An exact score just below an integer can round up in double precision, so accept either floor.
        exact_scores = brute_force.exact_scores(
            wallets, rows.cluster.to_numpy(), wallets.proxies, rows.cluster
        )
        assert all(
            actual in (math.floor(exact), math.floor(float(exact)))
            for actual, exact in zip(rows.credit_score, exact_scores)
        )


@checks_job(run.cleaned_log_scores)
def test_cleaned_log_scores_use_dbscan_fitted_on_cleaned_data(job, data_dir, result):
    wallets = brute_force.wallets_of(data_dir, inputs_sql.CLEANED_LOG)
    rows = get_rows_by_wallet(result, wallets)
    for name in set(rows.columns) & set(MODEL_FEATURES):
        assert rows[name].to_numpy() == pytest.approx(
            wallets.features[:, MODEL_FEATURES.index(name)], rel=1e-9
        )
    assert rows.behavior_proxy.to_numpy() == pytest.approx(wallets.proxies, rel=1e-9)
    assert list(rows.cluster) == list(brute_force.dbscan(wallets.vectors)[0])
    assert_scores_follow_labels(
        rows, wallets._replace(proxies=rows.behavior_proxy.to_numpy())
    )


@checks_job(models.saved_dbscan_gmm_scores)
def test_saved_dbscan_and_gmm_models_score_training_and_new_wallets(
    job, data_dir, result
):
    train_wallets = load_log_wallets(data_dir)
    new_wallets = load_export_wallets(data_dir)
    for algorithm in ("dbscan", "gmm"):
        train_rows = get_rows_by_wallet(
            result, train_wallets, algorithm=algorithm, population="train"
        )
        new_rows = get_rows_by_wallet(
            result, new_wallets, algorithm=algorithm, population="new"
        )
        labels = train_rows.cluster.to_numpy()
        assert_scores_follow_labels(train_rows, train_wallets)
        assert_scores_follow_labels(new_rows, new_wallets, train_wallets, labels)
        if algorithm == "dbscan":
            assert list(labels) == list(brute_force.dbscan(train_wallets.vectors)[0])
            assert list(new_rows.cluster) == expected_dbscan_assignments(
                train_wallets, new_wallets
            )
        else:
            assert_good_mixture(labels, train_wallets.vectors)
            memberships, _ = brute_force.mixture_step(
                train_wallets.vectors,
                brute_force.one_hot_encode(labels),
                train_wallets.scale(new_wallets.features),
            )
            assert (
                np.unique(labels)[memberships.argmax(axis=1)] == new_rows.cluster
            ).mean() >= 0.95


@checks_job(streams.stream_live_scoring)
def test_live_scoring_assigns_updated_wallets_to_pretrained_clusters(
    job, data_dir, result
):
    train_wallets = load_log_wallets(data_dir)
    updated_wallets = brute_force.wallets_of(data_dir, inputs_sql.LOG_AND_FEED)
    rows, (labels, _) = get_rows_by_wallet(result, updated_wallets), brute_force.dbscan(
        train_wallets.vectors
    )
    assert list(rows.cluster) == expected_dbscan_assignments(
        train_wallets, updated_wallets
    )
    assert_scores_follow_labels(rows, updated_wallets, train_wallets, labels)
    initial_scores = map(
        math.floor,
        brute_force.exact_scores(train_wallets, labels, train_wallets.proxies, labels),
    )
    assert rows.set_index("user_wallet").initial_score.dropna().to_dict() == dict(
        zip(train_wallets.names, initial_scores)
    )
    accepted = run_sql(
        f"SELECT user_wallet FROM {inputs_sql.MESSAGES} WHERE verdict = 'accepted'",
        data_dir,
    )
    assert Counter(dict(zip(rows.user_wallet, rows.feed_records))) == Counter(
        accepted["user_wallet"].to_pylist()
    )


@checks_job(density.dbscan_radius_sweep)
def test_radius_sweep_counts_match_brute_force(job, data_dir, result):
    expected = []
    for radius_hundredths in (10, 20, 30, 50):
        labels, is_core = brute_force.dbscan(
            load_log_wallets(data_dir).vectors, radius_hundredths / 100
        )
        sizes = np.bincount(labels[labels >= 0])
        point_kind_counts = (
            is_core.sum(),
            sizes.sum() - is_core.sum(),
            (labels < 0).sum(),
        )
        expected.append(
            (radius_hundredths, len(sizes), *point_kind_counts, sizes.max(initial=0))
        )
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == expected


@checks_job(density.dbscan_place_new_wallets)
def test_new_wallets_get_lowest_cluster_id_within_radius(job, data_dir, result):
    train_wallets = load_log_wallets(data_dir)
    new_wallets = load_export_wallets(data_dir)
    rows = get_rows_by_wallet(result, new_wallets)
    assert list(rows.cluster) == expected_dbscan_assignments(train_wallets, new_wallets)
    assert_scores_follow_labels(
        rows, new_wallets, train_wallets, brute_force.dbscan(train_wallets.vectors)[0]
    )


@checks_job(models.model_agreement)
def test_agreement_compares_all_algorithm_pairs(
    job, dataset, data_dir, result, run_job
):
    rows = result.to_pandas().set_index(["algorithm_a", "algorithm_b"])
    assert set(rows.index) == set(combinations(("kmeans", "dbscan", "gmm"), 2))
    assert (rows.num_wallets == len(load_log_wallets(data_dir).names)).all()
    assert rows.normalized_mutual_information.between(0, 1).all()
    assert rows.adjusted_rand_index["kmeans", "gmm"] > 0.2
    jobs = {
        "kmeans": models.kmeans_scores,
        "dbscan": density.dbscan_scores,
        "gmm": models.gmm_scores,
    }
    for pair, row in rows.iterrows():
        scores_a, scores_b = (
            get_rows_by_wallet(
                run_job(jobs[name], dataset), load_log_wallets(data_dir)
            ).credit_score
            for name in pair
        )
        assert row.score_rank_correlation == pytest.approx(
            scores_a.rank().corr(scores_b.rank())
        )
        assert row.mean_score_difference == pytest.approx(
            (scores_a - scores_b).abs().mean()
        )


@checks_job(density.dbscan_clusters)
def test_dbscan_clusters_match_brute_force(job, data_dir, result):
    wallets = load_log_wallets(data_dir)
    labels, is_core = brute_force.dbscan(wallets.vectors)
    rows = get_rows_by_wallet(result, wallets)
    assert list(rows.cluster) == list(labels)
    assert list(rows.point_kind) == brute_force.classify_points(labels, is_core)


@checks_job(density.dbscan_scores)
def test_dbscan_scores_match_brute_force(job, data_dir, result):
    wallets = load_log_wallets(data_dir)
    rows = get_rows_by_wallet(result, wallets)
    assert list(rows.cluster) == list(brute_force.dbscan(wallets.vectors)[0])
    assert_scores_follow_labels(rows, wallets)


def test_dbscan_scores_use_custom_radius(spark, data_dirs):
    wallets = load_log_wallets(data_dirs["sample"])
    scores = density.dbscan_scores(
        spark, data_dirs["sample"], settings=ModelSettings(radii=[0.2])
    )
    rows = get_rows_by_wallet(scores.toArrow(), wallets)
    assert list(rows.cluster) == list(brute_force.dbscan(wallets.vectors, 0.2)[0])
    assert_scores_follow_labels(rows, wallets)


@checks_job(density.dbscan_cluster_profiles)
def test_dbscan_profiles_match_per_cluster_aggregates(job, data_dir, result):
    wallets = load_log_wallets(data_dir)
    labels, _ = brute_force.dbscan(wallets.vectors)
    scores = np.array(
        list(
            map(
                math.floor,
                brute_force.exact_scores(wallets, labels, wallets.proxies, labels),
            )
        )
    )
    rows = result.sort_by("cluster").to_pylist()
    assert [row["cluster"] for row in rows] == list(np.unique(labels))
    for row in rows:
        mask = labels == row["cluster"]
        means = [*wallets.features[mask].mean(axis=0), wallets.proxies[mask].mean()]
        expected = [
            row["cluster"],
            mask.sum(),
            scores[mask].min(),
            scores[mask].max(),
            *means,
        ]
        assert list(row.values()) == pytest.approx(expected, rel=1e-9)


@checks_job(density.approx_dbscan_scores)
def test_approx_dbscan_is_bounded_by_exact_dbscan_at_inner_and_outer_radii(
    job, data_dir, result
):
    wallets = load_log_wallets(data_dir)
    rows = get_rows_by_wallet(result, wallets)
    labels = rows.cluster.to_numpy()
    (inner_labels, is_inner_core), (outer_labels, is_outer_core) = (
        brute_force.dbscan(wallets.vectors, r) for r in (0.5, 0.55)
    )
    assert (labels[inner_labels >= 0] >= 0).all() and (
        labels[outer_labels < 0] < 0
    ).all()
    assert all(
        len(set(labels[is_inner_core & (inner_labels == label)])) == 1
        for label in range(inner_labels.max() + 1)
    )
    assert all(
        len(set(outer_labels[is_outer_core & (labels == label)])) == 1
        for label in range(labels.max() + 1)
    )
    assert_scores_follow_labels(rows, wallets)


@checks_job(density.core_distances)
def test_core_distance_is_fifth_smallest_distance(job, data_dir, result):
    wallets = load_log_wallets(data_dir)
    expected = np.sqrt(
        np.sort(squared_distances(wallets.vectors, wallets.vectors), axis=1)[:, 4]
    )
    assert get_rows_by_wallet(
        result, wallets
    ).core_distance.to_numpy() == pytest.approx(expected, abs=1e-9, rel=0)


@checks_job(density.approx_similar_wallets)
def test_similar_wallets_are_within_tolerance_of_exact_nearest_neighbours(
    job, data_dir, result
):
    wallets = load_log_wallets(data_dir)
    distances = np.sqrt(squared_distances(wallets.vectors, wallets.vectors))
    rows = result.sort_by(
        [("user_wallet", "ascending"), ("place", "ascending")]
    ).to_pandas()
    assert list(zip(rows.user_wallet, rows.place)) == [
        (w, rank) for w in wallets.names for rank in range(1, 6)
    ]
    neighbour_indices = np.array(
        [wallets.names.index(wallet) for wallet in rows.similar_wallet]
    ).reshape(-1, 5)
    actual = rows.distance.to_numpy().reshape(-1, 5)
    assert all(
        len({index, *neighbours}) == 6
        for index, neighbours in enumerate(neighbour_indices)
    )
    assert actual == pytest.approx(
        np.take_along_axis(distances, neighbour_indices, axis=1), abs=1e-12
    )
    assert (np.diff(actual, axis=1) >= 0).all()
    assert (actual <= 1.2 * np.sort(distances, axis=1)[:, 1:6] + 1e-12).all()


@checks_job(models.kmeans_scores)
def test_kmeans_scores_satisfy_fit_invariants(job, data_dir, result):
    wallets = load_log_wallets(data_dir)
    assert_good_kmeans(get_rows_by_wallet(result, wallets), wallets)


@checks_job(models.kmeans_score_distribution)
def test_kmeans_distribution_matches_binned_scores(
    job, dataset, data_dir, result, run_job
):
    scores = run_job(models.kmeans_scores, dataset)["credit_score"].to_numpy()
    rows = result.to_pandas()
    assert list(rows.bin) == list(range(10))
    assert rows.num_wallets_closed.sum() == len(load_log_wallets(data_dir).names)
    assert (rows.num_wallets > 0).all()
    assert list(rows.num_wallets) == list(np.bincount(scores // 100)[:10])


@checks_job(models.ranked_kmeans_scores)
def test_ranked_kmeans_orders_bands_by_mean_proxy(job, data_dir, result):
    wallets = load_log_wallets(data_dir)
    rows = get_rows_by_wallet(result, wallets).assign(proxy=wallets.proxies)
    band = rows.cluster.map(rows.groupby("cluster").proxy.mean().rank() - 1)
    assert rows.credit_score.between(100 * band, 100 * band + 100).all()
    assert (
        rows.assign(band=band)
        .sort_values(["band", "proxy"])
        .credit_score.is_monotonic_increasing
    )


@checks_job(models.custom_feature_scores)
def test_custom_feature_scores_ignore_unknown_feature(job, data_dir, result):
    known_features = tuple(
        name for name in models.CONDUCT_FEATURES if name != "flashloan_num_actions"
    )
    wallets = load_log_wallets(data_dir, known_features)
    assert_good_kmeans(get_rows_by_wallet(result, wallets), wallets, k=5)


@checks_job(models.saved_model_scores)
def test_saved_model_scores_new_wallets_with_training_scaler(job, data_dir, result):
    train_wallets = load_log_wallets(data_dir)
    new_wallets = load_export_wallets(data_dir)
    train_rows = get_rows_by_wallet(result, train_wallets, population="train")
    new_rows = get_rows_by_wallet(result, new_wallets, population="new")
    assert_good_kmeans(train_rows, train_wallets)
    _, means = brute_force.cluster_means(
        train_wallets.vectors, train_rows.cluster.to_numpy()
    )
    assert (
        squared_distances(train_wallets.scale(new_wallets.features), means).argmin(
            axis=1
        )
        == new_rows.cluster
    ).mean() >= 0.97
    assert_scores_follow_labels(
        new_rows, new_wallets, train_wallets, train_rows.cluster.to_numpy()
    )


@checks_job(models.kmeans_k_sweep)
def test_k_sweep_reports_correct_cluster_sizes_and_costs(job, data_dir, result):
    vectors = load_log_wallets(data_dir).vectors
    rows_by_k = dict(list(result.sort_by("cluster").to_pandas().groupby("k")))
    assert list(rows_by_k) == [2, 5, 8, 10, 12]
    for k, rows in rows_by_k.items():
        centres = rows[list(MODEL_FEATURES)].to_numpy()
        distances = squared_distances(vectors, centres)
        labels = distances.argmin(axis=1)
        assert list(rows.cluster) == list(range(k))
        assert list(rows.num_wallets) == list(np.bincount(labels))
        assert rows.within_cost.to_numpy() == pytest.approx(
            np.bincount(labels, distances.min(axis=1))
        )
        assert (
            np.linalg.norm(
                centres - brute_force.cluster_means(vectors, labels)[1], axis=1
            ).max()
            <= 0.02
        )
        assert rows.within_cost.sum() <= 1.25 * brute_force.best_kmeans_cost(vectors, k)


@checks_job(models.kmeans_seed_stability)
def test_seed_stability_range_contains_default_seed_score(
    job, dataset, data_dir, result, run_job
):
    wallets = load_log_wallets(data_dir)
    rows = get_rows_by_wallet(result, wallets)
    assert list(rows.first_seed_score) == list(
        get_rows_by_wallet(run_job(models.kmeans_scores, dataset), wallets).credit_score
    )
    assert (rows.num_seeds == 5).all()
    assert rows.first_seed_score.between(rows.min_score, rows.max_score).all()
    assert rows.mean_score.between(rows.min_score, rows.max_score).all()
    assert (rows.score_stddev <= rows.score_range / 2).all()
    assert ((rows.score_stddev == 0) == (rows.score_range == 0)).all()


@checks_job(models.gmm_scores)
def test_gmm_scores_satisfy_fit_invariants(job, data_dir, result):
    wallets = load_log_wallets(data_dir)
    rows = get_rows_by_wallet(result, wallets)
    assert_good_mixture(rows.cluster.to_numpy(), wallets.vectors)
    assert_scores_follow_labels(rows, wallets)


@checks_job(models.gmm_memberships)
def test_gmm_memberships_are_stable_after_extra_em_step(job, data_dir, result):
    wallets = load_log_wallets(data_dir)
    pivoted = result.to_pandas().pivot(
        index="user_wallet", columns="component", values="probability"
    )
    assert list(pivoted.columns) == list(range(10))
    memberships = pivoted.loc[wallets.names].to_numpy()
    vectors = wallets.vectors
    assert (
        memberships.min() >= 0
        and memberships.max() <= 1
        and memberships.sum(axis=1) == pytest.approx(1)
    )
    assert (
        np.abs(brute_force.mixture_step(vectors, memberships, vectors)[0] - memberships)
        .sum(axis=1)
        .mean()
        <= 0.05
    )
    assert len(np.unique(np.c_[vectors, memberships], axis=0)) == len(
        np.unique(vectors, axis=0)
    )
    assert_good_mixture(memberships.argmax(axis=1), vectors)


@checks_job(models.gmm_component_sweep)
def test_component_sweep_marks_lowest_bic_as_best(job, data_dir, result):
    vectors = load_log_wallets(data_dir).vectors
    _, baseline_log_densities = brute_force.mixture_step(
        vectors, np.ones((len(vectors), 1)), vectors
    )
    rows = result.sort_by("num_components").to_pandas()
    deviance = -2 * len(vectors) * rows.mean_log_likelihood
    assert list(rows.num_components) == list(range(2, 13))
    assert (rows.mean_log_likelihood > baseline_log_densities.mean()).all()
    assert list(rows.num_parameters) == list(190 * rows.fitted_components - 1)
    assert list(rows.aic) == pytest.approx(list(deviance + 2 * rows.num_parameters))
    assert list(rows.bic) == pytest.approx(
        list(deviance + math.log(len(vectors)) * rows.num_parameters)
    )
    assert list(rows.index[rows.is_best]) == [rows.bic.idxmin()]


@checks_job(models.kmeans_from_segments)
def test_kmeans_from_segments_matches_lloyds_algorithm(job, data_dir, result):
    wallets = load_log_wallets(data_dir)
    cluster_ids, centres = brute_force.cluster_means(wallets.vectors, wallets.segments)
    rows = get_rows_by_wallet(result, wallets)
    assert list(rows.cluster) == list(
        cluster_ids[brute_force.lloyd(wallets.vectors, centres)]
    )
    assert_scores_follow_labels(rows, wallets)


@checks_job(models.gmm_from_segments)
def test_gmm_from_segments_matches_ten_em_steps(job, data_dir, result):
    wallets = load_log_wallets(data_dir)
    memberships = brute_force.one_hot_encode(wallets.segments)
    for _ in range(11):
        memberships, log_densities = brute_force.mixture_step(
            wallets.vectors, memberships, wallets.vectors
        )
    cluster_ids, _ = brute_force.cluster_means(wallets.vectors, wallets.segments)
    rows = get_rows_by_wallet(result, wallets)
    assert list(rows.cluster) == list(cluster_ids[memberships.argmax(axis=1)])
    assert rows.probability.to_numpy() == pytest.approx(
        memberships.max(axis=1), rel=1e-8
    )
    assert rows.log_density.to_numpy() == pytest.approx(log_densities, rel=1e-8)


@checks_job(models.segment_silhouette)
def test_silhouettes_match_pairwise_computation(job, data_dir, result):
    wallets = load_log_wallets(data_dir)
    distances = squared_distances(wallets.vectors, wallets.vectors)
    cluster_masks = {
        cluster_id: wallets.segments == cluster_id
        for cluster_id in sorted(set(wallets.segments) - {-1})
    }
    rows = result.sort_by("cluster").to_pylist()
    assert len(rows) == len(cluster_masks)
    for row, (cluster_id, mask) in zip(rows, cluster_masks.items()):
        intra_dist = distances[mask][:, mask].sum(axis=1) / max(mask.sum() - 1, 1)
        inter_dist = np.min(
            [
                distances[mask][:, other].mean(axis=1)
                for other in cluster_masks.values()
                if other is not mask
            ],
            0,
        )
        silhouette = (
            ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)).mean()
            if mask.sum() > 1
            else 0
        )
        cost = brute_force.kmeans_cost(wallets.vectors[mask], wallets.segments[mask])
        assert list(row.values()) == pytest.approx(
            [cluster_id, mask.sum(), silhouette, cost], rel=1e-9
        )


@checks_job(diagnostics.liquidation_risk_model)
def test_risk_model_has_higher_holdout_auc_than_proxy(job, data_dir, result):
    sql = f"SELECT user_wallet, behavior_proxy, liquidated FROM {inputs_sql.OCTOBER_OUTCOMES} ORDER BY user_wallet"
    holdout = run_sql(sql, data_dir).to_pandas()
    rows = result.sort_by("user_wallet").to_pandas()
    assert list(rows.user_wallet) == list(holdout.user_wallet)
    assert rows.liquidation_risk.between(0, 1).all()
    outcomes = holdout.liquidated.to_numpy()
    model_auc = brute_force.roc_auc(rows.liquidation_risk.to_numpy(), outcomes)
    assert model_auc > brute_force.roc_auc(-holdout.behavior_proxy.to_numpy(), outcomes)


@checks_job(features.approx_rank_scaled_features)
def test_rank_scaling_approximates_exact_percentile_rank(job, data_dir, result):
    wallets = load_log_wallets(data_dir)
    rows = get_rows_by_wallet(result, wallets)
    for feature, values in zip(MODEL_FEATURES, wallets.features.T):
        order = np.argsort(values)
        actual = rows[feature].to_numpy()[order]
        sorted_values = values[order]
        assert actual == pytest.approx(
            np.searchsorted(sorted_values, sorted_values) / len(values), abs=0.004
        )
        assert (
            actual[0] == 0
            and (np.diff(actual) >= 0).all()
            and not np.diff(actual)[np.diff(sorted_values) == 0].any()
        )


@checks_job(behaviour.approx_amount_quantiles)
def test_amount_quantiles_are_within_rank_tolerance(job, data_dir, result):
    sql = f"""SELECT action_name, asset_symbol, list(amount_usd) AS amounts FROM {inputs_sql.TRANSACTIONS}
              WHERE {inputs_sql.KNOWN_ACTION} AND asset_symbol IS NOT NULL AND isfinite(amount_usd) GROUP BY ALL"""
    groups = {
        (g["action_name"], g["asset_symbol"]): g["amounts"]
        for g in run_sql(sql, data_dir).to_pylist()
    }
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        amounts = np.array(groups[row["action_name"], row["asset_symbol"]])
        assert row["num_values"] == len(amounts)
        for quantile, estimate in (
            (0.5, row["p50_usd"]),
            (0.9, row["p90_usd"]),
            (0.99, row["p99_usd"]),
        ):
            assert (amounts < estimate).mean() <= quantile + 0.005
            assert (amounts <= estimate).mean() >= quantile - 0.005


@checks_job(behaviour.approx_active_wallets)
def test_active_wallet_estimates_are_within_tolerance(job, data_dir, result):
    sql = f"""SELECT tx_time::DATE AS day, list(user_wallet) AS wallets FROM {inputs_sql.TRANSACTIONS}
              WHERE user_wallet IS NOT NULL AND tx_time IS NOT NULL GROUP BY ALL"""
    wallets_by_day = {
        row["day"]: row["wallets"] for row in run_sql(sql, data_dir).to_pylist()
    }
    assert result.num_rows == len(wallets_by_day)
    for row in result.to_pylist():
        day_wallets = wallets_by_day[row["tx_date"]]
        trailing_wallets = set().union(
            *(
                wallets
                for day, wallets in wallets_by_day.items()
                if 0 <= (row["tx_date"] - day).days < 30
            )
        )
        assert row["num_rows"] == len(day_wallets)
        assert row["day_wallets"] == pytest.approx(
            len(set(day_wallets)), rel=0.03, abs=1
        )
        assert row["trailing_wallets"] == pytest.approx(
            len(trailing_wallets), rel=0.03, abs=1
        )


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("job", CHECKED_JOBS)
def test_empty_input_returns_no_rows_or_zero_counts(job, result):
    if job is density.dbscan_radius_sweep:
        assert sorted(tuple(row.values()) for row in result.to_pylist()) == [
            (radius, 0, 0, 0, 0, 0) for radius in (10, 20, 30, 50)
        ]
    elif job is models.kmeans_score_distribution:
        assert result["num_wallets_closed"].to_pylist() == [0] * 10
    else:
        assert result.num_rows == 0


@pytest.mark.parametrize("dataset", ["lone"])
@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            run.credit_scoring_run,
            [("dbscan", "", 0, -1), ("gmm", "", 500, 0), ("kmeans", "", 500, 0)],
        ),
        (density.dbscan_place_new_wallets, [("", 0, -1)]),
        (density.core_distances, [("", None)]),
        (density.approx_similar_wallets, []),
        (models.saved_model_scores, [("new", "", 500, 0), ("train", "", 500, 0)]),
        (models.kmeans_from_segments, [("", 500, 3)]),
        (models.gmm_memberships, [("", 0, 1)]),
        (models.segment_silhouette, [(3, 1, 0, 0)]),
        (diagnostics.proxy_percentile_scores, [("", 0, 0, 500)]),
        (diagnostics.liquidation_risk_model, [("", 0)]),
    ],
)
def test_single_wallet_input(job, expected, result):
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == expected
