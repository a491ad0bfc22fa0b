"""Model selection diagnostics: hyperparameter sweeps, seed stability and agreement between models."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.clustering import dbscan
from walletlens.clustering.kmeans import SEED, fit_kmeans_grid
from walletlens.clustering.mixture import fit_mixtures, log_likelihoods
from walletlens.clustering.population import Population
from walletlens.operators.bands import with_scores
from walletlens.operators.frames import create_small_df, union_with_label
from walletlens.operators.grouping import group_and_aggregate
from walletlens.workspace import materialize, run_concurrently


def kmeans_sweep(population: Population, cluster_counts: Sequence[int]) -> DataFrame:
    """Fit K-Means for each ``k`` and return the size, cost and scaled centre of every cluster."""
    models = fit_kmeans_grid(population.points, [(k, SEED) for k in cluster_counts])
    rows = [
        (k, cluster, int(size), cost, *centre)
        for k, model in zip(cluster_counts, models)
        for cluster, (size, cost, centre) in enumerate(
            zip(model.sizes, model.costs, model.centres)
        )
    ]
    centre_schema = ", ".join(
        f"`{feature}` DOUBLE" for feature in population.scaler.features
    )
    schema = (
        f"k INT, cluster INT, num_wallets BIGINT, within_cost DOUBLE, {centre_schema}"
    )
    return create_small_df(population.wallets.sparkSession, rows, schema)


def mixture_sweep(population: Population, component_counts: Sequence[int]) -> DataFrame:
    """Return the mean log-likelihood, AIC and BIC for each component count. ``is_best`` flags the lowest BIC."""
    schema = (
        "num_components INT, fitted_components INT, converged BOOLEAN, num_parameters INT, "
        "mean_log_likelihood DOUBLE, aic DOUBLE, bic DOUBLE, is_best BOOLEAN"
    )
    spark = population.wallets.sparkSession
    num_wallets = population.wallets.count()
    if not num_wallets:
        return create_small_df(spark, [], schema)
    models = fit_mixtures(population.points, component_counts)
    rows = []
    for count, model, log_likelihood in zip(
        component_counts, models, log_likelihoods(population.points, models)
    ):
        num_params = model.free_parameters
        aic = 2 * num_params - 2 * log_likelihood
        bic = num_params * math.log(num_wallets) - 2 * log_likelihood
        rows.append(
            (
                count,
                len(model.numbers),
                model.converged,
                num_params,
                log_likelihood / num_wallets,
                aic,
                bic,
            )
        )
    best_row = min(rows, key=lambda row: row[-1])
    return create_small_df(spark, [(*row, row is best_row) for row in rows], schema)


def radius_sweep(
    population: Population,
    radius_hundredths: Sequence[int],
    min_wallets: int = dbscan.MIN_WALLETS,
) -> DataFrame:
    """Count DBSCAN clusters and core, border and noise wallets for each radius. All radii share one spatial index."""
    index = population.index()
    num_wallets = population.wallets.count()
    weights_df = population.points.frame.select("point_id", "weight")

    def evaluate_radius(hundredths: int) -> DataFrame:
        labels_df = dbscan.label_points(
            index, hundredths / 100, min_wallets
        ).points.frame
        cluster_sizes_df = group_and_aggregate(
            labels_df.join(weights_df, "point_id"),
            ["cluster"],
            "sum(weight) AS members",
            "sum(IF(point_kind = 'core', weight, 0)) AS cores",
        )
        return cluster_sizes_df.selectExpr(
            "count(*) AS num_clusters",
            "coalesce(sum(cores), 0) AS core_wallets",
            "coalesce(sum(members - cores), 0) AS border_wallets",
            f"{num_wallets} - coalesce(sum(members), 0) AS noise_wallets",
            "coalesce(max(members), 0) AS largest_cluster",
        )

    summaries = run_concurrently(
        population.wallets.sparkSession, evaluate_radius, radius_hundredths
    )
    return union_with_label(
        dict(zip(radius_hundredths, summaries)), "radius_hundredths"
    )


def seed_stability(
    population: Population,
    num_clusters: int,
    seeds: Sequence[int],
    band_order: str = "first_seen",
) -> DataFrame:
    """Measure how much each wallet's K-Means score varies when the model is refitted with different seeds."""
    models = fit_kmeans_grid(
        population.points, [(num_clusters, seed) for seed in seeds]
    )
    labelled_df = population.wallets.select(
        "user_wallet",
        "behavior_proxy",
        F.array(*(model.cluster() for model in models)).alias("clusters"),
    ).selectExpr(
        "user_wallet", "behavior_proxy", "posexplode(clusters) AS (fit, cluster)"
    )
    return group_and_aggregate(
        with_scores(labelled_df, band_order, ["fit"]),
        ["user_wallet"],
        "count(*) AS num_seeds",
        "max(IF(fit = 0, credit_score, NULL)) AS first_seed_score",
        "min(credit_score) AS min_score",
        "max(credit_score) AS max_score",
        "max(credit_score) - min(credit_score) AS score_range",
        "avg(credit_score) AS mean_score",
        "stddev_pop(credit_score) AS score_stddev",
    )


def agreement(scores: Mapping[str, DataFrame]) -> DataFrame:
    """Compute cluster and score agreement metrics for each pair of named score tables over the same wallets.

    The adjusted Rand index (ARI) and normalised mutual information (NMI) are 1 for identical clusterings and near 0
    for independent ones. The Spearman rank correlation is null if either table has only one distinct score.
    """
    score_dfs = [
        df.selectExpr("user_wallet", f"struct(cluster, credit_score) AS `{name}`")
        for name, df in scores.items()
    ]
    joined_df = materialize(
        reduce(lambda left, right: left.join(right, "user_wallet"), score_dfs)
    )
    pair_structs = ", ".join(
        f"named_struct('algorithm_a', '{a}', 'algorithm_b', '{b}', 'a', `{a}`, 'b', `{b}`)"
        for a, b in combinations(scores, 2)
    )
    pairs_df = joined_df.selectExpr(f"inline(array({pair_structs}))")
    keys = ["algorithm_a", "algorithm_b"]
    return _cluster_agreement(pairs_df, keys).join(
        _score_agreement(pairs_df, keys), keys
    )


def _cluster_agreement(pairs_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ARI and NMI from sums over the contingency table's cells, marginals and grand total."""
    contingency_df = group_and_aggregate(
        pairs_df, [*keys, "a.cluster AS a", "b.cluster AS b"], "count(*) AS n"
    )
    counts_df = contingency_df.groupingSets(
        [[*keys, "a", "b"], [*keys, "a"], [*keys, "b"], keys], *keys, "a", "b"
    ).agg(F.sum("n").cast("double").alias("n"))
    level_filters = {
        "both": "a IS NOT NULL AND b IS NOT NULL",
        "a": "a IS NOT NULL AND b IS NULL",
        "b": "a IS NULL AND b IS NOT NULL",
        "all": "a IS NULL AND b IS NULL",
    }
    sums_df = group_and_aggregate(
        counts_df,
        keys,
        "CAST(max(n) AS BIGINT) AS num_wallets",
        *(
            f"sum(IF({condition}, n * (n - 1), 0)) AS pairs_{level}"
            for level, condition in level_filters.items()
        ),
        *(
            f"sum(IF({condition}, n * ln(n), 0)) AS logs_{level}"
            for level, condition in level_filters.items()
        ),
    )
    expected_index = "try_divide(pairs_a * pairs_b, pairs_all)"
    ari_expr = f"try_divide(pairs_both - {expected_index}, (pairs_a + pairs_b) / 2 - {expected_index})"
    nmi_expr = "try_divide(logs_both - logs_a - logs_b + logs_all, logs_all - (logs_a + logs_b) / 2)"
    return sums_df.selectExpr(
        *keys,
        "num_wallets",
        f"coalesce({ari_expr}, 1D) AS adjusted_rand_index",
        f"least(greatest(coalesce({nmi_expr}, 1D), 0D), 1D) AS normalized_mutual_information",
    )


def _score_agreement(pairs_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the Spearman correlation and mean absolute difference of the scores.

    Scores are integers up to 1000, so the number of distinct score pairs to rank is bounded.
    """
    counts_df = group_and_aggregate(
        pairs_df, [*keys, "a.credit_score AS a", "b.credit_score AS b"], "count(*) AS n"
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"

    def build_centred_rank_expr(score_col: str) -> str:
        running_count = f"sum(n) OVER ({partition_by} ORDER BY {score_col})"
        tie_count = f"sum(n) OVER ({partition_by}, {score_col})"
        return f"{running_count} - {tie_count} / 2 - sum(n) OVER ({partition_by}) / 2 AS rank_{score_col}"

    denominator = "sqrt(sum(n * rank_a * rank_a) * sum(n * rank_b * rank_b))"
    return group_and_aggregate(
        counts_df.selectExpr(
            "*", build_centred_rank_expr("a"), build_centred_rank_expr("b")
        ),
        keys,
        f"try_divide(sum(n * rank_a * rank_b), {denominator}) AS score_rank_correlation",
        "sum(n * abs(a - b)) / sum(n) AS mean_score_difference",
    )
