"""Evaluate and deterministically refine existing cluster labels.

The number of clusters is unbounded, so their statistics stay in a table and wallets are compared with one block of
clusters at a time. Only one block is loaded at a time, on the driver or in a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens import limits
from walletlens.clustering.arrays import nearest_centre, squared_norms, to_matrix
from walletlens.clustering.fitting import PassRunner, make_batch_statistic
from walletlens.clustering.kmeans import KMeans, refine_kmeans
from walletlens.clustering.mixture import (
    Mixture,
    init_mixture_from_clusters,
    refine_mixture,
)
from walletlens.domain import NOISE
from walletlens.operators.frames import create_small_df
from walletlens.operators.grouping import count_measure, group_and_aggregate
from walletlens.operators.running import with_running_aggregates
from walletlens.workspace import SizedFrame, materialize_and_count, write_out

_Block = TypeVar("_Block")


class ClusterStats(NamedTuple):
    """Per-cluster ID, wallet count, mean vector and mean squared distance to that mean, sorted by ascending ID."""

    numbers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray


class _ModelBlocks(Generic[_Block]):
    """A model split into blocks. All but the first are spilled to shared storage and loaded on demand."""

    def __init__(self, spark: SparkSession, blocks: Iterable[_Block]) -> None:
        self._kept = [
            (
                write_out(
                    create_small_df(
                        spark, [(cloudpickle.dumps(block),)], "block BINARY"
                    )
                )
                if i
                else block
            )
            for i, block in enumerate(blocks)
        ]

    def __len__(self) -> int:
        return len(self._kept)

    def __iter__(self) -> Iterator[_Block]:
        return (
            cloudpickle.loads(stored.first()[0]) if i else stored
            for i, stored in enumerate(self._kept)
        )

    def fold(
        self, df: DataFrame, score_fn: Callable[[_Block], Column], merge_expr: str
    ) -> DataFrame:
        """Reduce the per-block scores into a ``found`` column using a SQL expression over ``found`` and ``next``."""
        for i, block in enumerate(self):
            scored = (write_out(df) if i else df).withColumn("next", score_fn(block))
            df = scored.withColumn("found", F.expr(merge_expr if i else "next")).drop(
                "next"
            )
        return df


def _exclude_noise(labelled: DataFrame) -> DataFrame:
    return labelled.filter(f"cluster != {NOISE}")


def _filter_to_block(
    df: DataFrame, cluster_column: str, cluster_ids: np.ndarray
) -> DataFrame:
    return df.filter(f"{cluster_column} BETWEEN {cluster_ids[0]} AND {cluster_ids[-1]}")


def compute_cluster_stats(labelled: DataFrame) -> Iterator[ClusterStats]:
    """Yield ``vector`` statistics for each non-noise ``cluster``, in blocks sorted by ascending cluster ID."""
    # Merging partial aggregates adds rounding error, so clamp the mean and force zero variance for constant values.
    axis_stats = group_and_aggregate(
        _exclude_noise(labelled).selectExpr(
            "cluster", "posexplode(vector) AS (axis, value)"
        ),
        ["cluster", "axis"],
        "count(*) AS size",
        "least(greatest(avg(value), min(value)), max(value)) AS mean",
        "IF(min(value) = max(value), 0D, var_pop(value)) AS variance",
    )
    cluster_stats = group_and_aggregate(
        axis_stats,
        ["cluster"],
        "max(size) AS size",
        "sort_array(collect_list(struct(axis, mean))).mean AS mean",
        "sum(variance) AS variance",
    )
    numbered = with_running_aggregates(
        materialize_and_count(cluster_stats), [], ["cluster"], [count_measure("place")]
    )
    block_size = limits.BLOCK_CLUSTERS.of(labelled.sparkSession)
    for block in range(math.ceil(numbered.rows / block_size)):
        block_stats = (
            numbered.frame.filter(f"place div {block_size} = {block}")
            .toArrow()
            .sort_by("cluster")
        )
        cluster_ids, sizes, variances = (
            block_stats[name].to_numpy() for name in ("cluster", "size", "variance")
        )
        yield ClusterStats(
            cluster_ids, sizes, to_matrix(block_stats["mean"]), variances
        )


def kmeans_from_labels(labelled: DataFrame, points: SizedFrame) -> DataFrame:
    """Reassign ``cluster`` using K-Means initialized from the cluster means. Noise points are included in the fit."""
    spark = labelled.sparkSession
    blocks = _ModelBlocks(
        spark,
        (
            KMeans(stats.means, stats.numbers)
            for stats in compute_cluster_stats(labelled)
        ),
    )
    if len(blocks) <= 1:
        model = next(iter(blocks), KMeans(np.empty((0, 0)), np.arange(0)))
        return labelled.withColumn(
            "cluster", refine_kmeans(points, model.centres, model.numbers).cluster()
        )

    while not all(block.settled for block in blocks):
        assigned = write_out(
            blocks.fold(points.frame, _nearest_in_block, "least(found, next)")
        )
        blocks = _ModelBlocks(
            spark, (_update_centres(block, assigned) for block in blocks)
        )
    assigned = blocks.fold(labelled, _nearest_in_block, "least(found, next)")
    return assigned.withColumn("cluster", F.col("found.cluster")).drop("found")


def _nearest_in_block(block: KMeans) -> Column:
    @F.arrow_udf("cost DOUBLE, cluster INT")
    def find_nearest_cluster(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        nearest = nearest_centre(points, block.centres)
        result_arrays = [
            squared_norms(points - block.centres[nearest]),
            block.numbers[nearest].astype(np.int32),
        ]
        return pa.StructArray.from_arrays(result_arrays, ["cost", "cluster"])

    return find_nearest_cluster("vector")


def _update_centres(block: KMeans, assigned: DataFrame) -> KMeans:
    block_points = _filter_to_block(assigned, "found.cluster", block.numbers).select(
        "vector", "weight"
    )
    totals = PassRunner.over(block_points).totals(
        [make_batch_statistic(block.statistics)]
    )
    return block.improved(
        totals[0]
        if totals
        else block.statistics(block.centres, np.zeros(len(block.centres)))
    )


class _Components(NamedTuple):
    """A block of mixture components with weights normalized to 1, and the block's weight in the full mixture."""

    mixture: Mixture
    share: float

    def measure(self) -> Column:
        """Return the block's log density at ``vector``, and the most likely component with its negative log density."""
        mixture = self.mixture
        log_block_weight = math.log(self.share)

        @F.arrow_udf("log_density DOUBLE, best STRUCT<surprise: DOUBLE, cluster: INT>")
        def score_vectors(vectors: pa.Array) -> pa.Array:
            clusters, probabilities, log_densities = mixture.likeliest(
                to_matrix(vectors)
            )
            neg_log_densities = -(
                log_densities + log_block_weight + np.log(probabilities)
            )
            best = pa.StructArray.from_arrays(
                [neg_log_densities, clusters], ["surprise", "cluster"]
            )
            return pa.StructArray.from_arrays(
                [log_densities + log_block_weight, best], ["log_density", "best"]
            )

        return score_vectors("vector")

    def improved(self, runner: PassRunner, wallet_count: int) -> _Components:
        """Run one EM step, weighting each point by this block's responsibility given its overall ``log_density``."""

        def compute_statistics(batch: pa.RecordBatch) -> np.ndarray:
            vectors = to_matrix(batch["vector"])
            responsibilities = np.exp(
                self.mixture.likeliest(vectors)[2]
                + math.log(self.share)
                - batch["log_density"].to_numpy()
            )
            weights = responsibilities * batch["weight"].to_numpy()
            return np.append(weights.sum(), self.mixture.statistics(vectors, weights))

        (totals,) = runner.totals([compute_statistics])
        return _Components(self.mixture.improved(totals[1:]), totals[0] / wallet_count)


_MERGE_DENSITIES_SQL = """struct(
    greatest(found.log_density, next.log_density) + log1p(exp(-abs(found.log_density - next.log_density)))
        AS log_density,
    least(found.best, next.best) AS best)"""


def mixture_from_labels(
    labelled: DataFrame, points: SizedFrame, iterations: int
) -> DataFrame:
    """Fit a mixture initialized from the labels; return ``cluster``, ``probability`` and ``log_density`` per wallet."""
    spark = labelled.sparkSession
    members = materialize_and_count(
        _exclude_noise(labelled).select("cluster", "vector")
    )
    if not members.rows:
        return create_small_df(
            spark,
            [],
            "user_wallet STRING, cluster INT, probability DOUBLE, log_density DOUBLE",
        )

    def init_components(stats: ClusterStats) -> _Components:
        block_members = _filter_to_block(members.frame, "cluster", stats.numbers)
        return _Components(
            init_mixture_from_clusters(block_members, stats.means, stats.numbers),
            stats.sizes.sum() / members.rows,
        )

    blocks = _ModelBlocks(
        spark, map(init_components, compute_cluster_stats(members.frame))
    )
    if len(blocks) == 1:
        mixture = refine_mixture(points, next(iter(blocks)).mixture, iterations)
        return labelled.select(
            "user_wallet", mixture.assignment().alias("found")
        ).select("user_wallet", "found.*")

    wallet_count = labelled.count()
    for _ in range(iterations):
        scored = blocks.fold(points.frame, _Components.measure, _MERGE_DENSITIES_SQL)
        runner = PassRunner.over(
            write_out(scored.select("vector", "weight", "found.log_density"))
        )
        updated_blocks = (block.improved(runner, wallet_count) for block in blocks)
        blocks = _ModelBlocks(
            spark, (block for block in updated_blocks if len(block.mixture.numbers))
        )
    return blocks.fold(
        labelled.select("user_wallet", "vector"),
        _Components.measure,
        _MERGE_DENSITIES_SQL,
    ).selectExpr(
        "user_wallet",
        "found.best.cluster",
        "exp(-found.best.surprise - found.log_density) AS probability",
        "found.log_density",
    )


def silhouettes(labelled: DataFrame) -> DataFrame:
    """Return the size, mean silhouette and cost of each non-noise cluster, using squared Euclidean distance.

    A wallet's mean squared distance to a cluster's members equals its squared distance to their mean plus their
    variance, so no pairwise distances are needed.
    """
    spark = labelled.sparkSession
    blocks = _ModelBlocks(spark, compute_cluster_stats(labelled))
    if not len(blocks):
        return create_small_df(
            spark,
            [],
            "cluster INT, num_wallets BIGINT, mean_silhouette DOUBLE, within_cost DOUBLE",
        )
    min_fields_sql = ", ".join(
        f"least(found.{name}, next.{name}) AS {name}"
        for name in ("cost", "inside", "outside")
    )
    distances = blocks.fold(
        _exclude_noise(labelled).select("cluster", "vector"),
        _mean_distances,
        f"struct({min_fields_sql})",
    )
    return group_and_aggregate(
        distances.selectExpr(
            "cluster", "found.*", "greatest(found.inside, found.outside) AS larger"
        ),
        ["cluster"],
        "count(*) AS num_wallets",
        "avg(IF(larger > 0 AND larger < double('inf'), (outside - inside) / larger, 0D)) AS mean_silhouette",
        "sum(cost) AS within_cost",
    )


def _mean_distances(block: ClusterStats) -> Column:
    """Return squared own-centre, mean intra-cluster and mean nearest-cluster distances (inf if not in this block)."""
    cluster_ids, sizes, means, variances = block

    @F.arrow_udf("cost DOUBLE, inside DOUBLE, outside DOUBLE")
    def compute_mean_distances(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        labels = clusters.to_numpy()
        indices = np.searchsorted(cluster_ids, labels).clip(max=len(cluster_ids) - 1)
        cost = np.where(
            cluster_ids[indices] == labels,
            squared_norms(points - means[indices]),
            np.inf,
        )
        intra_dist = np.where(
            sizes[indices] > 1,
            (cost + variances[indices])
            * sizes[indices]
            / np.maximum(sizes[indices] - 1, 1),
            np.inf,
        )
        inter_dist = np.full(len(points), np.inf)
        for cluster_id, mean, variance in zip(cluster_ids, means, variances):
            np.minimum(
                inter_dist,
                squared_norms(points - mean) + variance,
                out=inter_dist,
                where=labels != cluster_id,
            )
        return pa.StructArray.from_arrays(
            [cost, intra_dist, inter_dist], ["cost", "inside", "outside"]
        )

    return compute_mean_distances("vector", "cluster")
