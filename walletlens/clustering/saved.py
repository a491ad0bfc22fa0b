"""Fit, save and load a scoring model for any supported algorithm, and score new wallets on the same scale."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from walletlens.clustering.blocks import BlockIndex
from walletlens.clustering.dbscan import CorePoints, label_wallets
from walletlens.clustering.kmeans import KMeans, fit_kmeans
from walletlens.clustering.mixture import Mixture, fit_mixture
from walletlens.clustering.population import Population
from walletlens.clustering.scoring import validate_algorithm, fit_dbscan
from walletlens.clustering.settings import DEFAULT_SETTINGS, ModelSettings
from walletlens.domain import NUM_CLUSTERS, SCORE_COLUMNS
from walletlens.functions.scores import ProxyWeights
from walletlens.operators.bands import (
    BAND_COLUMNS,
    BAND_SCHEMA,
    apply_bands,
    validate_band_order,
    fit_bands,
)
from walletlens.operators.features import with_proxy
from walletlens.operators.frames import create_small_df
from walletlens.operators.scaling import FeatureRange, Scaler
from walletlens.sources.stored import SnapshotTable
from walletlens.workspace import SizedFrame, materialize_and_count

# Schema of the single-row model metadata. Tables that can grow with the wallet count are stored under `subfolder`.
_SCHEMA = """
    algorithm STRING, subfolder STRING, bands BIGINT, weights ARRAY<DOUBLE>,
    ranges ARRAY<STRUCT<feature STRING, low DOUBLE, high DOUBLE>>,
    components ARRAY<STRUCT<number INT, mean ARRAY<DOUBLE>, share DOUBLE, covariance ARRAY<ARRAY<DOUBLE>>>>,
    density STRUCT<radius DOUBLE, points BIGINT, blocks BIGINT, depth INT, fan_out INT>"""


@dataclass(frozen=True)
class ScoringModel:
    """A fitted model's feature scaler, proxy weights, clusters and score bands."""

    scaler: Scaler
    weights: ProxyWeights
    clusters: KMeans | Mixture | CorePoints
    bands: SizedFrame

    @classmethod
    def fit(
        cls,
        population: Population,
        num_clusters: int = NUM_CLUSTERS,
        band_order: str = "first_seen",
        algorithm: str = "kmeans",
        settings: ModelSettings = DEFAULT_SETTINGS,
    ) -> ScoringModel:
        """Cluster a population and fit score bands. Mixture components with no assigned wallets are dropped."""
        validate_algorithm(algorithm)
        validate_band_order(band_order)
        wallets = with_proxy(population.wallets, settings.weights)
        if algorithm == "dbscan":
            radius, labels = fit_dbscan(population, settings)
            cluster_model = CorePoints.of(labels, radius)
            labelled_df = label_wallets(wallets, labels)
        else:
            cluster_model = (
                fit_kmeans(
                    population.points, num_clusters, settings.seed, settings.starts
                )
                if algorithm == "kmeans"
                else fit_mixture(population.points, num_clusters, settings.seed)
            )
            labelled_df = wallets.withColumn("cluster", cluster_model.cluster())
        bands = materialize_and_count(
            fit_bands(labelled_df, band_order).frame.select(*BAND_COLUMNS)
        )
        if isinstance(cluster_model, Mixture):
            cluster_model = cluster_model.only(
                [band.cluster for band in bands.frame.collect()]
            )
        return cls(population.scaler, settings.weights, cluster_model, bands)

    def score(self, wallets: DataFrame, *extra_cols: str) -> DataFrame:
        """Score a wallet table without refitting. Each wallet is scored independently and the model is unchanged.

        ``extra_cols`` may include ``behavior_proxy`` and columns of the wallet table.
        """
        scaled_df = self.scaler.with_vector(
            with_proxy(wallets, self.weights).drop("vector")
        )
        projected_df = scaled_df.select(
            *dict.fromkeys(["user_wallet", "behavior_proxy", "vector", *extra_cols])
        )
        if isinstance(self.clusters, CorePoints):
            labelled_df = self.clusters.place(projected_df)
        else:
            labelled_df = projected_df.withColumn("cluster", self.clusters.cluster())
        return apply_bands(labelled_df, self.bands).select(*SCORE_COLUMNS, *extra_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as Parquet. Any existing model at ``path`` stays active until the write completes."""
        subfolder = f"tables-{uuid.uuid4().hex}"
        cluster_model = self.clusters
        components = []
        dbscan_params = None
        self.bands.frame.write.parquet(f"{path}/{subfolder}/bands")
        if isinstance(cluster_model, CorePoints):
            algorithm, index = "dbscan", cluster_model.index
            index.points.frame.write.parquet(f"{path}/{subfolder}/cores")
            dbscan_params = (
                cluster_model.radius,
                index.points.rows,
                index.blocks,
                index.depth,
                index.fan_out,
            )
        elif isinstance(cluster_model, Mixture):
            params = (
                cluster_model.numbers,
                cluster_model.means,
                cluster_model.shares,
                cluster_model.covariances,
            )
            algorithm = "gmm"
            components = list(zip(*(param.tolist() for param in params)))
        else:
            centres = zip(
                cluster_model.numbers.tolist(), cluster_model.centres.tolist()
            )
            algorithm = "kmeans"
            components = [
                (cluster_id, centre, None, None) for cluster_id, centre in centres
            ]
        ranges = list(map(tuple, self.scaler.ranges))
        row = (
            algorithm,
            subfolder,
            self.bands.rows,
            list(map(float, self.weights)),
            ranges,
            components,
            dbscan_params,
        )
        SnapshotTable(spark, path).replace(create_small_df(spark, [row], _SCHEMA))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully written model exists at ``path``."""
        return SnapshotTable(spark, path).exists()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScoringModel:
        """Load the latest model saved at ``path`` by any session."""
        metadata = SnapshotTable(spark, path, _SCHEMA).read().first()
        if metadata is None:
            raise FileNotFoundError(f"No model has been saved at {path}")
        tables_path = f"{path}/{metadata.subfolder}"
        return cls(
            Scaler(tuple(FeatureRange(*fields) for fields in metadata.ranges)),
            ProxyWeights(*metadata.weights),
            _load_cluster_model(spark, metadata, tables_path),
            SizedFrame(
                spark.read.schema(BAND_SCHEMA).parquet(f"{tables_path}/bands"),
                metadata.bands,
            ),
        )


def _load_cluster_model(
    spark: SparkSession, metadata: Row, tables_path: str
) -> KMeans | Mixture | CorePoints:
    if metadata.algorithm == "dbscan":
        radius, num_points, *index_params = metadata.density
        core_points = SizedFrame(
            spark.read.schema(CorePoints.SCHEMA).parquet(f"{tables_path}/cores"),
            num_points,
        )
        return CorePoints(
            BlockIndex(core_points, len(metadata.ranges), *index_params), radius
        )
    cluster_ids, means, weights, covariances = (
        np.array([row[i] for row in metadata.components]) for i in range(4)
    )
    return (
        KMeans(means, cluster_ids)
        if metadata.algorithm == "kmeans"
        else Mixture(cluster_ids, weights, means, covariances)
    )
