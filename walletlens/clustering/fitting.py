"""Shared fitting loop for K-Means and the Gaussian mixture.

Each iteration is one full pass over the points, regardless of data size: each task sums a model's statistics over its
partition, and only those sums are collected. Multiple models, such as the ten initializations of a K-Means fit, share
each pass, so the data is scanned once per iteration of the slowest model rather than once per model and iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walletlens import limits
from walletlens.clustering.arrays import to_matrix

Statistic = Callable[[pa.RecordBatch], np.ndarray]
Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Model(Protocol):
    """The state of an iteratively fitted model."""

    @property
    def settled(self) -> bool:
        """Whether the fit has converged or reached its iteration limit."""

    def statistics(self, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute sufficient statistics for a batch of points. They must be additive across batches."""

    def improved(self: _Model, statistics: np.ndarray) -> _Model:
        """Return the model after one update step, given the flattened statistics of all points."""


_Model = TypeVar("_Model", bound=Model)


def make_batch_statistic(
    statistic_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Statistic:
    """Adapt a function of vectors and weights to accept an Arrow record batch of points."""
    return lambda batch: statistic_fn(
        to_matrix(batch["vector"]), batch["weight"].to_numpy().astype(float)
    )


class PassRunner(NamedTuple):
    """Runs aggregation passes over a DataFrame that is cheap to rescan and has a known partition count."""

    rows: DataFrame
    partitions: int

    @classmethod
    def over(cls, df: DataFrame) -> PassRunner:
        return cls(df, df.rdd.getNumPartitions())

    def totals(
        self, statistic_fns: Sequence[Statistic], combine: Combine = np.add
    ) -> list[np.ndarray]:
        """Flatten and aggregate each statistic over all batches in one pass. Return an empty list for empty input."""

        def reduce_partials(
            partial_stats: Iterator[list[np.ndarray]],
        ) -> Iterator[pa.RecordBatch]:
            totals = next(partial_stats, None)
            for stats in partial_stats:
                totals = list(map(combine, totals, stats))
            if totals is not None:
                yield pa.record_batch(
                    [pa.array([[total.tobytes() for total in totals]])], ["sums"]
                )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reduce_partials(
                [fn(batch).ravel() for fn in statistic_fns]
                for batch in batches
                if batch.num_rows
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reduce_partials(
                list(map(np.frombuffer, sums))
                for batch in batches
                for sums in batch["sums"].to_pylist()
            )

        partials = self.rows.mapInArrow(aggregate_partition, "sums ARRAY<BINARY>")
        max_partitions = limits.COLLECTED_PARTS.of(self.rows.sparkSession)
        if self.partitions > max_partitions:
            partials = partials.repartition(max_partitions).mapInArrow(
                merge_partials, partials.schema
            )
        collected = [row.sums for row in partials.collect()]
        return [
            reduce(combine, map(np.frombuffer, buffers)) for buffers in zip(*collected)
        ]

    def refine(self, models: Sequence[_Model]) -> list[_Model]:
        """Update the models over all ``(vector, weight)`` points until each has finished fitting."""
        models = list(models)
        while active_indices := [
            i for i, model in enumerate(models) if not model.settled
        ]:
            totals = self.totals(
                [make_batch_statistic(models[i].statistics) for i in active_indices]
            )
            for i, statistics in zip(active_indices, totals):
                models[i] = models[i].improved(statistics)
        return models


@contextmanager
def cached_points(points: DataFrame) -> Iterator[PassRunner]:
    """Cache each point's ``vector``, ``weight`` and ID hash (``draw``) on the executors for the duration of a fit."""
    cached = points.selectExpr(
        "vector", "weight", "xxhash64(point_id) AS draw"
    ).persist()
    try:
        yield PassRunner.over(cached)
    finally:
        cached.unpersist()
