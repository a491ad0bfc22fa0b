"""Rerank candidate entries by exact inner product and select the top k per query."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walletlens.clustering.arrays import row_chunks, squared_norms, to_matrix
from walletlens.operators.grouping import top_n_per_group

SCORE_SCHEMA = "query_id BIGINT, vec_id BIGINT, cell BIGINT, score DOUBLE"

# Well above the rounding error of a matrix product, relative to the product of the norms.
_RELATIVE_TOLERANCE = 1e-11


class Vectors(NamedTuple):
    """Vector ids and a matrix with one row per id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> Vectors:
        return cls(table["id"].to_numpy(), to_matrix(table["vector"]).astype(float))

    def part(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.matrix[rows])


def rerank(
    queries: Vectors, entries: pa.Table, k: int, probes: pa.Array | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` entries, excluding its own id and searching only its ``probes`` cells if given.

    Matrix products shortlist the candidates. Scores are then recomputed one dimension at a time, so that identical
    vectors get identical scores in every task and ties are reliably broken by the smaller id.
    """
    entries = entries.sort_by("cell")
    candidates = Vectors.of(entries)
    cell_ids = entries["cell"].to_numpy()
    tolerance = _RELATIVE_TOLERANCE * np.sqrt(
        squared_norms(queries.matrix) * squared_norms(candidates.matrix).max()
    )
    for chunk in row_chunks(len(queries.ids), len(candidates.ids)):
        query_batch = queries.part(chunk)
        if probes is None:
            approx_scores = query_batch.matrix @ candidates.matrix.T
        else:
            approx_scores = _masked_dot_products(
                query_batch.matrix, probes[chunk], candidates.matrix, cell_ids
            )
        approx_scores[query_batch.ids[:, None] == candidates.ids] = -np.inf
        kth_idx = max(len(candidates.ids) - k, 0)
        threshold = (
            np.partition(approx_scores, kth_idx, axis=1)[:, kth_idx] - tolerance[chunk]
        )
        query_idx, entry_idx = np.nonzero(
            (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
        )

        scores = sum(
            x[query_idx] * y[entry_idx]
            for x, y in zip(query_batch.matrix.T, candidates.matrix.T)
        )
        order = np.lexsort((candidates.ids[entry_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        columns = [
            query_batch.ids[query_idx[top_k]],
            candidates.ids[entry_idx[top_k]],
            cell_ids[entry_idx[top_k]],
            scores[top_k],
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "cell", "score"])


def top_k_per_query(scored_df: DataFrame, k: int) -> DataFrame:
    """Merge the outputs of `rerank` into the top ``k`` rows per query, with a 1-based ``rank`` column."""
    return top_n_per_group(
        scored_df, ["query_id"], ["score DESC", "vec_id"], k
    ).withColumnRenamed("place", "rank")


def _masked_dot_products(
    queries: np.ndarray, probes: pa.Array, candidates: np.ndarray, cell_ids: np.ndarray
) -> np.ndarray:
    """Compute each query's dot products with the candidates in its probed cells, using -inf for all others."""
    products = np.full((len(queries), len(candidates)), -np.inf)
    probed_cells = probes.flatten().to_numpy()
    query_idx = np.repeat(np.arange(len(queries)), probes.value_lengths().to_numpy())
    for cell in np.unique(probed_cells):
        cell_slice = slice(*np.searchsorted(cell_ids, [cell, cell + 1]))
        query_rows = query_idx[probed_cells == cell]
        products[query_rows, cell_slice] = (
            queries[query_rows] @ candidates[cell_slice].T
        )
    return products
