"""Approximate nearest neighbour search by maximum inner product, using an inverted multi-index.

Every vector is stored with its cell. A query probes cells from nearest to farthest until it has enough candidates,
which are then reranked on their original vectors. The candidate count is tuned to reach the target recall against
brute-force results for a sample of the queries. Clustered data therefore needs few probes, while unstructured data
gets as many as it requires.

Queries and entries are cogrouped by blocks of neighbouring cells. A block with too many of either is split into a grid
of tasks. Among duplicate vectors, only those with the smallest ids can be returned, so the rest are not searched.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.clustering.arrays import to_matrix
from walletlens.limits import Limit
from walletlens.llm.batches import (
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from walletlens.llm.multi_index import Codebooks
from walletlens.llm.reranking import SCORE_SCHEMA, Vectors, top_k_per_query, rerank
from walletlens.llm.rows import deterministic_sample, column, require_positive
from walletlens.operators.grouping import top_n_per_group
from walletlens.workspace import SizedFrame, write_out, write_and_count

# Target number of entries, and of queries, per reranking task.
SEARCH_TASK_VECTORS = Limit("searchTaskVectors", 4096)

# Every task holds all cell sizes in memory, and the cell count is the square of the centroid count.
_MAX_CENTROIDS = 1024

_MAX_PROBES_PER_BATCH = 1 << 22


class Neighbours(NamedTuple):
    """Search results, the minimum number of candidates reranked per query, and the recall on a second query sample."""

    frame: DataFrame
    candidates: int
    recall: float


class VectorIndex(NamedTuple):
    """The materialized index entries (``id``, ``vector``, ``cell``) and their codebooks."""

    entries: DataFrame
    codebooks: Codebooks

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 32_768,
        seed: int = 42,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> VectorIndex:
        """Index n vectors, fitting codebooks of about cbrt(n) centroids on at most ``sample_rows`` rows.

        Rows with a null id, or with a vector that is null, empty, zero or contains a null or non-finite value, are
        dropped. Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are zero-padded. Other
        columns are ignored, and an empty input produces an index that returns no results.
        """
        require_positive(sample_rows=sample_rows)
        valid_vectors = _select_valid_vectors(vectors, id_col, vector_col)
        max_dim = valid_vectors.frame.agg(F.max(F.size("vector"))).first()[0] or 1
        valid_vectors = _pad_or_truncate(valid_vectors, max_dim + max_dim % 2)
        sample = deterministic_sample(valid_vectors, "id", sample_rows, seed).toArrow()
        num_centroids = min(
            max(round(valid_vectors.rows ** (1 / 3)), 1), _MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(
            Vectors.of(sample).matrix if len(sample) else np.zeros((1, 2)),
            num_centroids,
            seed,
        )

        cell = map_slices(
            F.col("vector"),
            lambda batch: pa.array(codebooks.cells(to_matrix(batch))),
            "BIGINT",
        )
        return cls(write_out(valid_vectors.frame.withColumn("cell", cell)), codebooks)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        target_recall: float = 0.95,
        sample_queries: int = 256,
        seed: int = 42,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> Neighbours:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the exact inner product in double precision, with ties broken by the smaller id. The entry with
        the query's own id is excluded, and all others are returned if there are fewer than ``k``. Invalid and duplicate
        rows are handled as in `build`. Two samples of ``sample_queries`` queries are searched by brute force: one tunes
        the candidate count for ``target_recall``, and the other measures the achieved recall.
        """
        require_positive(k=k, sample_queries=sample_queries)
        valid_queries = _pad_or_truncate(
            _select_valid_vectors(queries, id_col, vector_col),
            2 * self.codebooks.first.shape[1],
        )
        tuning_sample, test_sample = (
            deterministic_sample(
                valid_queries, "id", sample_queries, seed + offset
            ).toArrow()
            for offset in (0, 1)
        )

        pruned_entries = top_n_per_group(
            self.entries, ["xxhash64(vector)", "vector"], ["id"], k + 1
        ).drop("place")
        search = _KnnSearch(write_out(pruned_entries), self.codebooks, k)
        num_candidates = max(k + 1, search.candidates_for(tuning_sample, target_recall))
        results = write_out(
            search.walk(valid_queries.frame, num_candidates).select(
                "query_id", "rank", "vec_id", "score"
            )
        )

        test_results = results.filter(
            F.col("query_id").isin(test_sample["id"].to_pylist())
        ).toArrow()
        ground_truth = search.brute_force(test_sample)
        false_negatives = ground_truth.join(
            test_results, ["query_id", "vec_id"], join_type="left anti"
        )
        return Neighbours(
            results,
            num_candidates,
            1 - len(false_negatives) / max(len(ground_truth), 1),
        )


class _KnnSearch:
    """A k-nearest-neighbour search over materialized index entries."""

    def __init__(self, entries: DataFrame, codebooks: Codebooks, k: int):
        self._entries = entries
        self._codebooks = codebooks
        self._k = k
        cell_counts = entries.groupBy("cell").count().toArrow()
        self._cell_sizes = np.zeros(codebooks.cell_count, np.int64)
        self._cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts[
            "count"
        ].to_numpy()

    def brute_force(self, sample: pa.Table) -> pa.Table:
        """Return the exact neighbours of a small query sample, using one scan of all entries."""
        k = self._k

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from rerank(Vectors.of(sample), pa.table(batch), k)

        entries = self._entries if len(sample) else self._entries.limit(0)
        return top_k_per_query(
            entries.mapInArrow(score_batches, SCORE_SCHEMA), k
        ).toArrow()

    def candidates_for(self, sample: pa.Table, target_recall: float) -> int:
        """Return the number of candidates per query needed to reach ``target_recall`` on a query sample."""
        ground_truth = self.brute_force(sample)
        if not len(ground_truth):
            return 0
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        candidate_counts = [
            self._codebooks.entries_up_to(
                query, self._cell_sizes, cells[query_ids == query_id]
            )
            for query_id, query in zip(*Vectors.of(sample))
        ]
        return int(
            np.quantile(
                np.concatenate(candidate_counts), target_recall, method="higher"
            )
        )

    def walk(self, queries: DataFrame, num_candidates: int) -> DataFrame:
        """Probe each query's nearest cells and return its top ``k`` entries."""
        codebooks = self._codebooks
        cell_sizes = self._cell_sizes
        k = self._k
        vectors_per_task = SEARCH_TASK_VECTORS.of(queries.sparkSession)
        cells_per_block = int(
            np.clip(
                vectors_per_task // max(cell_sizes.mean(), 1), 1, len(codebooks.second)
            )
        )

        def probe_cells(vectors: pa.Array) -> pa.Array:
            query_matrix = to_matrix(vectors).astype(float)
            return _group_probes_by_block(
                (
                    codebooks.probed_cells(query, cell_sizes, num_candidates)
                    for query in query_matrix
                ),
                cells_per_block,
            )

        def rerank_block(block_queries: pa.Table, block_entries: pa.Table) -> pa.Table:
            if not (len(block_queries) and len(block_entries)):
                return pa.table({})
            return pa.Table.from_batches(
                rerank(
                    Vectors.of(block_queries),
                    block_entries,
                    k,
                    block_queries["cells"].combine_chunks(),
                )
            )

        # A query may probe every cell, so cap the batch size to fit that worst case in task memory.
        values_per_batch = (
            2
            * codebooks.first.shape[1]
            * max(_MAX_PROBES_PER_BATCH // codebooks.cell_count, 1)
        )
        probes = map_slices(
            F.col("vector"),
            probe_cells,
            "ARRAY<STRUCT<block: BIGINT, cells: ARRAY<INT>>>",
            values_per_batch,
        )
        query_probes = write_out(queries.withColumn("probes", probes)).select(
            "id", "vector", F.inline("probes")
        )
        entries = self._entries.withColumn(
            "block", F.floor(F.col("cell") / cells_per_block)
        )
        query_groups, entry_groups = (
            df.groupBy("block", "query_part", "entry_part")
            for df in _replicate_to_grid(query_probes, entries, vectors_per_task)
        )
        return top_k_per_query(
            query_groups.cogroup(entry_groups).applyInArrow(rerank_block, SCORE_SCHEMA),
            k,
        )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> SizedFrame:
    return write_and_count(
        df.select(
            column(id_col).cast("bigint").alias("id"),
            column(vector_col).alias("vector"),
        )
        .filter(
            "id IS NOT NULL AND forall(vector, x -> abs(x) < DOUBLE('inf')) AND exists(vector, x -> x != 0)"
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _pad_or_truncate(vectors: SizedFrame, length: int) -> SizedFrame:
    """Zero-pad or truncate vectors to ``length``. Truncated coordinates would only be multiplied by zeros."""
    return vectors.select(
        "id",
        f"slice(vector || array_repeat(0F, {length} - size(vector)), 1, {length}) AS vector",
    )


def _group_probes_by_block(
    probed_cells: Iterable[list[int]], cells_per_block: int
) -> pa.Array:
    """Group each query's probed cells into one list per probed block."""
    cells_by_query = [
        np.sort(np.array(query_cells, np.int32)) for query_cells in probed_cells
    ]
    cells = np.concatenate(cells_by_query)
    offsets = lengths_to_offsets(list(map(len, cells_by_query)))
    blocks = cells.astype(np.int64) // cells_per_block
    starts = np.flatnonzero(
        np.diff(offsets_to_parent_indices(offsets), prepend=-1)
        | np.diff(blocks, prepend=-1)
    )
    cell_lists = pa.ListArray.from_arrays(
        np.append(starts, len(cells)).astype(np.int32), cells
    )
    block_probes = pa.StructArray.from_arrays(
        [blocks[starts], cell_lists], ["block", "cells"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), block_probes
    )


def _replicate_to_grid(
    query_probes: DataFrame, entries: DataFrame, partition_size: int
) -> tuple[DataFrame, DataFrame]:
    """Partition each side of a block by target row count, and replicate it across the other side's partitions."""

    def count_partitions(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("block").agg(
            F.ceil(F.count("*") / partition_size).alias(f"{side}_parts")
        )

    # Safe to broadcast: there are no more blocks than cells, and the cell count is bounded.
    grid = F.broadcast(
        write_out(
            count_partitions(query_probes, "query").join(
                count_partitions(entries, "entry"), "block"
            )
        )
    )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(grid, "block").select(
            *df.columns,
            F.pmod(F.xxhash64("id"), f"{side}_parts").alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)).alias(
                f"{other_side}_part"
            ),
        )

    return salt_and_replicate(query_probes, "query", "entry"), salt_and_replicate(
        entries, "entry", "query"
    )
