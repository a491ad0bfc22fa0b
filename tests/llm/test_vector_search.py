"""Tests for multi-index vector search: cell traversal order, exact reranking and recall."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpora import read_rows, with_conflicting_columns
from tests.sessions import create_session_with_settings
from walletlens.llm.jobs import nearest_embeddings
from walletlens.llm.multi_index import Codebooks
from walletlens.llm.vector_search import SEARCH_TASK_VECTORS, VectorIndex
from walletlens.operators.frames import create_small_df


def make_embeddings_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>"
    ).repartition(3)


def group_neighbours_by_query(rows):
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def validate_and_measure_recall(rows, vectors, k=20):
    """Validate the count, order and scores of each query's neighbours, then return recall@k."""
    neighbours_by_query = group_neighbours_by_query(rows)
    hits = 0
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    assert set(neighbours_by_query) == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    for query_id, top_k in neighbours_by_query.items():
        scores = dict(zip(ids.tolist(), (matrix * vectors[query_id]).sum(axis=1)))
        del scores[query_id]
        assert len(dict(top_k)) == k and top_k == sorted(
            top_k, key=lambda pair: (-pair[1], pair[0])
        )
        assert [score for _, score in top_k] == pytest.approx(
            [scores[vec_id] for vec_id, _ in top_k], rel=1e-12
        )
        hits += len(
            dict(top_k).keys()
            & set(sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k])
        )
    return hits / (k * len(neighbours_by_query))


def test_each_cell_is_visited_once_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 6)), 7, seed=0)
    query = rng.normal(size=6)
    cell_distances = np.add.outer(
        -codebooks.first @ query[:3], -codebooks.second @ query[3:]
    ).ravel()
    assert (
        list(codebooks.cells_by_distance(query)) == np.argsort(cell_distances).tolist()
    )


def test_unnormalized_clustered_vectors_need_few_candidates_regardless_of_task_size(
    spark,
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=4500)] + rng.normal(
        0, 0.2, (4500, 16)
    )
    points *= rng.uniform(0.8, 1.25, (4500, 1))
    points[::3] = 2 * points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))

    def search(task_size):
        df = make_embeddings_df(
            create_session_with_settings(spark, {SEARCH_TASK_VECTORS.key: task_size}),
            vectors.items(),
        )
        return VectorIndex.build(df, sample_rows=1000).search(
            df.filter("vec_id % 20 = 0"), sample_queries=100
        )

    default_result = search(SEARCH_TASK_VECTORS.default)
    small_task_result = search(50)
    rows = default_result.frame.collect()
    assert sorted(rows) == sorted(small_task_result.frame.collect())
    assert (
        0.9
        <= validate_and_measure_recall(rows, vectors)
        == pytest.approx(default_result.recall, abs=0.04)
    )
    assert default_result.candidates < len(vectors) / 10
    assert [vec_id for vec_id, _ in group_neighbours_by_query(rows)[60]] == list(
        range(0, 60, 3)
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0, 2]),
        (1, [2.0]),
        (2, [0, 5.0, 1]),
        (2, [0, 5.0, 1]),
        (3, [-1.0, 0, 0]),
        (3, [9.0, 9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0, 0],
        [1.0, None, 1],
        [math.nan, 1, 1],
        [1, -math.inf, 1],
    ]
    rows = [*valid_rows, (None, [1.0, 1, 1]), *enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(
        make_embeddings_df(spark, rows), "vector", "cell", "score", "rank"
    )
    assert group_neighbours_by_query(
        VectorIndex.build(df).search(df).frame.collect()
    ) == {
        0: [(1, 2), (2, 2), (3, -1)],
        1: [(0, 2), (2, 0), (3, -2)],
        2: [(0, 2), (1, 0), (3, 0)],
        3: [(2, 0), (0, -1), (1, -2)],
    }


def test_handles_empty_and_single_vector_inputs(spark):
    empty_df = make_embeddings_df(spark, [])
    single_df = make_embeddings_df(spark, [(0, [1.0, 2.0])])
    index = VectorIndex.build(single_df)
    for result in (
        VectorIndex.build(empty_df).search(single_df),
        index.search(empty_df),
        index.search(single_df),
    ):
        assert result.frame.collect() == [] and result.recall == 1


def test_job_meets_recall_target(spark, corpus_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(corpus_dir, "embeddings")
    }
    assert (
        validate_and_measure_recall(
            nearest_embeddings(spark, corpus_dir).collect(), vectors
        )
        >= 0.9
    )
