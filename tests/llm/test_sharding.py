"""Tests that shards are balanced, contiguous, deterministic for a given seed, and stratified by source."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from walletlens.llm.jobs import shard_documents
from walletlens.llm.rows import uniform
from walletlens.llm.sharding import interleave, write_shards


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture
def mixed(spark):
    """Return skewed documents: one source with a third of the rows, four medium sources and 300 single-row sources."""
    source = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 450 THEN STRING(id) ELSE concat('s', id % 4) END"
    return spark.range(0, 3001, 1, 5).selectExpr("id AS doc_id", f"{source} AS source")


def test_order_matches_global_sort_by_fractional_rank(mixed):
    sort_key = uniform(F.xxhash64(F.lit(9), "source", "doc_id"))
    offset = uniform(F.xxhash64(F.lit(9), "source"))
    by_source = defaultdict(list)
    for row in sorted(mixed.select(sort_key, offset, "doc_id", "source").collect()):
        by_source[row.source].append(row)
    ranked = sorted(
        ((rank + row[1]) / len(group), row.doc_id)
        for group in by_source.values()
        for rank, row in enumerate(group)
    )

    rows = sorted(
        interleave(mixed.repartition(7), 7, seed=9).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert [row.doc_id for row in rows] == [doc_id for _, doc_id in ranked]
    assert_shards_balanced_and_contiguous(rows, 7)
    singletons_per_shard = Counter(row.shard for row in rows if row.source.isdigit())
    assert len(singletons_per_shard) == 7 and max(singletons_per_shard.values()) < 70


def test_assigns_slot_to_every_edge_case_row(spark, tmp_path):
    docs = make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "source", F.when(F.col("doc_id") > 3, "web")
    )
    rows = write_shards(
        interleave(with_conflicting_columns(docs, "Shard", "slot"), 5),
        str(tmp_path / "out"),
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert_shards_balanced_and_contiguous(rows, 5)
    assert_conflicting_columns_preserved(rows)


def test_null_id_rows_are_evenly_distributed(mixed):
    docs = mixed.selectExpr(
        "IF(source = 'hot', NULL, doc_id) AS doc_id", "source", "STRING(doc_id) AS text"
    )
    null_ids_per_shard = Counter(
        row.shard for row in interleave(docs, 5).collect() if row.doc_id is None
    )
    assert all(abs(null_ids_per_shard[shard] - 200) < 10 for shard in range(5))


def test_duplicate_rows_are_evenly_distributed_regardless_of_partitioning(mixed):
    docs = mixed.selectExpr("IF(source = 'hot', 0, doc_id) AS doc_id", "source")
    rows = interleave(docs, 5).collect()
    assert_shards_balanced_and_contiguous(rows, 5)
    duplicates_per_shard = Counter(row.shard for row in rows if row.source == "hot")
    assert all(abs(duplicates_per_shard[shard] - 200) < 10 for shard in range(5))
    assert sorted(rows) == sorted(interleave(docs.repartition(3), 5).collect())


def test_handles_empty_input_and_edge_case_shard_counts(mixed, tmp_path):
    assert (
        write_shards(interleave(mixed.limit(0), 4), str(tmp_path / "out")).collect()
        == []
    )
    assert_shards_balanced_and_contiguous(
        interleave(mixed.where("doc_id < 3"), 10).collect(), 10
    )
    with pytest.raises(ValueError, match="num_shards"):
        interleave(mixed, 0)


def test_job_writes_complete_stratified_shards_without_python_udfs(
    spark, corpus_dir, sample_texts, executed_plans
):
    rows = shard_documents(spark, corpus_dir).collect()
    assert not re.search("Python|Pandas|Arrow", executed_plans())
    assert_shards_balanced_and_contiguous(rows, 40)
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    }
    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    for source, source_count in Counter(row.source for row in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - source_count / 40) < 2
            for shard in range(40)
        )
