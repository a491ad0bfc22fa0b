"""Tests that content-defined line chunking is shift-resistant and deduplication matches a sequential reference."""

import random
import re
from collections import Counter
from itertools import pairwise

import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    random_lines,
    random_line,
    with_conflicting_columns,
)
from walletlens.llm import line_dedup
from walletlens.llm.jobs import dedup_line_chunks
from walletlens.llm.line_dedup import ChunkingConfig, remove_duplicate_chunks


def reference_paragraph_spans(lines):
    word_counts = [len(line.encode().split()) for line in lines]
    spans = set()
    for i in (i for i, count in enumerate(word_counts) if count):
        for scan_range in (range(i, len(lines)), range(i, -1, -1)):
            num_words = 0
            for j in scan_range:
                if (num_words := num_words + word_counts[j]) > 50:
                    spans.add((min(i, j), max(i, j) + 1))
                    break
    return spans


def reference_chunk_spans(lines):
    line_hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    unsigned_hashes = [
        prev ^ (curr << 1 | curr >> 63) % 2**64
        for prev, curr in pairwise([0, *line_hashes])
    ]
    pair_hashes = [value - (value >> 63 << 64) for value in unsigned_hashes]
    boundaries = [
        i
        for i in range(2, len(lines) - 1)
        if pair_hashes[i - 1] > pair_hashes[i] <= pair_hashes[i + 1]
    ]
    spans = {
        (start, stop)
        for start, stop in pairwise([0, *boundaries, len(lines)])
        if stop - start > 1
    }
    return sorted(
        spans
        | reference_paragraph_spans(lines)
        | {(boundary - 2, boundary + 2) for boundary in boundaries}
    )


def sequential_dedup(texts):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        for start, stop in reference_chunk_spans(lines):
            chunk = "\n".join(lines[start:stop])
            if chunk in seen and not chunk.isspace():
                removed.update(range(start, stop))
            seen.add(chunk)
        result[doc_id] = (
            "\n".join(line for i, line in enumerate(lines) if i not in removed),
            len(removed),
        )
    return result


def collect_results(df):
    return {row.doc_id: (row.text, row.removed_lines) for row in df.collect()}


def test_keeps_only_first_occurrence_of_common_passage(any_spark):
    passage = random_lines(0, 30)
    rng = random.Random(1)
    texts = {
        n: "\n".join([random_lines(n, rng.randint(1, 6)), passage, random_lines(-n, 3)])
        for n in range(1, 400)
    }
    texts |= {
        500: random_lines(500, 12),
        501: random_lines(500, 12),
        502: "\n".join([random_lines(502, 20)] * 3),
        503: random_lines(503, 9),
    }
    actual = collect_results(
        remove_duplicate_chunks(make_documents_df(any_spark, texts.items()))
    )
    assert actual == sequential_dedup(texts)
    middle_line = passage.split("\n")[15]
    assert [doc_id for doc_id, (text, _) in actual.items() if middle_line in text] == [
        1
    ]
    assert (
        actual[501][0] == "" and actual[502][1] > 0 and actual[503] == (texts[503], 0)
    )


def test_removes_duplicate_paragraphs_but_keeps_shorter_lines(spark):
    paragraph = random_line(1, 51)
    shorter = random_line(2, 50)
    indented = " " * 200 + "}"
    texts = {}
    for doc_id, shared in enumerate([paragraph, shorter, indented] * 3, 1):
        texts[doc_id] = "\n".join(
            [random_lines(doc_id, doc_id), shared, random_lines(100 + doc_id, 2)]
        )
    texts[10] = paragraph
    expected = {doc_id: (text, 0) for doc_id, text in texts.items()}
    expected |= {
        doc_id: (texts[doc_id].replace(f"{paragraph}\n", ""), 1) for doc_id in (4, 7)
    } | {10: ("", 1)}
    assert (
        collect_results(
            remove_duplicate_chunks(make_documents_df(spark, texts.items()))
        )
        == expected
    )


def test_keeps_only_first_occurrence_of_multiline_paragraph(spark):
    uniform = [[30] * count for count in range(2, 7)]
    irregular = [
        [50, 1],
        [1, 50],
        [45, 10, 3, 2],
        [2, 3, 60, 3, 2],
        [9, 9, 9, 8, 8, 8],
        [26, 0, 0, 25],
        [1] * 51,
    ]
    texts, expected = {}, {}
    for case_id, word_counts in enumerate(uniform + irregular, 1):
        passage = [
            random_line(1000 * case_id + i, num_words)
            for i, num_words in enumerate(word_counts)
        ]
        for copy_idx in range(20):
            doc_id = 100 * case_id + copy_idx
            prefix = random_lines(doc_id, 1 + copy_idx % 4)
            suffix = random_lines(10_000 + doc_id, 1 + copy_idx % 3)
            texts[doc_id] = "\n".join([prefix, *passage, suffix])
            expected[doc_id] = (
                (f"{prefix}\n{suffix}", len(word_counts))
                if copy_idx
                else (texts[doc_id], 0)
            )
    assert (
        collect_results(
            remove_duplicate_chunks(make_documents_df(spark, texts.items()))
        )
        == expected
    )


def test_removes_most_of_short_duplicate_passage_and_preserves_distinct_lines(spark):
    texts = {
        n: "\n".join(
            [
                random_lines(n, 1 + n % 5),
                random_lines(1000 + n // 2, 8),
                random_lines(2000 + n, 2),
            ]
        )
        for n in range(200)
    }
    actual = collect_results(
        remove_duplicate_chunks(make_documents_df(spark, texts.items()))
    )
    assert all(
        actual[original_id] == (texts[original_id], 0)
        for original_id in range(0, 200, 2)
    )
    removed_counts = [actual[duplicate_id][1] for duplicate_id in range(1, 200, 2)]
    assert removed_counts.count(0) <= 5 and sum(removed_counts) > 0.65 * 8 * len(
        removed_counts
    )
    assert set("\n".join(text for text, _ in actual.values()).split("\n")) == set(
        "\n".join(texts.values()).split("\n")
    )


def test_larger_window_and_radius_yield_longer_shift_resistant_chunks_covering_text(
    spark,
):
    text = random_lines(3, 400)
    chunks_col = ChunkingConfig(window=4, radius=3).chunks(F.col("lines"))
    docs = make_documents_df(
        spark, [(0, text), (5, f"{random_lines(4, 5)}\n{text}")]
    ).withColumn("lines", F.split("text", "\n"))
    original, shifted = (
        {(chunk.start - shift, chunk.length, chunk.hash) for chunk in doc_chunks}
        for shift, doc_chunks in sorted(docs.select("doc_id", chunks_col).collect())
    )
    assert {
        i for start, length, _ in original for i in range(start, start + length)
    } >= set(range(400))
    assert min(length for _, length, _ in original) > 3 and 80 < len(original) < 160
    assert all(start < 20 for start, _, _ in original ^ shifted)


def test_chunks_do_not_extend_past_end_of_text(spark):
    texts = {n: random_lines(n // 2, 9) for n in range(40)}
    actual = collect_results(
        remove_duplicate_chunks(
            make_documents_df(spark, texts.items()), ChunkingConfig(window=7, radius=1)
        )
    )
    assert actual == {n: ("", 9) if n % 2 else (text, 0) for n, text in texts.items()}


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda line_hashes: F.lit(0))
    texts = {1: random_lines(1, 10), 2: random_lines(2, 10), 3: random_lines(2, 10)}
    assert collect_results(
        remove_duplicate_chunks(make_documents_df(spark, texts.items()))
    ) == sequential_dedup(texts)


def test_many_identical_rows_count_as_one_document(spark):
    duplicates_df = spark.range(0, 30_000, 1, 3).select(
        F.lit(2).alias("doc_id"), F.lit(random_lines(1, 9)).alias("text")
    )
    result_df = remove_duplicate_chunks(
        duplicates_df.union(make_documents_df(spark, [(3, random_lines(1, 9))]))
    )
    assert sorted(result_df.groupBy(*result_df.columns).count().collect()) == [
        (2, random_lines(1, 9), 0, 30_000),
        (3, "", 9, 1),
    ]


def test_handles_edge_case_rows(spark):
    duplicate_text = random_lines(20, 8)
    shared_text = random_lines(21, 8)
    unchanged = [
        *EDGE_CASE_ROWS,
        (20, duplicate_text),
        (20, duplicate_text),
        (21, shared_text),
        (30, "\n\n\n"),
        (31, "\n\n\n"),
        (32, "one"),
    ]
    tied = [(40, random_lines(40, 2)), (40, random_lines(40, 2))]
    docs = make_documents_df(
        spark, [*unchanged, (None, shared_text), tied[0]]
    ).withColumn("lang", F.lit("en"))
    docs = with_conflicting_columns(
        docs.unionByName(make_documents_df(spark, tied[1:]), True), "removed_lines"
    )
    result_df = remove_duplicate_chunks(docs)
    rows = result_df.collect()
    assert result_df.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        [*unchanged, (None, ""), tied[0], (40, "")]
    )
    assert_conflicting_columns_preserved(rows)
    assert remove_duplicate_chunks(make_documents_df(spark, [])).collect() == []


def test_job_matches_sequential_dedup_without_python_udfs(
    spark, corpus_dir, sample_texts, executed_plans
):
    assert collect_results(dedup_line_chunks(spark, corpus_dir)) == sequential_dedup(
        sample_texts
    )
    plans = executed_plans()
    assert not re.search("Python|Pandas|Arrow", plans)
    assert re.search(r"ReusedExchange .*\nOutput \[2\]: \[doc_id#\d+L, text#", plans)
