"""Tests that candidate filtering and bit-parallel edit distance match a dynamic programming reference exactly."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    random_line,
    read_rows,
    with_conflicting_columns,
)
from tests.sessions import create_session_with_settings
from walletlens.llm.decontamination import BENCHMARK_BLOCK_BYTES, drop_leaks, find_leaks
from walletlens.llm.edit_matching import best_match
from walletlens.llm.jobs import benchmark_leaks
from walletlens.operators.frames import create_small_df


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id BIGINT, text STRING")


def reference_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 4), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert best_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [BENCHMARK_BLOCK_BYTES.default, 400])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(3)
    vocabulary = "aa bb cc dd ee ff gg".split()
    items = [
        rng.choices(vocabulary, k=length)
        for length in (3, 5, 9, 10, 16, 25, 40, 70, 130)
    ]
    texts = []
    for _ in range(150):
        mutated_item = list(rng.choice(items))
        for _ in range(rng.randint(0, len(mutated_item) // 3)):
            pos = rng.randrange(len(mutated_item))
            mutated_item[pos : pos + rng.randint(0, 1)] = rng.choices(
                [*vocabulary, "zz"], k=rng.randint(0, 2)
            )
        texts.append(
            rng.choices(vocabulary, k=rng.choice([0, 20]))
            + mutated_item
            + ["yy"] * rng.choice([0, 9])
        )
    expected = {
        (doc_id, item_id, len(item), *match, None)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (match := reference_best_match(item, text))[0] <= len(item) // 5
    }

    session = create_session_with_settings(
        spark, {BENCHMARK_BLOCK_BYTES.key: block_bytes}
    )
    docs = make_documents_df(session, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(session, enumerate(map(" ".join, items)))
    assert sorted(map(tuple, find_leaks(docs, benchmark_df).collect())) == sorted(
        expected
    )
    clean_ids = set(range(len(texts))) - {match[0] for match in expected}
    assert (
        clean_ids
        and {row.doc_id for row in drop_leaks(docs, benchmark_df).collect()}
        == clean_ids
    )


def test_common_item_prefix_causes_no_false_positives(spark):
    prefix = "which of the following statements about this topic is the most accurate"
    items = [(n, f"{prefix} {random_line(n, 30)}") for n in range(1500)]
    texts = [
        (n, f"{random_line(-n, 9)} {prefix} {random_line(5000 + n, 40)}")
        for n in range(1, 300)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, [*texts, (0, f"{prefix} {items[77][1]}")], 1),
        make_benchmark_df(spark, items),
    )
    assert leaks_df.collect() == [(0, 77, 42, 0, 54, None)]


def test_matches_long_item_lines_and_ignores_short_ones(spark):
    short = random_line(1, 12)
    medium = random_line(2, 13)
    long = random_line(3, 20)
    item = f"{short}\n{medium}\n{long}"
    reworded = f"{long.rpartition(' ')[0]} changed"
    texts = [(1, item), (2, f"so {medium}"), (3, f"{medium} {reworded}"), (4, short)]
    docs = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, [(7, item)])
    expected = [(1, 7, 45, 0, 45, None), (2, 7, 13, 0, 14, 2), (3, 7, 20, 1, 32, 3)]
    assert sorted(find_leaks(docs, benchmark_df).collect()) == expected
    assert drop_leaks(docs, benchmark_df).collect() == [(4, short)]


def test_matching_ignores_case_punctuation_and_unicode_form(spark):
    items = [(1, "Wie groß ist l'été, bitte?"), (2, "北京是中国的首都城市")]
    texts = [
        (1, "x WIE GROSS\nIST L’ÉTÉ — ＢＩＴＴＥ!!"),
        (2, "问：北京是我国的首都城市吗"),
        (3, "wie ist es"),
    ]
    leaks = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    ).collect()
    assert {(row.doc_id, row.item_id, row.distance) for row in leaks} == {
        (1, 1, 0),
        (2, 2, 1),
    }


def test_handles_edge_case_rows(spark):
    item = random_line(1, 20)
    null_id_item = random_line(2, 20)
    benchmark_df = make_benchmark_df(
        spark,
        [(1, item), (1, item), (None, null_id_item), (2, None), (3, ""), (4, "?!")],
    )
    contaminated = [
        (None, item),
        (50, null_id_item),
        (50, null_id_item),
        (51, f"{random_line(3, 400_000)} {item} {item}"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *contaminated]),
        "item_id",
        "distance",
    )
    leak_counts = Counter(
        (row.doc_id, row.item_id, row.end_word)
        for row in find_leaks(docs, benchmark_df).collect()
    )
    assert leak_counts == {(None, 1, 20): 1, (50, None, 20): 2, (51, 1, 400_020): 1}
    clean_rows = drop_leaks(docs, benchmark_df).collect()
    assert Counter((row.doc_id, row.text) for row in clean_rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert_conflicting_columns_preserved(clean_rows)
    assert find_leaks(make_documents_df(spark, []), benchmark_df).collect() == []
    assert (
        drop_leaks(
            make_documents_df(spark, contaminated[:3]), make_benchmark_df(spark, [])
        ).count()
        == 3
    )


def test_job_finds_all_verbatim_items_and_reports_exact_distances(
    spark, corpus_dir, sample_texts
):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.casefold())

    items = {row["item_id"]: row["text"] for row in read_rows(corpus_dir, "benchmark")}
    rows = benchmark_leaks(spark, corpus_dir).collect()
    verbatim = {
        (doc, item)
        for doc, text in sample_texts.items()
        for item in items
        if items[item] in text
    }
    assert verbatim and verbatim <= {(row.doc_id, row.item_id) for row in rows}
    for row in rows:
        assert (row.distance, row.end_word) == reference_best_match(
            tokenize(items[row.item_id]), tokenize(sample_texts[row.doc_id])
        )
