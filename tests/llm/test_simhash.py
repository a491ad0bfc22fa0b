"""Tests that SimHash fingerprints and the trie join's connected components match brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    random_line,
    with_conflicting_columns,
)
from tests.sessions import create_session_with_settings
from walletlens.llm.hamming_trie import (
    TRIE_TASK_FINGERPRINTS,
    near_pairs,
    find_spanning_edges,
)
from walletlens.llm.jobs import simhash_groups
from walletlens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from walletlens.llm.tables import DOCUMENTS
from walletlens.operators.frames import create_small_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return set(
        zip(
            *np.nonzero(
                np.triu(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints)
                    <= max_distance,
                    1,
                )
            )
        )
    )


def reference_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def expected_groups(texts):
    ids = sorted(texts)
    fingerprints = [reference_simhash(texts[doc_id]) for doc_id in ids]
    labels = reference_component_labels(
        len(ids), brute_force_near_pairs(fingerprints, 3)
    )
    return {
        doc_id: (fingerprint, ids[label])
        for doc_id, fingerprint, label in zip(ids, fingerprints, labels)
    }


def generate_clustered_fingerprints(seed):
    """Generate random fingerprints, short chains of near-duplicates, and one dense cluster."""
    rng = random.Random(seed)

    def flip_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 1, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(600):
        fingerprints.append(flip_bits(rng.choice(fingerprints), rng.randint(1, 5)))
    return sorted(
        {
            *fingerprints,
            *(flip_bits(fingerprints[9], rng.randint(1, 4)) for _ in range(400)),
        }
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_traversal_finds_each_required_pair_once(distance):
    fingerprints = generate_clustered_fingerprints(distance)
    actual = [
        pair
        for batch in near_pairs(np.array(fingerprints, np.uint64), 0, distance)
        for pair in zip(*batch)
    ]
    valid = brute_force_near_pairs(fingerprints, distance)
    required = {
        (i, j)
        for i, j in valid
        if ((fingerprints[i] ^ fingerprints[j]) >> 32).bit_count() <= distance // 2
    }
    assert len(actual) == len(set(actual)) and required <= set(actual) <= valid


@pytest.mark.parametrize("task_size", [TRIE_TASK_FINGERPRINTS.default, 40])
def test_spanning_edges_match_brute_force_components(spark, task_size):
    fingerprints = generate_clustered_fingerprints(7)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    session = create_session_with_settings(
        spark, {TRIE_TASK_FINGERPRINTS.key: task_size}
    )
    edges = find_spanning_edges(
        create_small_df(session, zip(signed), "fingerprint BIGINT"), 3
    ).collect()
    index_pairs = [(signed.index(src), signed.index(dst)) for src, dst in edges]
    assert reference_component_labels(
        len(fingerprints), index_pairs
    ) == reference_component_labels(
        len(fingerprints), brute_force_near_pairs(fingerprints, 3)
    )


def test_groups_many_exact_and_near_duplicates(any_spark):
    original = random_line(0, 600)
    texts = {
        n: [original, f"{original} {random_line(n, n % 20)}", random_line(n, 30)][n % 3]
        for n in range(1, 600)
    }
    expected = expected_groups(texts)
    docs = make_documents_df(any_spark, texts.items())
    rows = near_duplicate_groups(docs).collect()
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in rows
    } == expected


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (8, "a  repeated\nrow")]),
        "fingerprint",
        "component_id",
    )
    rows = near_duplicate_groups(docs).collect()
    groups = [1, 1, 1, None, 1, 4, 4, 5, 5, -6, 7, 2**62]
    expected = [
        (doc_id, reference_simhash(text), group)
        for (doc_id, text), group in zip(EDGE_CASE_ROWS, groups)
    ]
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == Counter([*expected, (8, expected[5][1], 4)])
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [1, None, 4, 5, 5, -6, 7, 2**62]
    )
    assert_conflicting_columns_preserved(deduplicated_rows)
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_deduplication_shuffles_documents_once(tight_spark, corpus_dir, capsys):
    drop_near_duplicates(DOCUMENTS.read(tight_spark, corpus_dir)).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan parquet [doc_id")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_job_matches_brute_force_reference(spark, corpus_dir, sample_texts):
    actual = {
        row.doc_id: (row.fingerprint, row.component_id)
        for row in simhash_groups(spark, corpus_dir).collect()
    }
    assert actual == {
        n: (f"{value:016x}", group)
        for n, (value, group) in expected_groups(sample_texts).items()
    }
