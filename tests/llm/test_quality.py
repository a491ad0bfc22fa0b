"""Tests for quality rule ensemble sparsity, optimality, compilation to Spark expressions and held-out accuracy."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    random_line,
    read_rows,
    with_conflicting_columns,
)
from walletlens.llm.jobs import quality_rules, quality_scores
from walletlens.llm.quality import drop_low_quality, fit_quality_rules, score_quality
from walletlens.llm.rule_ensemble import RuleEnsemble, fit_lasso_logistic
from walletlens.llm.tables import DOCUMENTS, LABELS
from walletlens.llm.text_statistics import text_statistics
from walletlens.operators.frames import create_small_df


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id BIGINT, quality INT")


def test_text_statistics_match_hand_computed_values(spark):
    docs = make_documents_df(
        spark, [(1, "Go go GO!\nab #1\n\nab #1"), (2, "")], 1
    ).orderBy("doc_id")
    example_stats, empty_stats = (
        row[0].asDict() for row in docs.select(text_statistics(F.col("text"))).collect()
    )
    assert set(empty_stats.values()) == {0}
    assert example_stats == pytest.approx(
        {
            **dict(
                lower_case_share=7 / 22,
                upper_case_share=3 / 22,
                digit_share=2 / 22,
                space_share=7 / 22,
            ),
            **dict(
                punctuation_share=0,
                exclamation_share=1 / 22,
                non_ascii_share=0,
                symbol_share=2 / 22,
            ),
            **dict(
                words=7,
                mean_word_bytes=15 / 7,
                short_word_share=1,
                repeated_word_share=3 / 7,
            ),
            **dict(doubled_word_share=1 / 7, repeated_word_pair_share=1 / 7),
            **dict(words_per_line=7 / 3, repeated_line_share=1 / 3),
        }
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design = np.vstack([np.ones(3000, bool), rng.random((60, 3000)) < 0.3])
    targets = (
        rng.random(3000) < 1 / (1 + np.exp(1 - 3.0 * design[1] + 2.0 * design[2]))
    ).astype(float)
    weights = fit_lasso_logistic(design, targets, 0.02)
    gradient = design @ (1 / (1 + np.exp(-weights @ design)) - targets) / 3000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-5)
        and np.abs(gradient[3:]).max() <= 0.02
    )


def test_ensemble_learns_and_compiles_conjunction(spark):
    rng = np.random.default_rng(1)
    features = {name: rng.random(2000) for name in "abcd"}
    targets = (features["a"] > 0.4) & (features["b"] <= 0.7)
    ensemble = RuleEnsemble.fit(
        features, targets.astype(float), trees=30, depth=2, penalty=0.01, seed=1
    )
    assert len(ensemble.weights) < 10 and " and " in str(ensemble).splitlines()[1]

    rows = np.column_stack(list(features.values())).tolist()
    features_df = create_small_df(spark, rows, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    for row in features_df.withColumn(
        "score", ensemble.probability(F.struct(*"abcd"))
    ).collect():
        active_weights = [
            weight
            for rule, weight in ensemble.weights.items()
            if all(cond.holds(row) for cond in rule)
        ]
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-ensemble.intercept - sum(active_weights)))
        )
        assert (row.score >= 0.5) == (row.a > 0.4 and row.b <= 0.7) or min(
            abs(row.a - 0.4), abs(row.b - 0.7)
        ) < 0.01


def test_handles_edge_case_rows(spark):
    # The noise is synthetic.
    examples = [
        (n, random_line(n, 40) if n % 2 else random_line(n, 40).replace(" ", "### "))
        for n in range(100, 160)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (999, 0),
    ]
    labels_df = labels(spark, [*((n, n % 2) for n, _ in examples), *edge_case_labels])
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *examples]),
        "score",
        "label",
        "quality",
    )
    rules = fit_quality_rules(docs, labels_df, max_training_rows=40)
    assert rules == fit_quality_rules(
        docs.repartition(2), labels_df.repartition(5), max_training_rows=40
    )

    rows = score_quality(docs, rules).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) + len(examples) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert scores[1] == scores[2] and all(
        (scores[n] >= 0.5) == n % 2 for n, _ in examples
    )
    filtered_rows = drop_low_quality(docs, rules).collect()
    assert Counter(row.doc_id for row in filtered_rows) == Counter(
        row.doc_id for row in rows if row.score >= 0.5
    )
    assert {row.score for row in filtered_rows} == {"score"}
    assert_conflicting_columns_preserved(filtered_rows)


def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(spark):
    docs = make_documents_df(spark, [(1, "one text"), (2, None)])
    empty_rules = fit_quality_rules(make_documents_df(spark, []), labels(spark, []))
    assert [row.score for row in score_quality(docs, empty_rules).collect()] == [
        0.5,
        0.5,
    ]
    assert score_quality(make_documents_df(spark, []), empty_rules).collect() == []
    positive_only_rules = fit_quality_rules(docs, labels(spark, [(1, 1), (2, 1)]))
    assert [
        row.score for row in score_quality(docs, positive_only_rules).collect()
    ] == pytest.approx([0.75, 0.75])


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir, sample_texts):
    rows = quality_scores(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 3 == 1 for n in sample_texts
    }
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(corpus_dir, "labels")
    }
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    DOCUMENTS.read(spark, corpus_dir).write.parquet(DOCUMENTS.path(str(tmp_path)))
    flipped_label = F.expr("IF(crc32(STRING(doc_id)) % 3 = 1, 1 - quality, quality)")
    LABELS.read(spark, corpus_dir).withColumn("quality", flipped_label).write.parquet(
        LABELS.path(str(tmp_path))
    )
    assert quality_rules(spark, str(tmp_path)) == quality_rules(spark, corpus_dir)
