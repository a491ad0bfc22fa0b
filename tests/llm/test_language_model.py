"""Tests for the language model: exact token counts, normalised probabilities and learning from context."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.sessions import create_session_with_settings
from walletlens.llm import language_model
from walletlens.llm.jobs import language_model_scores
from walletlens.llm.language_model import LanguageModel
from walletlens.llm.log_bilinear import Examples, Weights, nce_gradient
from walletlens.llm.token_counts import MAX_FREQUENT_TOKENS


def tokens(text):
    return [*(word.decode() for word in (text or "").encode().lower().split()), ""]


def expected_unigram_stats(counts, text):
    smoothed_total = counts.total() + len(counts) + 1
    freqs = [counts[token] for token in tokens(text)]
    return (
        len(freqs),
        sum(map(bool, freqs)),
        pytest.approx(sum(math.log10((freq + 1) / smoothed_total) for freq in freqs)),
    )


def softmax_score(model, counts, text):
    """Return the log10 probability of ``text`` using a full softmax over all training words and the unknown token."""
    vocab = model.vocabulary.words.to_pylist()
    targets = [*counts, None]
    vectors = model.weights.words[
        [vocab.index(word) if word in vocab else len(vocab) for word in targets]
    ].astype(float)
    priors = np.array([counts[word] + 1 for word in targets])
    words, log_prob = tokens(text), 0.0
    for pos, word in enumerate(words):
        prediction = 0
        for lag, (vocab_size, matrix) in enumerate(
            zip(model.vocabulary.context_words, model.weights.positions), 1
        ):
            row = (
                0
                if pos < lag
                else (
                    vocab.index(words[pos - lag]) + 2
                    if words[pos - lag] in vocab[:vocab_size]
                    else 1
                )
            )
            prediction = prediction + model.weights.contexts[row] @ matrix
        masses = priors * np.exp(vectors @ prediction)
        log_prob += math.log10(
            masses[targets.index(word if word in counts else None)] / masses.sum()
        )
    return log_prob


def generate_markov_text(seed, length=200):
    """Generate text from a Markov chain in which each word is usually determined by the previous one."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(length):
        word_id = (
            (word_id + 1) % 30
            if rng.random() < 0.8
            else int(rng.paretovariate(0.5)) % 400
        )
        words.append(f"w{word_id}")
    return " ".join(words)


def test_nce_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(0, 0.4, shape) for shape in ((9, 3), (5, 3), (2, 3, 3)))
    )
    examples = Examples(rng.integers(9, size=8), rng.integers(5, size=(2, 8)))
    noise = rng.integers(9, size=(2, 6))
    direction = Weights(*(rng.normal(size=param.shape) for param in weights))

    def objective(step):
        perturbed = Weights(
            *(param + step * delta for param, delta in zip(weights, direction))
        )
        logits = perturbed.predictions(
            examples.contexts
        ) @ perturbed.words.T - math.log(6)
        target_logits = logits[range(8), examples.targets]
        noise_logits = np.take_along_axis(logits, noise.repeat(4, axis=0), 1)
        return (
            -np.logaddexp(0, -target_logits).sum() - np.logaddexp(0, noise_logits).sum()
        )

    derivative = nce_gradient(weights, examples, noise).flat() @ direction.flat()
    assert derivative == pytest.approx(
        (objective(1e-6) - objective(-1e-6)) / 2e-6, rel=1e-4
    )


@pytest.mark.parametrize("frequent", [MAX_FREQUENT_TOKENS.default, 60])
def test_scores_are_normalised_and_beat_unigram_baseline_on_unseen_text(
    spark, frequent
):
    session = create_session_with_settings(spark, {MAX_FREQUENT_TOKENS.key: frequent})
    train_texts = [generate_markov_text(seed) for seed in range(6000)]
    model = LanguageModel.fit(
        make_documents_df(session, enumerate(train_texts), 2),
        predicted_words=50,
        context_words=(40, 10),
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    eval_texts = [
        generate_markov_text(-1),
        generate_markov_text(10_000, 50) + " unseen W3 w4",
        "",
        "unseen",
    ]
    rows = sorted(
        model.score(make_documents_df(session, enumerate(eval_texts))).collect()
    )
    for row, text in zip(rows, eval_texts):
        assert (row.n_tokens, row.n_known, row.base_score) == expected_unigram_stats(
            counts, text
        )
        assert row.score == pytest.approx(softmax_score(model, counts, text), rel=1e-4)
    assert rows[1].score > 0.7 * rows[1].base_score


def test_both_context_positions_use_full_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_BAND_TASK_TOKENS", 50)
    words = [f"w{i:04d}" for i in range(4200)]
    train_texts = [" ".join(words)] * 40
    model = LanguageModel.fit(make_documents_df(spark, enumerate(train_texts)))
    assert model.vocabulary.context_words == (4201, 4201)
    counts = Counter(token for text in train_texts for token in tokens(text))
    eval_texts = [
        " ".join(words[4150:]),
        " ".join(words[::300]),
        "w4199 unseen w0600 w4100",
        "",
    ]
    scores = [
        row.score
        for row in sorted(
            model.score(make_documents_df(spark, enumerate(eval_texts))).collect()
        )
    ]
    assert scores == pytest.approx(
        [softmax_score(model, counts, text) for text in eval_texts], rel=1e-6
    )


def test_sharded_model_beats_baseline_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_SHARD_TOKENS", 150_000)
    rows = [(seed, generate_markov_text(seed)) for seed in range(4000)]
    other_session = create_session_with_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 99,
        },
    )
    model = LanguageModel.fit(make_documents_df(spark, rows, 1))
    other_model = LanguageModel.fit(make_documents_df(other_session, rows[::-1], 5))
    assert np.array_equal(model.weights.flat(), other_model.weights.flat())
    scored_row = model.score(
        make_documents_df(spark, [(0, generate_markov_text(10_000))])
    ).first()
    assert scored_row.score > 0.8 * scored_row.base_score


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "score", "token", "count", "found"
    )
    rows = LanguageModel.fit(docs, predicted_words=100).score(docs).collect()
    counts = Counter(token for _, text in EDGE_CASE_ROWS for token in tokens(text))
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        -math.inf < row.score < 0 for row in rows
    )
    assert all(
        (doc_id, *expected_unigram_stats(counts, text)) in actual
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_handles_empty_tables(spark):
    model = LanguageModel.fit(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert model.score(make_documents_df(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0, 0, 1)
    ]


def test_job_reports_exact_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, corpus_dir, sample_texts
):
    held_out = {
        doc_id for doc_id in sample_texts if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    counts = Counter(
        token
        for n, text in sample_texts.items()
        if n not in held_out
        for token in tokens(text)
    )
    rows = language_model_scores(spark, corpus_dir).collect()
    assert len(rows) == len(sample_texts) and {row.train_tokens for row in rows} == {
        counts.total()
    }
    assert {row.doc_id for row in rows if row.held_out} == held_out
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == expected_unigram_stats(
            counts, sample_texts[row.doc_id]
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
