"""Tests that encoding and decoding match the SentencePiece library."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    random_line,
    with_conflicting_columns,
)
from walletlens.llm.jobs import tokenize_documents
from walletlens.llm.tokenizer import PieceTokenizer
from walletlens.operators.frames import create_small_df

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "▁",
        "a",
        "the",
        "ing",
        "=",
        "\n",
        "<s>",
        "<0x41>",
        "é",
        "中",
        "🦩",
        "1",
        "�",
    ]
)
# Special tokens, byte tokens (space, whitespace marker and invalid UTF-8 sequences), and pieces with leading spaces.
EDGE_CASE_TOKEN_IDS = st.sampled_from(
    [0, 1, 2, 35, 229, 153, 132, 198, 172, 240, 163, 258, 259, 264, 28705]
)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizer(model_path):
    return PieceTokenizer.load(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text() | st.lists(FRAGMENTS, max_size=40).map("".join), max_size=5
    )
)
def test_encode_matches_sentencepiece(tokenizer, library, texts):
    assert tokenizer.encode_array(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    lists=st.lists(
        st.lists(EDGE_CASE_TOKEN_IDS | st.integers(0, 31_999), max_size=8), max_size=5
    )
)
def test_decode_matches_sentencepiece(tokenizer, library, lists):
    decoded = tokenizer.decode_array(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) if ids else "" for ids in lists]


def test_encode_handles_merge_ties_and_long_words(tokenizer, library):
    lengths = (*range(1, 40), 257, 5000)
    runs = [
        unit * length + suffix
        for unit in (" ", "a", "=", "ab")
        for length in lengths
        for suffix in ("", "x")
    ]
    texts = [*runs, random_line(1, 20_000).replace(" ", ""), "中文字符" * 20_000]
    assert tokenizer.encode_array(pa.array(texts)).to_pylist() == library.encode(texts)


def test_handles_edge_case_rows(spark, tokenizer, library):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "token_ids", "decoded"
    )
    for result_df in (
        tokenizer.decode(tokenizer.encode(docs)),
        tokenizer.round_trip(docs),
    ):
        rows = result_df.collect()
        assert Counter((row.doc_id, row.text) for row in rows) == Counter(
            EDGE_CASE_ROWS
        )
        assert all(row.token_ids == library.encode(row.text or "") for row in rows)
        assert all(row.decoded == (row.text or "").replace("▁", " ") for row in rows)
        assert_conflicting_columns_preserved(rows)
    assert tokenizer.round_trip(make_documents_df(spark, [])).collect() == []


def test_decode_skips_nulls_and_rejects_out_of_range_ids(spark, tokenizer):
    token_ids_df = create_small_df(
        spark, [(None,), ([],), ([None, 264, None, 264],)], "token_ids ARRAY<INT>"
    )
    assert [row.decoded for row in tokenizer.decode(token_ids_df).collect()] == [
        "",
        "",
        "a a",
    ]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        tokenizer.decode_array(pa.array([[32_000]]))


def test_load_rejects_non_bpe_model(model_path, tmp_path):
    # Build a synthetic model by appending a second, empty trainer spec, whose model type defaults to unigram.
    (tmp_path / "unigram.model").write_bytes(
        Path(model_path).read_bytes() + b"\x12\x00"
    )
    with pytest.raises(ValueError, match="BPE"):
        PieceTokenizer.load(str(tmp_path / "unigram.model"))


def test_job_digests_match_sentencepiece(spark, corpus_dir, sample_texts, library):
    def compute_expected_digests(text):
        ids = library.encode(text)
        parts = (",".join(map(str, ids)), library.decode(ids))
        return (
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in parts),
        )

    actual = {
        row.doc_id: row[1:] for row in tokenize_documents(spark, corpus_dir).collect()
    }
    assert actual == {
        doc_id: compute_expected_digests(text) for doc_id, text in sample_texts.items()
    }
