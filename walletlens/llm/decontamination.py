"""Detect exact and near-exact copies of benchmark items in documents, using pigeonhole edit-distance matching.

Each item is matched in full, and its longer lines are also matched individually: a page may quote a question without
its answers, and deduplication may have removed lines from a copy. `walletlens.llm.edit_matching` does the search.

Words are runs of letters and digits, compared after case folding and Unicode normalisation. Each Chinese or Japanese
character is a word. The documents are never shuffled: the benchmark is sent to the tasks in blocks of bounded size,
and each block requires one pass over the corpus.
"""

from __future__ import annotations

import math
import unicodedata
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.limits import Limit
from walletlens.llm.batches import (
    Words,
    from_bytes,
    map_slices,
    expand_ranges,
    to_bytes,
)
from walletlens.llm.edit_matching import Match, PieceIndex
from walletlens.llm.rows import column, require_positive, sanitize_text
from walletlens.workspace import write_out

# Bytes of benchmark text that are indexed and sent to the tasks at once.
BENCHMARK_BLOCK_BYTES = Limit("benchmarkBlockBytes", 16 * 1024**2)

# Maximum fraction of words that may differ, and minimum word count for a line to be matched individually.
ERROR_RATE = 0.2
EXCERPT_WORDS = 13

_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)], np.uint8
)
_MATCH_FIELDS = ("item_words", "distance", "end_word", "item_line")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    excerpt_words: int = EXCERPT_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document row and matching benchmark item.

    The output columns are ``doc_id``, ``item_id``, ``item_words``, ``distance``, ``end_word`` and ``item_line``.

    ``benchmark`` must have ``item_id`` and ``text``. An item of n words matches if at most ``floor(error_rate * n)``
    words must be inserted, deleted or replaced. ``distance`` is the minimum edit distance anywhere in the document,
    and ``end_word`` is the exclusive end offset, in words, of the first match with that distance. ``item_line`` is
    null for a full-item match. If only individual lines of at least ``excerpt_words`` words match, the values
    describe the longest such line, and ``item_line`` is its 1-based line number.

    Texts and items that are null or have no words never match, and either table may be empty. Null IDs are preserved.
    Duplicate document rows are each reported, while benchmark rows are deduplicated. Other columns are ignored.
    """
    blocks = _BenchmarkBlocks(benchmark, error_rate, excerpt_words)
    texts = docs.select(
        column(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )

    def find_block_leaks(block_id: int) -> DataFrame:
        matches_df = texts.select(
            "doc_id", F.inline_outer(blocks.leaks(block_id, F.col("text")))
        )
        return matches_df.filter("distance IS NOT NULL")

    materialized_dfs = [
        write_out(find_block_leaks(block_id)) for block_id in range(1, blocks.count)
    ]
    return reduce(DataFrame.unionByName, materialized_dfs, find_block_leaks(0))


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    excerpt_words: int = EXCERPT_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `find_leaks` matches. Other rows, including those with null or empty text, are unchanged."""
    blocks = _BenchmarkBlocks(benchmark, error_rate, excerpt_words)
    for block_id in range(blocks.count):
        docs = (write_out(docs) if block_id else docs).filter(
            F.size(blocks.leaks(block_id, sanitize_text(text_col))) == 0
        )
    return docs


def normalise_words(texts: pa.Array) -> Words:
    """Normalise and tokenise texts for matching. The input must not contain nulls."""
    normalised = pa.array(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()],
        pa.string(),
    )
    normalised = pc.replace_substring_regex(
        normalised,
        r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pM\pN]",
        r" \1 ",
    )
    data, offsets = to_bytes(normalised)
    return Words.of(from_bytes(_ASCII_PUNCTUATION_TO_SPACE[data], offsets))


class _BenchmarkBlocks:
    """A benchmark hash-partitioned into blocks, with the block count derived from its total text size."""

    def __init__(self, benchmark: DataFrame, error_rate: float, excerpt_words: int):
        if not 0 <= error_rate < 1:
            raise ValueError(
                f"error_rate must be at least 0 and below 1, not {error_rate}"
            )
        require_positive(excerpt_words=excerpt_words)
        self._settings = error_rate, excerpt_words
        self._items = (
            benchmark.select("item_id", sanitize_text("text").alias("text"))
            .filter("text != ''")
            .distinct()
        )
        total_bytes = self._items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        self.count = math.ceil(
            total_bytes / BENCHMARK_BLOCK_BYTES.of(benchmark.sparkSession)
        )

    def leaks(self, block_id: int, text: Column) -> Column:
        """Return an array column of the block's items that occur in ``text``."""
        items = self._items.filter(
            F.pmod(F.xxhash64("item_id", "text"), self.count) == block_id
        ).toArrow()
        search = _ItemSearch(
            items["item_id"].combine_chunks(),
            items["text"].combine_chunks(),
            *self._settings,
        )
        id_type = self._items.schema["item_id"].dataType.simpleString()
        fields_ddl = ", ".join(f"{name}: BIGINT" for name in _MATCH_FIELDS)
        return map_slices(
            text, search, f"ARRAY<STRUCT<item_id: {id_type}, {fields_ddl}>>"
        )


class _ItemSearch:
    """Callable that lists the items found in each text. The patterns are the full items, then their longer lines."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, error_rate: float, excerpt_words: int
    ):
        lines = Words.from_lists(pc.split_pattern(texts, "\n"))
        item_idx, line_numbers = expand_ranges(
            np.ones(len(texts), np.int64), np.diff(lines.offsets)
        )
        word_counts = np.diff(normalise_words(lines.values).offsets)
        is_excerpt = (word_counts >= excerpt_words) & (
            word_counts < np.bincount(item_idx, word_counts)[item_idx]
        )

        self._item_ids = item_ids
        self._items = np.append(np.arange(len(texts)), item_idx[is_excerpt])
        self._lines = pa.concat_arrays(
            [pa.nulls(len(texts), pa.int64()), pa.array(line_numbers[is_excerpt])]
        )
        self._index = PieceIndex(
            normalise_words(pa.concat_arrays([texts, lines.values.filter(is_excerpt)])),
            error_rate,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        best: dict[tuple[int, int], Match] = {}
        for match in self._index.matches(normalise_words(texts)):
            key = match.text, self._items[match.pattern]
            best[key] = min(match, best.get(key, match), key=self._preference)

        text_idx, pattern_idx, distance, end = (
            np.array([best[key] for key in sorted(best)], np.int64).reshape(-1, 4).T
        )
        field_arrays = [
            self._index.lengths[pattern_idx],
            distance,
            end,
            self._lines.take(pattern_idx),
        ]
        item_ids = self._item_ids.take(self._items[pattern_idx])
        matches = pa.StructArray.from_arrays(
            [item_ids, *field_arrays], ["item_id", *_MATCH_FIELDS]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32),
            matches,
        )

    def _preference(self, match: Match) -> tuple[int, ...]:
        return (
            -self._index.lengths[match.pattern],
            match.distance,
            match.end_word,
            match.pattern,
        )
