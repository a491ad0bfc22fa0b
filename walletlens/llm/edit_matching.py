"""Approximate multi-pattern matching with a maximum word-level edit distance per pattern.

A pattern that allows k edits is split into k + 1 pieces; by the pigeonhole principle, one of them must match exactly.
The pieces are looked up at every text position, and edit distance is computed only around hits, with Myers's
bit-parallel algorithm ("A fast bit-vector algorithm for approximate string matching", 1999). A common phrase may be a
piece of thousands of patterns, so hits are first filtered by the number of word bigrams that k edits must preserve.
There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.compute as pc

from walletlens.llm.batches import (
    Words,
    split_by_total_size,
    lengths_to_offsets,
    expand_ranges,
)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Number of hits, or of words in candidate windows, processed per batch.
_ELEMENTS_PER_BATCH = 1 << 18


def best_match(pattern: Sequence[int], text: Iterable[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the end of the first such span.

    Bit i of ``v_pos`` or ``v_neg`` is set if the vertical delta at row i of the distance matrix column is +1 or -1.
    """
    masks: dict[int, int] = {}
    for position, token_id in enumerate(pattern):
        masks[token_id] = masks.get(token_id, 0) | 1 << position
    all_rows = (1 << len(pattern)) - 1
    last_row = 1 << len(pattern) - 1
    v_pos, v_neg, distance = all_rows, 0, len(pattern)
    best = (distance, 0)
    for end, token_id in enumerate(text, 1):
        match_mask = masks.get(token_id, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row) - bool(h_neg & last_row)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_rows
        v_neg = h_pos << 1 & diag_zero & all_rows
        if distance < best[0]:
            best = (distance, end)
    return best


class Match(NamedTuple):
    """A match's text index, pattern index, edit distance and exclusive end offset in the text's words."""

    text: int
    pattern: int
    distance: int
    end_word: int


class _CandidateWindows(NamedTuple):
    """Spans that may contain a pattern: text and pattern indices, and start and stop offsets in the flat word array."""

    text: np.ndarray
    pattern: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def take(self, rows: slice | np.ndarray) -> _CandidateWindows:
        return _CandidateWindows(*(values[rows] for values in self))

    def joined(self) -> _CandidateWindows:
        """Merge overlapping windows of the same pattern. Windows from different texts never overlap."""
        ordered = self.take(np.argsort(self.pattern << 32 | self.start))
        running_max_stop = np.maximum.accumulate(ordered.pattern << 32 | ordered.stop)
        group_starts = np.flatnonzero(
            (ordered.pattern << 32 | ordered.start)
            >= np.append(0, running_max_stop[:-1])
        )
        return ordered.take(group_starts)._replace(
            stop=np.maximum.reduceat(ordered.stop, group_starts)
        )


class PieceIndex:
    """Patterns encoded as token IDs, with an inverted index from each piece's hash to its pattern and position."""

    def __init__(self, patterns: Words, error_rate: float):
        self.lengths = np.diff(patterns.offsets)
        self._offsets = patterns.offsets
        self._vocabulary = patterns.values.unique()
        self._symbols = self._numbered(patterns)
        self._budgets = np.floor(np.round(self.lengths * error_rate, 9)).astype(
            np.int64
        )

        piece_counts = np.minimum(self._budgets + 1, self.lengths)
        pattern_idx, piece_idx = expand_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        start, end = (
            (piece_idx + step) * self.lengths[pattern_idx] // piece_counts[pattern_idx]
            for step in (0, 1)
        )
        self._piece_lengths = set((end - start).tolist())
        hashes = np.zeros(len(pattern_idx), np.uint64)
        for length, ngram_hashes in _rolling_hashes(self._symbols, self._piece_lengths):
            length_mask = end - start == length
            hashes[length_mask] = ngram_hashes[
                (self._offsets[pattern_idx] + start)[length_mask]
            ]
        order = np.argsort(hashes)
        unique_hashes, pieces_per_hash = np.unique(hashes, return_counts=True)
        self._hashes = pd.Index(unique_hashes)
        self._piece_offsets = lengths_to_offsets(pieces_per_hash)
        self._piece_patterns = pattern_idx[order]
        self._piece_starts = start[order]

        pattern_idx, positions = expand_ranges(
            self._offsets[:-1], np.maximum(self.lengths - 1, 0)
        )
        self._pairs = pd.Index(
            _pair_hashes(pattern_idx, self._symbols, positions)
        ).unique()

    def matches(self, texts: Words) -> Iterator[Match]:
        """Yield matches within the edit budget. A pattern may match a text several times; its best match is included."""
        token_ids = self._numbered(texts)
        for text_idx, pattern_idx, start, stop in self._candidates(
            token_ids, texts.offsets
        ):
            pattern_tokens = self._symbols[
                self._offsets[pattern_idx] : self._offsets[pattern_idx + 1]
            ]
            distance, end = best_match(
                pattern_tokens.tolist(), token_ids[start:stop].tolist()
            )
            if distance <= self._budgets[pattern_idx]:
                yield Match(
                    text_idx,
                    pattern_idx,
                    distance,
                    start + end - texts.offsets[text_idx],
                )

    def _numbered(self, words: Words) -> np.ndarray:
        """Encode words as 1-based token IDs, with 0 for out-of-vocabulary words."""
        return (
            pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy() + 1
        ).astype(np.uint64)

    def _candidates(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the windows that share enough bigrams with their pattern. Each edit removes at most two bigrams."""
        for candidates in self._windows(token_ids, offsets):
            for windows in map(
                candidates.take,
                split_by_total_size(
                    candidates.stop - candidates.start, _ELEMENTS_PER_BATCH
                ),
            ):
                window_idx, positions = expand_ranges(
                    windows.start, windows.stop - windows.start - 1
                )
                is_shared = (
                    self._pairs.get_indexer(
                        _pair_hashes(windows.pattern[window_idx], token_ids, positions)
                    )
                    >= 0
                )
                shared_counts = np.bincount(
                    window_idx[is_shared], minlength=len(windows.pattern)
                )
                min_shared = (
                    self.lengths[windows.pattern]
                    - 1
                    - 2 * self._budgets[windows.pattern]
                )
                yield from zip(
                    *(
                        values.tolist()
                        for values in windows.take(shared_counts >= min_shared)
                    )
                )

    def _windows(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_CandidateWindows]:
        """Yield batches of candidate windows around the hits of each pattern's pieces."""
        positions, hash_idx = self._hits(token_ids)
        pieces_per_hit = (
            self._piece_offsets[hash_idx + 1] - self._piece_offsets[hash_idx]
        )
        for batch in split_by_total_size(pieces_per_hit, _ELEMENTS_PER_BATCH):
            hit_idx, piece_idx = expand_ranges(
                self._piece_offsets[hash_idx[batch]], pieces_per_hit[batch]
            )
            text_idx = np.searchsorted(offsets, positions[batch], "right")[hit_idx] - 1
            pattern_idx = self._piece_patterns[piece_idx]
            aligned_start = positions[batch][hit_idx] - self._piece_starts[piece_idx]
            start = np.maximum(
                aligned_start - self._budgets[pattern_idx], offsets[text_idx]
            )
            stop = np.minimum(
                aligned_start + self.lengths[pattern_idx] + self._budgets[pattern_idx],
                offsets[text_idx + 1],
            )
            yield _CandidateWindows(text_idx, pattern_idx, start, stop).joined()

    def _hits(self, token_ids: np.ndarray) -> np.ndarray:
        """Return a two-row array: the start positions of piece hits, ascending, and the indices of their hashes."""
        hits = [np.empty((2, 0), np.int64)]
        for _, ngram_hashes in _rolling_hashes(token_ids, self._piece_lengths):
            hash_idx = self._hashes.get_indexer(ngram_hashes)
            positions = np.flatnonzero(hash_idx >= 0)
            hits.append(np.stack([positions, hash_idx[positions]]))
        all_hits = np.hstack(hits)
        return all_hits[:, np.argsort(all_hits[0])]


def _pair_hashes(
    pattern_idx: np.ndarray, token_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Hash each pattern index together with the bigram that starts at the corresponding position."""
    return (
        (pattern_idx.astype(np.uint64) * _HASH_BASE + token_ids[positions]) * _HASH_BASE
        + token_ids[positions + 1]
    ) * _HASH_BASE


def _rolling_hashes(
    token_ids: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the hashes of all n-grams of that length, indexed by start position."""
    ngram_hashes = np.ones(len(token_ids) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        ngram_hashes = (ngram_hashes[:-1] + token_ids[length - 1 :]) * _HASH_BASE
        if length in lengths:
            yield length, ngram_hashes
