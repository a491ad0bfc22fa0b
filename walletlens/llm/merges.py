"""Batched byte-pair encoding (BPE) merges, applied in vectorised rounds over one flat array of symbols."""

from __future__ import annotations

import heapq
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from walletlens.llm.piece_model import NORMAL, PieceModel

# Sentinel for a symbol that was merged into its left neighbour.
MERGED_AWAY = -1

# Each merge in a word takes one round, so the cost is quadratic in the word's length.
_MAX_LENGTH_FOR_ROUNDS = 256


def _pack_pair(left, right):
    return left << 32 | right


class MergeTable:
    """Maps pairs of adjacent symbols to their merged piece and merge rank.

    A symbol is a piece id, or `foreign` for an out-of-vocabulary character.
    """

    def __init__(self, model: PieceModel):
        vocab = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == NORMAL
        }
        merges = {
            _pack_pair(vocab[text[:split]], vocab[text[split:]]): piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        code_point_to_id = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        _, ranks = np.unique(
            [-piece.score for piece in model.pieces], return_inverse=True
        )

        # A failed lookup returns -1, which indexes the sentinel appended to each of these arrays.
        self.foreign = self._no_rank = len(model.pieces)
        self._characters = pd.Index(list(code_point_to_id), dtype=np.int64)
        self._character_symbols = np.array([*code_point_to_id.values(), self.foreign])
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._products = np.array([*merges.values(), MERGED_AWAY])
        self._ranks = np.append(ranks[self._products[:-1]], self._no_rank)
        self._neighbours = pd.Index(
            list(
                {
                    _pack_pair(vocab[a], vocab[b])
                    for text in vocab
                    for a, b in pairwise(text)
                }
            )
        )

    def merge(self, code_points: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
        """Apply all merges within each word and return the symbol starting at each character, or `MERGED_AWAY`."""
        symbols = self._character_symbols[
            self._characters.get_indexer(code_points.astype(np.int64))
        ]
        # Two characters that are never adjacent in any piece cannot merge, so a word can be split between them.
        # This keeps words short in scripts that have no spaces.
        is_start = np.ones(len(symbols), bool)
        is_start[1:] = (
            self._neighbours.get_indexer(_pack_pair(symbols[:-1], symbols[1:])) < 0
        )
        is_start[word_starts] = True

        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(symbols))
        is_long = lengths > _MAX_LENGTH_FOR_ROUNDS
        short_word_mask = np.repeat(~is_long, lengths)
        symbols[short_word_mask] = self._merge_in_rounds(
            symbols[short_word_mask], is_start[short_word_mask]
        )
        for start, length in zip(starts[is_long], lengths[is_long]):
            symbols[start : start + length] = self._merge_by_heap(
                symbols[start : start + length].tolist()
            )
        return symbols

    def _merge_in_rounds(self, symbols: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Merge each word's leftmost best-ranked pair per round, removing finished words from the working set."""
        result = np.full(len(symbols), MERGED_AWAY)
        positions = np.arange(len(symbols))
        while len(symbols):
            starts = np.flatnonzero(is_start)
            pair_indices = self._pairs.get_indexer(
                _pack_pair(symbols, np.roll(symbols, -1))
            )
            pair_indices[starts - 1] = -1
            best_merges = np.minimum.reduceat(
                _pack_pair(self._ranks[pair_indices], np.arange(len(symbols))), starts
            )
            has_merge = best_merges >> 32 < self._no_rank
            left = best_merges[has_merge] & 0xFFFFFFFF

            is_active = np.repeat(has_merge, np.diff(starts, append=len(symbols)))
            finished_indices = np.flatnonzero(~is_active)
            result[positions[finished_indices]] = symbols[finished_indices]
            symbols[left] = self._products[pair_indices[left]]
            is_active[left + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            is_start = is_start[active_indices]
            positions = positions[active_indices]
        return result

    @cached_property
    def _rank_and_product(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self._pairs.tolist(), zip(self._ranks.tolist(), self._products.tolist())
            )
        )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one very long word (e.g. a repeated character) with a heap, in the same order as `_merge_in_rounds`."""
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        merges, heap = self._rank_and_product, []

        def lookup_merge(left: int) -> tuple[int, int] | None:
            has_pair = left >= 0 and next_pos[left] < len(symbols)
            return (
                merges.get(_pack_pair(symbols[left], symbols[next_pos[left]]))
                if has_pair
                else None
            )

        def push_candidate(left: int) -> None:
            if merge := lookup_merge(left):
                heapq.heappush(heap, _pack_pair(merge[0], left))

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            # A heap entry is stale if the pair at its position now has a different rank or can no longer merge.
            if (merge := lookup_merge(left)) and merge[0] == rank:
                right = next_pos[left]
                symbols[left], symbols[right], next_pos[left] = (
                    merge[1],
                    MERGED_AWAY,
                    next_pos[right],
                )
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols
