"""Per-text statistics that distinguish prose from lists, noise and repetition in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from walletlens.llm.batches import (
    Words,
    map_slices,
    offsets_to_parent_indices,
    to_bytes,
)

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "non_ascii_share": bytes(range(128, 256)),
}
# Bytes outside the classes above are classified as symbols.
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                index
                for index, members in enumerate(_BYTE_CLASSES.values())
                if byte in members
            ),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)

STATISTICS = (
    *_BYTE_CLASSES,
    "symbol_share",
    "words",
    "mean_word_bytes",
    "short_word_share",
    "repeated_word_share",
    "doubled_word_share",
    "repeated_word_pair_share",
    "words_per_line",
    "repeated_line_share",
)

_SHORT_WORD_BYTES = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of the `STATISTICS` for a non-null text. All fields are 0 for an empty text."""
    return map_slices(
        text, _compute_statistics, ", ".join(f"{name} DOUBLE" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    word_parents = offsets_to_parent_indices(words.offsets)
    word_counts = np.diff(words.offsets)
    word_ids = _numbered(words.values)
    word_lengths = pc.binary_length(words.values).to_numpy()
    bigram_ends = np.flatnonzero(word_parents[1:] == word_parents[:-1]) + 1
    bigram_ids = _numbered(
        pa.array(word_ids[bigram_ends - 1] << 32 | word_ids[bigram_ends])
    )

    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    )
    line_parents = offsets_to_parent_indices(lines.offsets)[is_nonblank]

    def sum_by_text(
        parent_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(parent_indices, weights, len(texts))

    per_word = 1 / np.maximum(word_counts, 1)
    per_line = 1 / np.maximum(sum_by_text(line_parents), 1)
    stats = {
        **dict(zip([*_BYTE_CLASSES, "symbol_share"], _byte_class_fractions(texts).T)),
        "words": word_counts.astype(float),
        "mean_word_bytes": sum_by_text(word_parents, word_lengths) * per_word,
        "short_word_share": sum_by_text(word_parents, word_lengths <= _SHORT_WORD_BYTES)
        * per_word,
        "repeated_word_share": sum_by_text(_find_repeats(word_parents, word_ids))
        * per_word,
        "doubled_word_share": sum_by_text(
            word_parents[bigram_ends],
            word_ids[bigram_ends] == word_ids[bigram_ends - 1],
        )
        * per_word,
        "repeated_word_pair_share": sum_by_text(
            _find_repeats(word_parents[bigram_ends], bigram_ids)
        )
        * per_word,
        "words_per_line": word_counts * per_line,
        "repeated_line_share": sum_by_text(
            _find_repeats(line_parents, _numbered(lines.values)[is_nonblank])
        )
        * per_line,
    }
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    data, offsets = to_bytes(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    counts = np.bincount(
        offsets_to_parent_indices(offsets) * num_classes + _BYTE_TO_CLASS[data],
        minlength=len(texts) * num_classes,
    )
    return counts.reshape(-1, num_classes) / np.maximum(np.diff(offsets), 1)[:, None]


def _numbered(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _find_repeats(parent_indices: np.ndarray, value_ids: np.ndarray) -> np.ndarray:
    """Return the parent text index of each value that duplicates an earlier value in the same text."""
    sorted_keys = np.sort(parent_indices << 32 | value_ids)
    return sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32
