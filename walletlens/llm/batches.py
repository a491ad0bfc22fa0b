"""Helpers for processing Arrow text arrays in slices small enough to keep task memory bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_SLICE_LENGTH = 2 * 1024**2


def iter_slices(
    values: pa.Array, target_length: int = _SLICE_LENGTH
) -> Iterator[pa.Array]:
    """Split a string or list array into slices of about ``target_length`` bytes or elements. Rows are never split."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return (
        values[row_slice]
        for row_slice in split_by_total_size(
            lengths.fill_null(0).to_numpy(), target_length
        )
    )


def split_by_total_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose sizes sum to about ``target_size``. Only a slice's first element may exceed it."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size, prepend=-1))
    return starmap(slice, pairwise([*starts.tolist(), len(sizes)]))


def map_slices(
    values: Column,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    target_length: int = _SLICE_LENGTH,
) -> Column:
    """Apply ``function`` to slices of a column in an Arrow UDF. It must return one value per input row."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_slices(batch, target_length))
        release_memory()

    return F.arrow_udf(apply_to_slices, DataType.fromDDL(result_type))(values)


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Workers are reused across tasks and would retain it while idle."""
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges into two parallel arrays: each element's range index and its value."""
    offsets = lengths_to_offsets(lengths)
    parent_indices = offsets_to_parent_indices(offsets)
    return (
        parent_indices,
        np.arange(len(parent_indices)) + (starts - offsets[:-1])[parent_indices],
    )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. The input must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of `to_bytes`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


class Words(NamedTuple):
    """Tokenised texts, stored as one flat array of words and each text's offset into it."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Words:
        return cls(
            lists.flatten(),
            lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        )

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and split the texts on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        return cls.from_lists(
            pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
        )
