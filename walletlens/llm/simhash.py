"""Near-duplicate detection with SimHash (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Texts are ASCII-lowercased and split into words on ASCII whitespace. Each shingle of consecutive words is joined with
spaces and hashed with XXH64, and a fingerprint has the bits that are set in more than half of the hashes. Documents
match if their fingerprints are within a small Hamming distance, and groups are the connected components of the matches.

Fingerprints are deduplicated before `walletlens.llm.hamming_trie` joins them, so any number of exact duplicates costs
no more in the join than one document.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlens.clustering.components import component_roots
from walletlens.llm.batches import (
    Words,
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
    to_bytes,
)
from walletlens.llm.hamming_trie import find_spanning_edges
from walletlens.llm.rows import (
    column,
    require_positive,
    row_hash,
    unique_column_name,
    sanitize_text,
)
from walletlens.operators.joins import broadcast_if_small, lookup_join
from walletlens.workspace import SizedFrame, write_out, write_and_count

_HASH_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint. A text shorter than a shingle forms one shingle, and one with no words gives 0."""
    require_positive(shingle_words=shingle_words)
    return map_slices(
        text,
        lambda texts: _majority_bits(*_hash_shingles(Words.of(texts), shingle_words)),
        "BIGINT",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, its ``fingerprint``, and the smallest id in its group as ``component_id``.

    Texts are never truncated. Null, empty and blank texts have fingerprint 0 and are matched normally. Duplicate rows
    are all returned. Rows with a null id are also matched normally, and a group of only such rows has a null
    ``component_id``. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = _compute_fingerprints(docs, column(id_col), text_col, shingle_words)
    components, min_keys = _group_fingerprints(fingerprints, max_distance)
    component_ids = write_and_count(
        lookup_join(components, min_keys, ["root"], "fingerprint")
    )
    return lookup_join(fingerprints, component_ids, ["fingerprint"], "key").selectExpr(
        "key AS doc_id", "fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group of `near_duplicate_groups`: the one with the smallest id.

    Null ids sort last, ties are broken by row hash, and only one copy of identical rows is kept.
    """
    doc_id = column(id_col)
    sort_key = F.struct(
        doc_id.isNull().alias("nameless"),
        doc_id.alias("id"),
        row_hash(docs).alias("digest"),
    )
    _, min_keys = _group_fingerprints(
        _compute_fingerprints(docs, sort_key, text_col, shingle_words), max_distance
    )
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    # The join reuses the window's shuffle. A semi join, or join keys that differ in nullability, would prevent that.
    return (
        docs.withColumn(key_col, sort_key.cast(min_keys.frame.schema["first"].dataType))
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(min_keys.frame.select(F.col("first").alias(key_col)), key_col)
        .drop(key_col, row_number_col)
    )


def _compute_fingerprints(
    docs: DataFrame, key: Column, text_col: str, shingle_words: int
) -> DataFrame:
    keyed = docs.select(key.alias("key"), sanitize_text(text_col).alias("text"))
    return write_out(
        keyed.select("key", simhash(F.col("text"), shingle_words).alias("fingerprint"))
    )


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, SizedFrame]:
    """Return each distinct fingerprint with its component ``root``, and each root with its minimum key as ``first``."""
    distinct = write_and_count(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    roots = component_roots(find_spanning_edges(distinct.frame, max_distance)).select(
        "node AS fingerprint", "root"
    )
    components = write_out(
        distinct.frame.join(
            broadcast_if_small(roots), "fingerprint", "left"
        ).selectExpr("fingerprint", "key", "coalesce(root, fingerprint) AS root")
    )
    return components.drop("key"), SizedFrame(
        components.groupBy("root").agg(F.min("key").alias("first")), distinct.rows
    )


def _hash_shingles(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and each text's offset into it."""
    data, word_offsets = to_bytes(words.values)
    joined_words = np.insert(data, word_offsets[1:], ord(" ")).tobytes()
    word_offsets = word_offsets + np.arange(len(word_offsets))

    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices, starts = expand_ranges(words.offsets[:-1], shingle_counts)
    ends = starts + np.minimum(word_counts, shingle_words)[text_indices]
    shingles = map(
        joined_words.__getitem__,
        map(slice, word_offsets[starts].data, (word_offsets[ends] - 1).data),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
        "<u8",
        len(text_indices),
    )
    return hashes, lengths_to_offsets(shingle_counts)


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bitwise majority of each text's hashes, counting bits with one histogram per byte position."""
    num_texts = len(offsets) - 1
    bin_offsets = offsets_to_parent_indices(offsets) * 256
    bit_counts = np.hstack(
        [
            np.bincount(bin_offsets + byte, minlength=num_texts * 256).reshape(
                num_texts, 256
            )
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    return pa.array(
        np.packbits(
            2 * bit_counts > np.diff(offsets)[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )
