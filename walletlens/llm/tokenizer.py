"""SentencePiece BPE encoding and decoding that produces the same ids and texts as the SentencePiece library.

Each task encodes the distinct words in a slice of texts once, using the merge rounds of `walletlens.llm.merges`.
No shuffle is needed, and the model is serialised with the tasks, so only the submitting machine needs the model file.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from walletlens.llm.batches import (
    from_bytes,
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_bytes,
)
from walletlens.llm.merges import MERGED_AWAY, MergeTable
from walletlens.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    Piece,
    PieceModel,
)
from walletlens.llm.rows import column, sanitize_text, with_struct_fields

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceTokenizer:
    """A BPE tokenizer with byte fallback that operates on DataFrames.

    Each input row produces one output row, so duplicates are kept and empty input returns an empty result. Texts are
    encoded without truncation or BOS/EOS ids. Null and empty texts both encode to an empty array. Other columns pass
    through unchanged, except that any with the same name as an output column is replaced.
    """

    def __init__(self, model: PieceModel):
        self._merges = MergeTable(model)
        self._prefix = " " if model.dummy_prefix else ""
        self._is_control = np.array([piece.type == CONTROL for piece in model.pieces])

        surfaces = [_piece_to_bytes(piece, model) for piece in model.pieces]
        byte_ids = {
            surfaces[i][0]: i
            for i, piece in enumerate(model.pieces)
            if piece.type == BYTE
        }
        self._byte_ids = np.array([byte_ids[value] for value in range(256)], np.int32)
        # The second half of the table holds each piece's surface form at the start of a text, without the dummy prefix.
        leading_surfaces = [
            (
                surface.removeprefix(self._prefix.encode())
                if piece.type == NORMAL
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.large_binary())

    @classmethod
    def load(cls, path: str) -> PieceTokenizer:
        """Load a tokenizer from a local ``.model`` file."""
        return cls(PieceModel.read(path))

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode each text and add the result as ``token_ids``."""
        return docs.withColumn(
            "token_ids",
            map_slices(sanitize_text(text_col), self.encode_array, "ARRAY<INT>"),
        )

    def decode(self, df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Decode each array of token ids and add the result as ``decoded``.

        A null array decodes to an empty string, null ids are skipped, and each invalid UTF-8 byte becomes U+FFFD.
        An id outside the vocabulary fails the job.
        """
        return df.withColumn(
            "decoded", map_slices(column(ids_col), self.decode_array, "STRING")
        )

    def round_trip(
        self, docs: DataFrame, text_col: str = "text", decoded_col: str = "decoded"
    ) -> DataFrame:
        """Apply `encode` followed by `decode` in a single pass."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_array(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_array(ids)], ["ids", "text"]
            )

        result = map_slices(
            sanitize_text(text_col), encode_and_decode, "ids ARRAY<INT>, text STRING"
        )
        return with_struct_fields(
            docs, result, {"token_ids": "ids", decoded_col: "text"}
        )

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of non-null texts into lists of token ids."""
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(normalized, ""),
            normalized,
            pc.utf8_replace_slice(normalized, 0, 0, self._prefix),
        )
        data, offsets = to_bytes(prefixed)

        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        words = from_bytes(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(word_offsets, offsets)), encoded.values
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        character_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        symbols = self._merges.merge(
            code_points, np.searchsorted(character_offsets, offsets[:-1])
        )

        # Store each piece's id at its first byte. Out-of-vocabulary characters fall back to one id per byte.
        ids = np.full(len(data), MERGED_AWAY, np.int32)
        ids[character_offsets[:-1]] = symbols
        is_byte_fallback = np.repeat(
            symbols == self._merges.foreign, np.diff(character_offsets)
        )
        ids[is_byte_fallback] = self._byte_ids[data[is_byte_fallback]]
        token_starts = np.flatnonzero(ids != MERGED_AWAY)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets).astype(np.int32), ids[token_starts]
        )

    def decode_array(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of token id lists into texts."""
        values = id_lists.flatten()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if values.null_count:
            offsets = lengths_to_offsets(
                values.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        ids = values.drop_null().to_numpy().astype(np.int64)
        vocab_size = len(self._is_control)
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"Token ids must lie between 0 and {vocab_size - 1}")

        is_control = self._is_control[ids]
        non_control_indices = np.append(np.flatnonzero(~is_control), len(ids))
        leading_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids[leading_indices[leading_indices < offsets[1:]]] += vocab_size
        surfaces = self._surfaces.take(ids)
        data, surface_offsets = to_bytes(surfaces)
        texts = from_bytes(data, surface_offsets[offsets])
        segments = from_bytes(
            data, surface_offsets[np.union1d(offsets, np.flatnonzero(is_control))]
        )
        return (
            texts
            if _is_utf8(segments)
            else _decode_with_replacement(surfaces.to_pylist(), is_control, offsets)
        )


def _piece_to_bytes(piece: Piece, model: PieceModel) -> bytes:
    if piece.type == BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return (
        {CONTROL: "", UNKNOWN: model.unknown_surface}
        .get(piece.type, piece.text)
        .encode()
    )


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True


def _decode_with_replacement(
    surfaces: list[bytes], is_control: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Decode UTF-8, replacing each invalid byte with U+FFFD. A character cannot span a control id or text boundary."""
    texts = [""] * (len(offsets) - 1)
    segment_keys = zip(
        offsets_to_parent_indices(offsets).tolist(), np.cumsum(is_control).tolist()
    )
    for (text_index, _), segment in groupby(
        zip(segment_keys, surfaces), key=lambda item: item[0]
    ):
        texts[text_index] += b"".join(surface for _, surface in segment).decode(
            errors="surrogateescape"
        )
    return pa.array([_ESCAPED_BYTE.sub("�", text) for text in texts], pa.string())
