"""Parse the vocabulary and settings of a SentencePiece BPE model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

# The symbol that represents a space inside pieces.
SPACE_MARK = "▁"

# SentencePiece enum values for the piece types and the model type.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE = 2

# Protobuf field numbers for the model, piece, trainer and normaliser messages, respectively.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


class Piece(NamedTuple):
    """A vocabulary entry, with spaces unescaped in its text. Merges with higher scores are applied first."""

    text: str
    score: float
    type: int


class PieceModel(NamedTuple):
    """The pieces ordered by id, whether a space is prepended to texts, and the decoded form of the unknown piece."""

    pieces: list[Piece]
    dummy_prefix: bool
    unknown_surface: str

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read a local model file. Raises ValueError if the model's encoding cannot be reproduced exactly."""
        fields = list(_iter_proto_fields(Path(path).read_bytes()))
        trainer, normalizer = (
            dict(_iter_proto_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            _parse_piece(dict(_iter_proto_fields(value)))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        requirements = {
            "the BPE algorithm": trainer.get(_MODEL_TYPE) == _BPE,
            "byte fallback": trainer.get(_BYTE_FALLBACK),
            "no Unicode normalisation": not normalizer.get(_CHARACTER_MAP),
            "all spaces kept": not normalizer.get(_SQUEEZE_SPACES, True)
            and normalizer.get(_ESCAPE_SPACES, True),
            "spaces at the start of pieces only": not trainer.get(_SPACE_AS_SUFFIX)
            and not any(" " in piece.text.lstrip(" ") for piece in pieces),
            "no user-defined or unused pieces": all(
                piece.type in (NORMAL, UNKNOWN, CONTROL, BYTE) for piece in pieces
            ),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(
                f"{path} is not supported. A model must have: {'; '.join(unmet)}"
            )
        unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
        return cls(pieces, bool(normalizer.get(_DUMMY_PREFIX, True)), unknown_surface)


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        fields.get(_TYPE, NORMAL),
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = offset
    while message[end] & 0x80:
        end += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[offset : end + 1])),
        end + 1,
    )
