"""Parse a SentencePiece model file, which is a single protobuf message."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

SPACE_MARK = "▁"

# Field numbers from the public protobuf schema, for the model, piece, trainer and normaliser.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_UNIGRAM, _BPE = 1, 2
# Protobuf wire types, with byte sizes for the fixed-width ones.
_VARINT, _FIXED_SIZES = 0, {1: 8, 5: 4}


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Whitespace markers in ``text`` are replaced with plain spaces."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary, indexed by piece id, and its text normalisation settings."""

    pieces: list[Piece]
    merges_pairs: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: str


def parse_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raise ``ValueError`` for options that would tokenise wrongly."""
    fields = list(_fields(content))
    trainer_spec = dict(_fields(dict(fields).get(_TRAINER, b"")))
    normaliser_spec = dict(_fields(dict(fields).get(_NORMALISER, b"")))
    pieces = [
        _parse_piece(dict(_fields(value)))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    piece_types = {piece.kind for piece in pieces}
    algorithm = trainer_spec.get(_ALGORITHM, _UNIGRAM)
    if PieceType.UNKNOWN not in piece_types or algorithm not in (_UNIGRAM, _BPE):
        raise ValueError("not a unigram or BPE SentencePiece model")
    if PieceType.UNUSED in piece_types:
        raise ValueError("unused pieces are not supported")
    if trainer_spec.get(_SPACE_AS_SUFFIX) or not normaliser_spec.get(
        _MARK_SPACES, True
    ):
        raise ValueError(
            "only models that mark spaces at the start of a word are supported"
        )
    return PieceModel(
        pieces,
        merges_pairs=algorithm == _BPE,
        character_map=normaliser_spec.get(_CHARACTER_MAP, b""),
        dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
        unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    text = fields[_TEXT].decode().replace(SPACE_MARK, " ")
    return Piece(text, score, PieceType(fields.get(_KIND, PieceType.NORMAL)))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _FIXED_SIZES.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: io.BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        shift += 7
        if byte[0] < 0x80:
            return value
    raise ValueError("the SentencePiece model is cut off")
