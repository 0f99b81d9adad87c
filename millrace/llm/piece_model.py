"""Parser for the vocabulary and settings in a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

SPACE = "▁"

# Enum values and field numbers from the SentencePiece model's protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _UNKNOWN_SURFACE = 3, 44
_ADDS_SPACE, _TRIMS_SPACES = 3, 4


@dataclass(frozen=True)
class PieceModel:
    """A parsed model: each piece's text, score and type indexed by id, plus the raw file bytes."""

    content: bytes
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    unknown_surface: str
    drops_leading_space: bool

    def ids_of(self, kind: int) -> list[int]:
        """Return the ids of all pieces of the given type."""
        return [
            piece_id
            for piece_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]


def read_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE model whose pieces do not cross word boundaries.

    Models with user-defined or unused pieces need extra tokenization rules and are rejected.
    """
    content = Path(path).read_bytes()
    entries = []
    settings = {_TRAINER: {}, _NORMALIZER: {}}
    for field_number, value in _iter_protobuf_fields(content):
        if field_number == _PIECE:
            entries.append(dict(_iter_protobuf_fields(value)))
        elif field_number in settings:
            settings[field_number].update(_iter_protobuf_fields(value))
    trainer_spec, normalizer_spec = settings.values()
    model = PieceModel(
        content,
        tuple(entry[_TEXT].decode() for entry in entries),
        tuple(struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries),
        tuple(entry.get(_KIND, NORMAL) for entry in entries),
        trainer_spec.get(_ALGORITHM, UNIGRAM),
        trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        bool(
            normalizer_spec.get(_ADDS_SPACE, True)
            or normalizer_spec.get(_TRIMS_SPACES, True)
        ),
    )
    if model.algorithm not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & set(
        model.kinds
    ):
        raise ValueError(f"{path} is no plain unigram or BPE model")
    if any(SPACE in piece.lstrip(SPACE) for piece in model.pieces):
        raise ValueError(f"{path} has pieces that reach from one word into the next")
    return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs, decoding varints and leaving other values as bytes."""
    stream = BytesIO(message)

    def read_varint() -> int:
        value = shift = 0
        while (byte := stream.read(1)[0]) & 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        return value | byte << shift

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
