"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

from airtoll.errors import InputError

SPACE_MARK = "▁"

# Protobuf field numbers, one line each for ModelProto, SentencePiece, TrainerSpec, NormalizerSpec.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _MARK_SPACES = 2, 3, 4, 5

_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. ``pieces`` uses literal spaces instead of the U+2581 marker."""

    content: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[PieceType]
    is_bpe: bool
    maps_characters: bool
    dummy_prefix: bool
    squeezes_spaces: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised model, rejecting any whose encoding cannot be reproduced exactly."""
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        normaliser_spec = dict(
            _iter_protobuf_fields(dict(fields).get(_NORMALISER, b""))
        )
        kinds = [PieceType(entry.get(_KIND, PieceType.NORMAL)) for entry in entries]
        if trainer_spec.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise InputError("only unigram and BPE models are supported")
        if PieceType.USER_DEFINED in kinds or PieceType.UNUSED in kinds:
            raise InputError(
                "models with user-defined or unused pieces are not supported"
            )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normaliser_spec.get(
            _MARK_SPACES, True
        ):
            raise InputError(
                "only models that mark the space before a word are supported"
            )
        return cls(
            content=content,
            pieces=[
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            is_bpe=trainer_spec.get(_MODEL_TYPE) == _BPE,
            maps_characters=bool(normaliser_spec.get(_CHARACTER_MAP)),
            dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )

    def ids_of_kind(self, kind: PieceType) -> list[int]:
        """Return the ids of all pieces of the given type, in ascending order."""
        return [
            piece_id
            for piece_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]
