"""Parse the vocabulary and options from a SentencePiece ``.model`` protobuf file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path

# Marker that represents a space within a piece.
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
PIECES = 1
TRAINING = 2
NORMALISER = 3
DENORMALISER = 5
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
ADDS_SPACE = 3
SQUEEZES_SPACES = 4
# Model type enum value for byte-pair encoding.
BPE = 2


class Kind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary with pieces, scores and piece types indexed by token id.

    ``adds_space`` prepends a space to non-empty text. ``squeezes_spaces`` strips leading and trailing spaces
    and collapses repeated ones. ``byte_fallback`` encodes unknown characters as byte tokens.
    """

    serialized: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    adds_space: bool
    squeezes_spaces: bool
    byte_fallback: bool
    unknown_surface: bytes

    def ids_of(self, piece_type: Kind) -> dict[str, int]:
        return {
            piece: token_id
            for token_id, piece in enumerate(self.pieces)
            if self.kinds[token_id] == piece_type
        }

    def byte_ids(self) -> list[int]:
        piece_to_id = self.ids_of(Kind.BYTE)
        return [piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)]

    def surface(self, token_id: int) -> bytes:
        """Return the decoded bytes for a token id."""
        piece = self.pieces[token_id]
        piece_type = self.kinds[token_id]
        if piece_type == Kind.BYTE:
            return bytes.fromhex(piece[3:5])
        return {Kind.CONTROL: b"", Kind.UNKNOWN: self.unknown_surface}.get(
            piece_type, piece.replace(SPACE, " ").encode()
        )


def _read_varint(stream: BytesIO) -> int:
    [byte] = stream.read(1)
    return byte if byte < 0x80 else byte - 0x80 + (_read_varint(stream) << 7)


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs. Values are integers for varint fields and raw bytes otherwise."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        yield field_number, (
            stream.read(fixed_size or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )


def read_piece_model(model_file: str) -> PieceModel:
    """Load a SentencePiece BPE model, raising ``ValueError`` if its type or options are unsupported."""
    serialized = Path(model_file).read_bytes()
    fields = list(_parse_protobuf_fields(serialized))
    entries = [
        dict(_parse_protobuf_fields(value))
        for field_number, value in fields
        if field_number == PIECES
    ]
    trainer_spec, normaliser_spec, denormaliser_spec = (
        dict(
            _parse_protobuf_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (TRAINING, NORMALISER, DENORMALISER)
    )
    piece_types = [entry.get(KIND, Kind.NORMAL.value) for entry in entries]
    error_conditions = {
        "is not a BPE model": trainer_spec.get(MODEL_TYPE) != BPE,
        "puts spaces after words": trainer_spec.get(SPACE_AS_SUFFIX),
        "rewrites decoded text": denormaliser_spec.get(CHARACTER_MAP),
        "has unused pieces": Kind.UNUSED in piece_types,
    }
    if errors := [error for error, applies in error_conditions.items() if applies]:
        raise ValueError(f"{model_file} is not supported: it {' and '.join(errors)}")
    return PieceModel(
        serialized,
        pieces=[entry[TEXT].decode() for entry in entries],
        scores=[
            struct.unpack("<f", entry.get(SCORE, bytes(4)))[0] for entry in entries
        ],
        kinds=piece_types,
        adds_space=bool(normaliser_spec.get(ADDS_SPACE, True)),
        squeezes_spaces=bool(normaliser_spec.get(SQUEEZES_SPACES, True)),
        byte_fallback=bool(trainer_spec.get(BYTE_FALLBACK)),
        unknown_surface=trainer_spec.get(
            UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
        ),
    )
