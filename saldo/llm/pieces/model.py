"""Read the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

DEFAULT_FILE = "piece_bpe_32k.model"

# The marker that represents a space in a piece.
SPACE_MARK = "▁"

# Protobuf enum values for the piece type and the model type.
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 1, 2, 3, 4, 6
_UNIGRAM, _BPE = 1, 2

# Score per byte after the first for a user-defined piece in a unigram model. Other pieces have negative scores.
_USER_DEFINED_BONUS = 0.1


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    ``ids`` and ``scores`` are keyed by the pieces that can match text, with spaces unescaped. ``surfaces`` is indexed
    by id. ``user_defined`` pieces are exempt from the optional ``character_map`` and from BPE merges.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    merges: bool
    leading_space: bool
    squeeze_spaces: bool
    user_defined: dict[str, int]
    character_map: bytes | None


def read_model(path: str | None = None) -> PieceModel:
    """Read a model file, defaulting to the 32k model in the ``TOKENIZER_DIR`` directory."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a model file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return parse_model(Path(path).read_bytes())


def parse_model(data: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raise ``ValueError`` if it treats spaces as suffixes or has unused pieces."""
    # Protobuf field numbers. Model: 1 piece, 2 trainer, 3 normaliser. Piece: 1 text, 2 score, 3 type.
    # Trainer: 3 model type, 24 spaces as suffixes, 44 surface form of the unknown piece.
    # Normaliser: 2 character map, 3 add a leading space, 4 collapse spaces.
    fields = list(_iter_protobuf_fields(data))
    trainer_spec, normaliser_spec = (
        b"".join(value for n, value in fields if n == field) for field in (2, 3)
    )
    trainer = dict(_iter_protobuf_fields(trainer_spec))
    normaliser = dict(_iter_protobuf_fields(normaliser_spec))
    kind = trainer.get(3, _UNIGRAM)
    if kind not in (_UNIGRAM, _BPE) or trainer.get(24):
        raise ValueError(
            "only unigram and BPE models that put spaces before words are supported"
        )

    ids = {}
    scores = {}
    surfaces = []
    byte_ids = {}
    user_defined = {}
    unknown_id = 0
    for piece_id, piece in enumerate(
        dict(_iter_protobuf_fields(value)) for n, value in fields if n == 1
    ):
        text = piece[1].decode().replace(SPACE_MARK, " ")
        piece_type = piece.get(3, _NORMAL)
        if piece_type == _NORMAL:
            ids[text], scores[text] = (
                piece_id,
                struct.unpack("<f", piece.get(2, bytes(4)))[0],
            )
            surfaces.append(text.encode())
        elif piece_type == _USER_DEFINED:
            user_defined[text] = piece_id
            surfaces.append(text.encode())
            if kind == _UNIGRAM:
                ids[text], scores[text] = piece_id, _USER_DEFINED_BONUS * (
                    len(piece[1]) - 1
                )
        elif piece_type == _BYTE:
            surfaces.append(bytes([int(text[1:-1], 16)]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif piece_type == _UNKNOWN:
            unknown_id = piece_id
            surfaces.append(trainer.get(44, " ⁇ ".encode()))
        elif piece_type == _CONTROL:
            surfaces.append(b"")
        else:
            raise ValueError(
                f"piece {piece_id} is marked as unused, which is not supported"
            )
    spacing = bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1))
    character_map = normaliser_spec if normaliser.get(2) else None
    return PieceModel(
        ids,
        scores,
        surfaces,
        byte_ids,
        unknown_id,
        kind == _BPE,
        *spacing,
        user_defined,
        character_map,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field_number, message[pos : pos + size]
            pos += size
