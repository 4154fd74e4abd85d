"""SentencePiece encoding and decoding of DataFrames. Both are narrow transformations with no shuffle."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.documents import with_arrow_columns, with_arrow_columns_from_text
from saldo.llm.pieces.lockstep import VectorisedSegmenter
from saldo.llm.pieces.model import PieceModel
from saldo.llm.pieces.normaliser import Normaliser, longest_match_pattern
from saldo.llm.pieces.viterbi import Segmenter

_NO_ID, _UNKNOWN = -1, -2


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Tokenise the full ``text`` of each document, adding the token ``ids`` and their count, ``n_tokens``.

    Null text gives null ids and empty text an empty array; both count as 0 tokens. Rows are encoded independently,
    so duplicates get the same ids. Out-of-vocabulary characters fall back to byte pieces if the model has them,
    otherwise to the unknown id. Rounding may break ties between unigram segmentations differently from the
    sentencepiece library.

    With ``verify``, the same task decodes the ids and sets ``round_trip`` to whether the result equals the text.
    It is false where the format itself is lossy: a literal U+2581 decodes to a space, and a model may normalise
    characters or collapse spaces.
    """
    codec = Codec(model)

    def encode_batch(texts: list[bytes]) -> list[Sequence]:
        ids = codec.encode(texts)
        return (
            [ids, [a == b for a, b in zip(texts, codec.decode(ids))]]
            if verify
            else [ids]
        )

    encoded = with_arrow_columns_from_text(
        docs, "ids array<int>" + ", round_trip boolean" * verify, encode_batch
    )
    return encoded.withColumns(
        {
            "ids": F.when(F.col("text").isNotNull(), F.col("ids")),
            "n_tokens": F.size("ids"),
        }
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column into ``text``, which is null where ``ids`` is null.

    Control ids produce no output. Null and out-of-vocabulary ids are treated as the unknown id. Byte pieces that
    are not valid UTF-8 decode to U+FFFD.
    """
    codec = Codec(model)
    decoded = with_arrow_columns(
        df,
        "coalesce(CAST(ids AS ARRAY<BIGINT>), array())",
        "text string",
        lambda ids: [[text.decode(errors="replace") for text in codec.decode(ids)]],
    )
    return decoded.withColumn("text", F.when(F.col("ids").isNotNull(), F.col("text")))


class Codec:
    """Batch encoder and decoder between texts and token ids.

    If two bytes are never adjacent in any piece, every segmentation has a boundary between them. Texts are
    pre-tokenised at these boundaries into *units* (mostly words), and each distinct unit is segmented once per
    batch. A user-defined piece of a BPE model is an atomic unit and is never split.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normalised = Normaliser(model)
        self._whole = model.user_defined if model.merges else {}
        self._lockstep = VectorisedSegmenter(Segmenter(model))
        self._ids = np.array(
            [
                model.ids.get(piece, _UNKNOWN if piece else _NO_ID)
                for piece in self._lockstep.pieces
            ]
        )
        self._byte_ids = np.array(
            [model.byte_ids.get(byte, model.unknown_id) for byte in range(256)]
        )
        self._surfaces = pa.array(model.surfaces, pa.large_binary())

        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        vocabulary = np.frombuffer(
            b"\xff".join(piece.encode() for piece in model.ids), np.uint8
        )
        can_split[vocabulary[:-1], vocabulary[1:]] = False
        self._apart = can_split.ravel()

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        texts = [self._normalised(text) for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_bounds = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_bounds] = True
        if self._whole:
            self._cut_around_whole(is_boundary, data.tobytes(), text_bounds)
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        units = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()

        unit_ids = self._with_whole(
            units.dictionary, self._encode_units(units.dictionary)
        ).take(units.indices)
        ids = unit_ids.flatten().to_numpy()
        offsets = unit_ids.offsets.to_numpy()[np.searchsorted(bounds, text_bounds)]
        if self._model.byte_ids:
            return pa.ListArray.from_arrays(offsets, ids)
        # Without byte fallback, consecutive unknown characters within a text collapse into one unknown id.
        follows_unknown = np.r_[False, ids == self._model.unknown_id]
        follows_unknown[offsets] = False
        return _build_id_lists(
            ids, offsets, ~follows_unknown[:-1] | (ids != self._model.unknown_id)
        )

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        flat_ids = ids.flatten().fill_null(_NO_ID).to_numpy()
        offsets = ids.offsets.to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.unknown_id,
        )
        surfaces = pa.ListArray.from_arrays(
            offsets - offsets[0], self._surfaces.take(valid_ids)
        )
        texts = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        return (
            [text.removeprefix(b" ") for text in texts]
            if self._model.leading_space
            else texts
        )

    def _cut_around_whole(
        self, is_boundary: np.ndarray, data: bytes, text_bounds: np.ndarray
    ) -> None:
        pattern = re.compile(longest_match_pattern(self._whole).encode())
        for text_span in pairwise(text_bounds):
            for start, end in map(re.Match.span, pattern.finditer(data, *text_span)):
                is_boundary[start:end] = False
                is_boundary[start] = is_boundary[end] = True

    def _with_whole(self, units: pa.Array, ids: pa.ListArray) -> pa.ListArray:
        """Replace the ``ids`` of each atomic unit with the single id of its user-defined piece."""
        if not self._whole:
            return ids
        indices = pc.index_in(
            units, pa.array([piece.encode() for piece in self._whole], units.type)
        )
        return pc.coalesce(
            pa.array([[piece_id] for piece_id in self._whole.values()], ids.type).take(
                indices
            ),
            ids,
        )

    def _encode_units(self, units: pa.Array) -> pa.ListArray:
        """Return the token ids of each unit: one per known piece, and one per byte of an unknown character."""
        bounds = np.r_[0, np.cumsum(pc.binary_length(units).to_numpy())]
        data = np.frombuffer(units.buffers()[2], np.uint8, bounds[-1])
        is_char_start = data & 0xC0 != 0x80
        char_offsets = np.r_[0, np.cumsum(is_char_start)]
        piece_by_end = self._lockstep.split(
            data.tobytes().decode(), np.diff(char_offsets[bounds])
        )
        ids = self._ids[piece_by_end][char_offsets[1:] - 1]
        is_unknown = ids == _UNKNOWN
        ids[is_unknown] = self._byte_ids[data[is_unknown]]
        return _build_id_lists(
            ids, bounds, is_unknown | is_char_start & (ids != _NO_ID)
        )


def _build_id_lists(
    ids: np.ndarray, bounds: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    """Filter ``ids`` by ``mask`` and group them into one list per pair of consecutive ``bounds``."""
    indices = np.flatnonzero(mask)
    return pa.ListArray.from_arrays(
        np.searchsorted(indices, bounds).astype(np.int32), ids[indices].astype(np.int32)
    )
