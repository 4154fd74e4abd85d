"""Normalise text before segmentation by applying the model's character map, then its whitespace rules."""

from __future__ import annotations

import re
from collections.abc import Iterable

from sentencepiece import SentencePieceNormalizer

from saldo.llm.pieces.model import SPACE_MARK, PieceModel


def longest_match_pattern(pieces: Iterable[str]) -> str:
    """Build a regex whose only group captures the longest matching piece. It never matches if ``pieces`` is empty."""
    return (
        f"({'|'.join(map(re.escape, sorted(pieces, key=len, reverse=True))) or '(?!)'})"
    )


class Normaliser:
    def __init__(self, model: PieceModel) -> None:
        self._squeeze_spaces = model.squeeze_spaces
        self._leading_space = model.leading_space
        self._user_defined = re.compile(
            longest_match_pattern(
                piece.replace(" ", SPACE_MARK) for piece in model.user_defined
            )
        )
        self._map = model.character_map and SentencePieceNormalizer(
            normalizer_spec=model.character_map,
            add_dummy_prefix=False,
            escape_whitespaces=False,
            remove_extra_whitespaces=False,
        )

    def __call__(self, raw: bytes) -> bytes:
        text = raw.decode(errors="replace")
        if self._map:
            parts = self._user_defined.split(text)
            parts[::2] = self._map.normalize(parts[::2])
            text = "".join(parts)
        if self._squeeze_spaces:
            text = re.sub(" +", " ", text).lstrip(" ")
        if raw and self._leading_space:
            text = " " + text
        text = text.replace(SPACE_MARK, " ")
        return (text.rstrip(" ") if self._squeeze_spaces else text).encode()
