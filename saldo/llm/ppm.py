"""Compute text code lengths with a static prediction by partial matching model (PPM method C, with exclusion).

Each byte is predicted from the longest context seen in training. If the byte never followed that context, the model
codes an escape, whose count is the number of distinct bytes that did, and backs off to the next shorter context with
those bytes excluded. After the empty context, it falls back to a uniform distribution over the remaining bytes.

An n-gram is a byte and its context, packed into an integer with the oldest byte most significant.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from saldo.llm.memo import DirectMappedCache

MAX_ORDER = 6

# This byte never occurs in valid UTF-8. Each text is left-padded with it to give its first bytes a context.
_START_BYTE = 0xFF
_START_PADDING = bytes([_START_BYTE]) * 7
_VALUES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class _Level:
    """The nodes at one depth of a context tree, sorted by context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # ``own`` holds each context's total count and number of distinct next bytes. ``after_escape`` holds the same
    # statistics for the next shorter context, with those bytes excluded.
    own: np.ndarray
    after_escape: np.ndarray


class ContextTree:
    """A static PPM model of one language, built from counts of n-grams with ``order`` bytes of context."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self.levels: list[_Level] = []
        for depth in range(order + 1):
            unique_ngrams, ngram_idx = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            ngram_counts = np.bincount(ngram_idx, counts)
            contexts, context_idx = np.unique(unique_ngrams >> 8, return_inverse=True)
            context_stats = np.stack(
                [np.bincount(context_idx, ngram_counts), np.bincount(context_idx)]
            )
            if depth:
                parent_level = self.levels[-1]
                excluded_counts = np.bincount(
                    context_idx,
                    parent_level.counts[
                        np.searchsorted(
                            parent_level.grams, _last_bytes(unique_ngrams, depth)
                        )
                    ],
                )
                parent_idx = np.searchsorted(
                    parent_level.contexts, _last_bytes(contexts, depth - 1)
                )
                after_escape = parent_level.own[:, parent_idx] - np.stack(
                    [excluded_counts, context_stats[1]]
                )
            else:
                after_escape = np.array([[256.0 - len(unique_ngrams)], [0.0]])
            self.levels.append(
                _Level(
                    unique_ngrams, ngram_counts, contexts, context_stats, after_escape
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        code_lengths = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        # For each pending n-gram, the next context's statistics after exclusion. Negative until the first escape.
        backoff_stats = np.full((2, len(ngrams)), -1.0)
        for depth, level in reversed(list(enumerate(self.levels))):
            keys = _last_bytes(ngrams[pending], depth + 1)
            context_idx, context_found = _search_sorted(level.contexts, keys >> 8)
            ngram_idx, ngram_found = _search_sorted(level.grams, keys)
            total_count, escape_count = np.where(
                backoff_stats < 0, level.own.take(context_idx, axis=1), backoff_stats
            )
            # Backing off costs no bits if the context is unseen or all of its next bytes are excluded.
            count = np.where(
                ngram_found, level.counts[ngram_idx], np.maximum(escape_count, 1)
            )
            code_lengths[pending] += context_found * np.log2(
                np.maximum(total_count + escape_count, 1) / count
            )
            unmatched_idx = np.flatnonzero(~ngram_found)
            pending = pending[unmatched_idx]
            backoff_stats = np.where(
                context_found[unmatched_idx],
                level.after_escape.take(context_idx[unmatched_idx], 1),
                -1.0,
            )
        code_lengths[pending] += np.log2(backoff_stats[0])
        return code_lengths


class Coder:
    """Scores texts against the context trees of several languages."""

    def __init__(self, trees: Sequence[ContextTree]) -> None:
        self._trees = trees

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per tree."""
        lengths = np.zeros((len(texts), len(self._trees)))
        text_offsets = np.cumsum(
            [0, *(len(_START_PADDING) + len(text) for text in texts)]
        )
        order = len(self._trees[0].levels) - 1
        chunk_size = _VALUES_AT_ONCE // len(self._trees) + 1
        for offset, ngrams in _iter_ngram_chunks(texts, order, chunk_size):
            start = np.searchsorted(text_offsets, offset, "right") - 1
            end = np.searchsorted(text_offsets, offset + len(ngrams))
            lengths[start:end] += np.add.reduceat(
                self._bits(ngrams), np.maximum(text_offsets[start:end] - offset, 0)
            )
        return lengths

    @cached_property
    def _bits(self) -> DirectMappedCache:
        """Cache of code lengths by n-gram. The models are static, so the trees are traversed only on a cache miss."""

        def compute_code_lengths(ngrams: np.ndarray) -> np.ndarray:
            return (
                np.column_stack([tree.bits(ngrams) for tree in self._trees])
                * (ngrams & 0xFF != _START_BYTE)[:, None]
            )

        return DirectMappedCache(
            compute_code_lengths, max(22 - len(self._trees).bit_length(), 1)
        )


def count_ngrams(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams and their counts for each chunk of ``texts``."""
    for _, ngrams in _iter_ngram_chunks(texts, order, _VALUES_AT_ONCE):
        yield np.unique(ngrams[ngrams & 0xFF != _START_BYTE], return_counts=True)


def _iter_ngram_chunks(
    texts: Sequence[bytes], order: int, chunk_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(offset, ngrams)`` over the padded, concatenated texts in chunks of up to ``chunk_size`` n-grams."""
    data = _START_PADDING.join([_START_PADDING, *texts])
    windows = np.ndarray(len(data) - len(_START_PADDING), ">i8", data, strides=(1,))
    for offset in range(0, len(windows), chunk_size):
        yield offset, _last_bytes(
            windows[offset : offset + chunk_size].astype(np.int64), order + 1
        )


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & (256**num_bytes - 1)


def _search_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each value in the sorted ``keys`` and a mask of the values that were found."""
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return indices, keys[indices] == values
