"""Vectorised ``viterbi`` segmentation of many short strings: each step reads one character from every string."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from saldo.llm.memo import DirectMappedCache
from saldo.llm.pieces.viterbi import FOREIGN, Segmenter

# Index 0 is the empty piece. It marks the start of a string, the end of an output link chain, or "no piece ends here".
NO_PIECE = 0

# Longer strings use the scalar segmenter, since they would keep the vectorised loop running after the rest finish.
_MAX_LOCKSTEP_LENGTH = 256


class _SortedMap:
    """An integer-keyed map with vectorised lookup."""

    def __init__(self, entries: dict[int, float], default: float) -> None:
        self._keys = np.array([*sorted(entries), np.iinfo(np.int64).max])
        self._values = np.array(
            [entries.get(key, default) for key in self._keys.tolist()]
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


class VectorisedSegmenter:
    """A segmenter that stores its automaton and scores as arrays. Pieces are identified by index in ``pieces``."""

    def __init__(self, segmenter: Segmenter) -> None:
        self._segmenter = segmenter
        automaton = segmenter.automaton
        self.pieces = ["", *segmenter.scores]
        self._number = {piece: index for index, piece in enumerate(self.pieces)}
        self._length = np.array([len(piece) for piece in self.pieces])
        self._score = np.array([0.0, *segmenter.scores.values()])

        self._letter = np.full(ord(segmenter.alphabet[-1]) + 2, self._number[FOREIGN])
        self._letter[[ord(char) for char in segmenter.alphabet]] = [
            self._number[char] for char in segmenter.alphabet
        ]
        edges = (
            (state, *edge)
            for state, children in enumerate(automaton.children)
            for edge in children.items()
        )
        self._child = _SortedMap(
            {
                self._pair(state, self._number[char]): child
                for state, char, child in edges
            },
            0,
        )
        self._failure = np.array(automaton.failure)

        piece_by_state = np.array([self._number[piece] for piece in automaton.piece])
        self._longest = np.where(
            piece_by_state != NO_PIECE, piece_by_state, piece_by_state[automaton.output]
        )
        self._shorter = np.zeros(len(self.pieces), np.int64)
        self._shorter[piece_by_state] = piece_by_state[automaton.output]
        if segmenter.merges:
            self._record_merges()

    def split(self, text: str, lengths: np.ndarray) -> np.ndarray:
        """Segment concatenated strings of the given ``lengths`` and return the piece ending at each character."""
        starts = np.cumsum(lengths) - lengths
        piece_by_end = np.zeros(len(text), np.int64)
        is_long = lengths > _MAX_LOCKSTEP_LENGTH
        for start, length in zip(starts[is_long], lengths[is_long]):
            path = [
                self._number[piece]
                for piece in self._segmenter.split(text[start : start + length])
            ]
            piece_by_end[start + np.cumsum(self._length[path]) - 1] = path

        # Sort by descending length so that the active strings always form a prefix of the batch.
        order = np.flatnonzero(~is_long)[
            np.argsort(-lengths[~is_long].astype(np.int16), kind="stable")
        ]
        starts, ends = starts[order], lengths[order]
        symbols = self._letter.take(
            np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip"
        )
        last_piece, offsets = self._forward(symbols, starts, ends)
        active = np.arange(len(order))
        while len(active):
            pieces = piece_by_end[starts[active] + ends - 1] = last_piece[
                offsets[ends] + active
            ]
            ends = ends - self._length[pieces]
            active, ends = active[ends > 0], ends[ends > 0]
        return piece_by_end

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass and return the last piece of each best path, with offsets into that array.

        The entry for the first ``end`` characters of string ``i`` is at ``offsets[end] + i``.
        """
        active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        offsets = np.cumsum(active_counts) - active_counts
        best_score = np.full(active_counts.sum(), -np.inf)
        last_piece = np.zeros(active_counts.sum(), np.int64)
        best_score[: len(starts)] = 0.0
        states = np.zeros(len(starts), np.int64)
        for end, count in enumerate(active_counts[1:].tolist(), 1):
            states = self._step(
                self._pair(states[:count], symbols[starts[:count] + (end - 1)])
            )
            active = np.arange(count)
            pieces = self._longest[states]
            while len(active):
                source = offsets[end - self._length[pieces]] + active
                target = offsets[end] + active
                scores = best_score[source] + self._score[pieces]
                is_better = scores > best_score[target]
                next_pieces = self._shorter[pieces]
                if self._segmenter.merges:
                    is_better &= self._stay_apart(
                        self._pair(last_piece[source], pieces)
                    )
                    next_pieces[is_better] = NO_PIECE
                improved = np.flatnonzero(is_better)
                pending = np.flatnonzero(next_pieces)
                best_score[target[improved]], last_piece[target[improved]] = (
                    scores[improved],
                    pieces[improved],
                )
                active = active[pending]
                pieces = next_pieces[pending]
        return last_piece, offsets

    def _pair(
        self, first: np.ndarray | int, piece: np.ndarray | int
    ) -> np.ndarray | int:
        return first * len(self.pieces) + piece

    @cached_property
    def _step(self) -> DirectMappedCache:
        return DirectMappedCache(self._follow_failure_links, 17)

    @cached_property
    def _stay_apart(self) -> DirectMappedCache:
        return DirectMappedCache(self._replay_merges, 19)

    def _follow_failure_links(self, pairs: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol) pair. Terminates as every symbol is a child of the root."""
        states, symbols = np.divmod(pairs, len(self.pieces))
        next_states = self._child[pairs]
        while len(unmatched := np.flatnonzero(next_states == 0)):
            states[unmatched] = self._failure[states[unmatched]]
            next_states[unmatched] = self._child[
                self._pair(states[unmatched], symbols[unmatched])
            ]
        return next_states

    def _record_merges(self) -> None:
        """Precompute each piece's BPE merges in isolation: the first and last part before each merge, and its score."""
        index = self._number
        first_steps = [0]
        steps = [(NO_PIECE, NO_PIECE, -np.inf)]
        pair_scores = {}
        for piece, score in self._segmenter.scores.items():
            first_steps.append(len(steps))
            steps += [
                (index[parts[0]], index[parts[-1]], best)
                for parts, best in self._segmenter.merge_steps(piece)
            ]
            splits = ((piece[:pos], piece[pos:]) for pos in range(1, len(piece)))
            pair_scores |= {
                self._pair(index[a], index[b]): score
                for a, b in splits
                if a in index and b in index
            }
        self._first_step = np.array(first_steps)
        self._head, self._tail, self._next_merge = map(np.array, zip(*steps))
        self._joined = _SortedMap(pair_scores, -np.inf)

    def _replay_merges(self, pairs: np.ndarray) -> np.ndarray:
        """Replay the BPE merges of adjacent pieces. A pair is compatible if no cross-boundary merge takes priority."""
        left_pieces, right_pieces = np.divmod(pairs, len(self.pieces))
        is_compatible = np.zeros(len(pairs), bool)
        active = np.arange(len(pairs))
        left = self._first_step[left_pieces]
        right = self._first_step[right_pieces]
        while len(active):
            cross_score = self._joined[self._pair(self._tail[left], self._head[right])]
            l_score = self._next_merge[left]
            r_score = self._next_merge[right]
            crossed = (cross_score > l_score) & (cross_score >= r_score)
            done = np.maximum(l_score, r_score) == -np.inf
            is_compatible[active] = ~crossed & (
                self._head[right] == right_pieces[active]
            )
            pending = ~crossed & ~done
            left = left + (l_score >= r_score)
            right = right + (l_score < r_score)
            active = active[pending]
            left = left[pending]
            right = right[pending]
        return is_compatible
