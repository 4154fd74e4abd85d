"""Viterbi segmentation of text into pieces, in a single pass of an Aho-Corasick automaton.

After each character, the output links of the current state list all pieces that end there, longest first.
Each match relaxes the best score at that position using the best score at the start of the match.

This is sufficient for a unigram model. BPE scores are merge ranks, so maximising their sum does not reproduce the
BPE segmentation. However, a segmentation is the BPE one if and only if every adjacent pair is compatible, meaning
that running BPE on the concatenated pair yields the same two pieces. For BPE models, transitions are therefore
restricted to compatible pairs, and the only remaining path is the BPE segmentation.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

from saldo.llm.pieces.model import PieceModel

# Sentinel for characters that do not occur in any piece. Valid text never contains a lone surrogate.
FOREIGN = "\ud800"

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 16


class Automaton:
    """A trie of pieces with failure links, and output links to the next shorter piece that ends at a state."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.piece = [""]
        for piece in pieces:
            state = 0
            for char in piece:
                if char not in self.children[state]:
                    self.children[state][char] = len(self.children)
                    self.children.append({})
                    self.piece.append("")
                state = self.children[state][char]
            self.piece[state] = piece

        self.failure, self.output = [0] * len(self.piece), [0] * len(self.piece)
        queue = deque(self.children[0].values())
        while queue:
            state = queue.popleft()
            for char, child in self.children[state].items():
                self.failure[child] = self.step(self.failure[state], char)
                self.output[child] = self.longest_match(self.failure[child])
                queue.append(child)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.children[state]:
            state = self.failure[state]
        return self.children[state].get(char, 0)

    def longest_match(self, state: int) -> int:
        return state if self.piece[state] else self.output[state]


class Segmenter:
    def __init__(self, model: PieceModel) -> None:
        unknown_score = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self.alphabet = sorted({FOREIGN, *"".join(model.scores)})
        self.scores = dict.fromkeys(self.alphabet, unknown_score) | model.scores
        self.merges = model.merges
        self.automaton = Automaton(self.scores)

    def split(self, text: str) -> list[str]:
        """Segment ``text`` into pieces. Each unknown character is its own piece, and ties go to the longer piece."""
        automaton = self.automaton
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        best_score, last_piece, state = [0.0], [""], 0
        for end, char in enumerate(text, 1):
            state = automaton.step(state, char if char in self.scores else FOREIGN)
            max_score, best_piece = -math.inf, ""
            match = automaton.longest_match(state)
            while match:
                piece = automaton.piece[match]
                start = end - len(piece)
                score = best_score[start] + self.scores[piece]
                if score > max_score and (
                    not self.merges or is_compatible(last_piece[start], piece)
                ):
                    max_score, best_piece = score, piece
                match = automaton.output[match]
            best_score.append(max_score)
            last_piece.append(best_piece)

        path, end = [], len(text)
        while end:
            path.append(last_piece[end])
            end -= len(last_piece[end])
        return path[::-1]

    def merge_steps(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Yield the parts of ``text`` at each BPE step with the score of the next merge (``-inf`` at the last step)."""
        parts, max_score = list(text), math.inf
        while max_score > -math.inf:
            scores = [
                self.scores.get(a + b, -math.inf) for a, b in pairwise(parts)
            ] or [-math.inf]
            pos = scores.index(max_score := max(scores))
            yield parts, max_score
            parts = [*parts[:pos], "".join(parts[pos : pos + 2]), *parts[pos + 2 :]]

    def _stay_apart(self, left: str, right: str) -> bool:
        *_, (parts, _) = self.merge_steps(left + right)
        return parts == ([left, right] if left else [right])
