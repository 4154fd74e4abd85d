"""Memoisation for vectorised functions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class DirectMappedCache:
    """Fixed-size cache for a vectorised function of non-negative integers. Each hash slot keeps its latest result."""

    def __init__(
        self, function: Callable[[np.ndarray], np.ndarray], slot_bits: int
    ) -> None:
        self._function = function
        self._shift = 64 - slot_bits
        empty_result = function(np.zeros(0, np.int64))
        self._keys = np.full(1 << slot_bits, -1, np.int64)
        self._results = np.zeros(
            (1 << slot_bits, *empty_result.shape[1:]), empty_result.dtype
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        results = self._results.take(slots, axis=0)
        misses = np.flatnonzero(self._keys.take(slots) != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = self._function(new_keys)
            slots = self._slots(new_keys)
            results[misses] = computed[inverse]
            self._keys[slots] = new_keys
            is_cached = self._keys[slots] == new_keys
            self._results[slots[is_cached]] = computed[is_cached]
        return results

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * 0x61C8864680B583EB).view(np.uint64) >> self._shift).view(
            np.int64
        )
