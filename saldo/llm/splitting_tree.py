"""Randomly assign blocks from multiple sources to shards, emulating a global shuffle without performing one.

The root of a binary tree over the shards holds every source's quota. Each node draws a multivariate
hypergeometric sample of its blocks to fill the capacity of its left subtree and assigns the remainder to the
right. Counts stay exact at every level. Each draw is seeded by the node's position in the tree, so tasks can
compute their own shards without coordination.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from saldo.operators.components import splitmix64
from saldo.session import shuffle_partitions

# Exclusive upper bound on the population size for NumPy's hypergeometric sampler.
MAX_BLOCKS = 10**9

_FEISTEL_ROUNDS = 6


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each (``source_no``, ``block``) pair. Shard sizes differ by at most one block."""
    shard_ids = spark.range(
        shards, numPartitions=min(shards, shuffle_partitions(spark))
    )
    return shard_ids.mapInArrow(
        partial(_generate_block_assignments, quotas, shards, seed),
        "shard bigint, source_no int, block bigint",
    )


def split_quotas(
    quotas: np.ndarray, shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard id in ``shard_range`` with its per-source offsets (blocks in earlier shards) and block counts."""
    total = int(quotas.sum())

    def split_node(
        start: int, end: int, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator:
        if end <= shard_range.start or shard_range.stop <= start:
            return
        if end - start == 1:
            yield start, offsets, counts
            return
        middle = (start + end) // 2
        left_capacity = total * middle // shards - total * start // shards
        left_counts = np.random.default_rng(
            [seed % 2**64, start, end]
        ).multivariate_hypergeometric(counts, left_capacity)
        yield from split_node(start, middle, offsets, left_counts)
        yield from split_node(middle, end, offsets + left_counts, counts - left_counts)

    return split_node(0, shards, np.zeros_like(quotas), quotas)


def permute_indices(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indices`` through a keyed permutation of ``range(size)``, using a Feistel network with cycle walking."""
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    values = indices.copy()
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(right, key * _FEISTEL_ROUNDS + round_index + 1) & mask
            )
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values


def _generate_block_assignments(
    quotas: np.ndarray, shards: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
        for shard, offsets, counts in split_quotas(quotas, shards, shard_range, seed):
            blocks = [
                permute_indices(
                    offsets[source] + np.arange(counts[source]),
                    int(quotas[source]),
                    seed * len(quotas) + source,
                )
                for source in np.flatnonzero(counts).tolist()
            ]
            if blocks:
                sources = np.repeat(np.arange(len(quotas), dtype=np.int32), counts)
                columns = [
                    np.full(len(sources), shard),
                    sources,
                    np.concatenate(blocks),
                ]
                yield pa.record_batch(columns, ["shard", "source_no", "block"])
