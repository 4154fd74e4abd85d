"""Distributed connected components for graphs too large for a single machine.

The graph is contracted iteratively. Each task finds the components of its local edges, every node is
relabelled with the lowest-hash leader that any task found for it, and the resulting self-loops are dropped.
The hash is reseeded in each step, so even a long chain spread across all partitions shrinks by a constant
factor per step (randomised contraction; Boegeholz, Brand and Todor, 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.operators.skew import broadcast_or_salted_join
from saldo.session import checkpoint_counted

# Approximate number of edges a task holds in memory at a time, regardless of partition size.
LINKS_AT_ONCE = 500_000


def connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``node`` of the edges ``(a, b)`` with its component label, ``leader``, and the node count."""
    edges, edge_count = checkpoint_counted(edges)
    label_mappings = []
    for step in count():
        # Larger partitions let each task contract more of the graph.
        local_leaders = edges.coalesce(edge_count // LINKS_AT_ONCE + 1).mapInArrow(
            partial(_elect_local_leaders, step),
            "node bigint, leader bigint, ticket bigint",
        )
        label_mapping = checkpoint_counted(
            local_leaders.groupBy("node").agg(
                *named_columns(leader="min_by(leader, ticket)")
            )
        )
        label_mappings.append(label_mapping)
        contracted = (
            _relabel_nodes(
                _relabel_nodes(edges, "a", *label_mapping), "b", *label_mapping
            )
            .filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        )
        edges, edge_count = checkpoint_counted(contracted.distinct())
        if not edge_count:
            break

    leaders, node_count = label_mappings.pop()
    for previous_leaders, _ in reversed(label_mappings):
        leaders, node_count = checkpoint_counted(
            _relabel_nodes(previous_leaders, "leader", leaders, node_count)
        )
    return leaders, node_count


def lowest_reachable(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest node reachable from each of ``0 .. node_count - 1`` via the edges ``(a[i], b[i])``."""
    parent = np.arange(node_count)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
    return parent


def splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finaliser, which is bijective and therefore collision-free."""
    mixed = values.view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _relabel_nodes(
    df: DataFrame, column: str, leaders: DataFrame, node_count: int
) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, leaving unmatched nodes unchanged."""
    lookup = leaders.selectExpr(f"node AS {column}", "leader AS new_name")
    columns = {name: name for name in df.columns} | {
        column: f"coalesce(new_name, {column})"
    }
    return broadcast_or_salted_join(df, lookup, node_count, [column]).select(
        *named_columns(**columns)
    )


def _elect_local_leaders(
    step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-hash node reachable within its chunk of edges; ``ticket`` is that hash."""
    for edges in rebatch(batches, LINKS_AT_ONCE):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        nodes, endpoint_idx = np.unique(endpoints, return_inverse=True)
        hashes = splitmix64(nodes, step + 1)
        hash_order = np.argsort(hashes)
        nodes = nodes[hash_order]
        hashes = hashes[hash_order]
        leader_idx = lowest_reachable(
            *np.argsort(hash_order)[endpoint_idx].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch(
            [nodes, nodes[leader_idx], hashes[leader_idx]], ["node", "leader", "ticket"]
        )
