"""Find fingerprints within a small Hamming distance using a range join on segment popcounts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments' popcounts.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints.

The axes are divided among ``max_distance // 2 + 1`` grids of unit cells. Two points within ``max_distance`` cannot
be two or more steps apart in every grid, so in at least one grid they fall in the same or adjacent cells. In each
grid, a point therefore emits one build-side row for its own cell (``resident`` is true), and probe-side rows for
that cell and the next one along each axis. Build/probe pairs that pass the Manhattan bound over all axes are then
verified by exact Hamming distance. There are no false negatives.

Skewed cells are split into tiles of bounded size, which are distributed across tasks. Instead of every matching
pair, a task emits only enough edges to preserve the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from saldo.functions.columns import sql_list, named_columns
from saldo.operators.components import LINKS_AT_ONCE, rebatch, lowest_reachable
from saldo.operators.skew import broadcast_or_salted_join
from saldo.session import checkpoint_counted, shuffle_partitions

_CELL_KEYS = ("grid", "cell")
_TILE_KEYS = (*_CELL_KEYS, "tile")
_PAIR_BATCH_SIZE = 1 << 18


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    tile_size: int = 512,
) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components of the distinct ``fingerprint`` values.

    The components are the same as if every pair within ``max_distance`` had an edge.

    Shorter segments give finer grids: on a grid with half the axes, two random fingerprints collide with probability
    1 in 6 million for 2-bit segments and 1 in 700 for 8-bit segments. A tile has about ``tile_size`` rows on each
    of the build and probe sides.
    """
    if segment_bits not in (2, 4, 8, 16) or not 0 <= max_distance < 2 * (
        64 // segment_bits
    ):
        raise ValueError(
            "segments have 2, 4, 8 or 16 bits, and the distance must leave each grid an axis"
        )
    num_partitions = shuffle_partitions(fingerprints_df.sparkSession)
    entries_df = _assign_grid_cells(
        fingerprints_df.repartition(num_partitions, "fingerprint"),
        max_distance // 2 + 1,
        segment_bits,
    )
    tiled_df = (
        _assign_tiles(entries_df, tile_size)
        .repartition(num_partitions, *_TILE_KEYS)
        .sortWithinPartitions("cell", "grid", "tile")
    )
    return tiled_df.mapInArrow(
        partial(_compute_edges, max_distance, segment_bits), "a bigint, b bigint"
    )


def embed_fingerprints(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Map unsigned ``fingerprints`` to points by replacing each segment with its unary-encoded popcount.

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    points = np.zeros_like(fingerprints)
    one = np.uint64(1)
    for shift in range(0, 64, segment_bits):
        popcounts = np.bitwise_count((fingerprints >> shift) & (2**segment_bits - 1))
        points |= ((one << popcounts) - one) << shift
    return points


def _assign_grid_cells(
    fingerprints_df: DataFrame, num_grids: int, segment_bits: int
) -> DataFrame:
    """Explode each ``fingerprint`` into its build (``resident``) and probe rows, keyed by ``grid`` and ``cell``.

    A cell ID packs each coordinate into the bits of the corresponding segment.
    """
    shifts = range(0, 64, segment_bits)

    def popcount_expr(shift: object) -> str:
        return f"CAST(bit_count(shiftrightunsigned(fingerprint, {shift}) & {2**segment_bits - 1}) AS BIGINT)"

    build_cell_exprs = (
        " | ".join(
            f"shiftleft({popcount_expr(axis)}, {axis})"
            for axis in shifts[grid::num_grids]
        )
        for grid in range(num_grids)
    )
    entry_exprs = (
        f"named_struct('grid', {grid}Y, 'resident', {is_build}, 'axis', CAST({axis} AS INT))"
        for grid in range(num_grids)
        for is_build, axis in [
            (True, "NULL"),
            (False, "NULL"),
            *((False, shift) for shift in shifts[grid::num_grids]),
        ]
    )
    return (
        fingerprints_df.selectExpr(
            "fingerprint", f"array({sql_list(build_cell_exprs)}) AS homes"
        )
        .selectExpr("*", f"inline(array({sql_list(entry_exprs)}))")
        .filter(f"axis IS NULL OR {popcount_expr('axis')} < {segment_bits}")
        .selectExpr(
            "fingerprint",
            "grid",
            f"homes[grid] ^ coalesce(shiftleft({popcount_expr('axis')} ^ ({popcount_expr('axis')} + 1), axis), 0) AS cell",
            "resident",
        )
    )


def _assign_tiles(entries_df: DataFrame, tile_size: int) -> DataFrame:
    """Add ``tile``. In skewed cells, replicate each build entry to a row of tiles and each probe entry to a column."""
    tile_counts_df = entries_df.groupBy(*_CELL_KEYS).agg(
        *named_columns(
            height=f"ceil(count_if(resident) / {tile_size})",
            width=f"ceil(count_if(NOT resident) / {tile_size})",
        )
    )
    joined_df = broadcast_or_salted_join(
        entries_df, *checkpoint_counted(tile_counts_df.filter("width > 1")), _CELL_KEYS
    ).fillna(1, ["height", "width"])
    salt_expr = "pmod(xxhash64(fingerprint), IF(resident, height, width))"
    return (
        joined_df.filter("height > 0")
        .selectExpr(
            "*", "explode(sequence(0, IF(resident, width, height) - 1)) AS other"
        )
        .selectExpr(
            *entries_df.columns,
            f"IF(resident, {salt_expr} * width + other, other * width + {salt_expr}) AS tile",
        )
    )


def _compute_edges(
    max_distance: int, segment_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pair_batches = (
        pairs
        for tiles in _iter_complete_tiles(batches)
        for pairs in _find_close_pairs(*tiles, max_distance, segment_bits)
    )
    for batch in rebatch(pair_batches, LINKS_AT_ONCE):
        endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[lowest_reachable(*node_indices.reshape(2, -1), len(nodes))]
        yield pa.record_batch(
            [roots[roots != nodes], nodes[roots != nodes]], ["a", "b"]
        )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch a sorted partition on tile boundaries, yielding each chunk with its rows' ascending tile IDs."""
    pending_batches = []
    for batch in batches:
        entries = pa.Table.from_batches([*pending_batches, batch])
        keys = [entries[name].to_numpy() for name in _TILE_KEYS]
        tile_ids = np.cumsum(
            np.r_[False, np.any([key[1:] != key[:-1] for key in keys], axis=0)]
        )
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield entries[:last_tile_start], tile_ids[:last_tile_start]
        pending_batches = entries[last_tile_start:].to_batches()
    if pending_batches:
        entries = pa.Table.from_batches(pending_batches)
        yield entries, np.zeros(len(entries), np.int64)


def _find_close_pairs(
    entries: pa.Table, tile_ids: np.ndarray, max_distance: int, segment_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the build/probe fingerprint pairs that share a tile and are within ``max_distance``."""
    fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)
    points = embed_fingerprints(fingerprints, segment_bits)
    is_build = entries["resident"].to_numpy()
    build_rows = np.flatnonzero(is_build)
    probe_rows = np.flatnonzero(~is_build)
    probe_starts, probe_ends = (
        np.searchsorted(tile_ids[probe_rows], tile_ids[build_rows], side)
        for side in ("left", "right")
    )
    probe_counts = probe_ends - probe_starts
    split_indices = (
        np.flatnonzero(np.diff(np.cumsum(probe_counts) // _PAIR_BATCH_SIZE)) + 1
    )
    for build_batch, starts, counts in zip(
        *(
            np.split(values, split_indices)
            for values in (build_rows, probe_starts, probe_counts)
        )
    ):
        a = np.repeat(build_batch, counts)
        b = probe_rows[
            np.arange(len(a)) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
        ]
        in_range = np.bitwise_count(points[a] ^ points[b]) <= max_distance
        a = fingerprints[a[in_range]]
        b = fingerprints[b[in_range]]
        is_match = (np.bitwise_count(a ^ b) <= max_distance) & (a != b)
        if is_match.any():
            yield pa.record_batch(
                [a[is_match].view(np.int64), b[is_match].view(np.int64)], ["a", "b"]
            )
