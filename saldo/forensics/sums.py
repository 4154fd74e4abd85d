"""Subset-sum search over two or three amounts, run within each task so that only matches are shuffled."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from saldo.session import shuffle_partitions

# A task pairs TILE_PIECES of a row's middle pieces with all smaller ones, holding about SUMS_AT_ONCE sums in memory.
TILE_PIECES, SUMS_AT_ONCE = 2048, 2**20


def find_subset_sums(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each target in a row's ``dues``, find every combination of two or three ``pieces`` that sums to it.

    Both columns are arrays of structs with a MONEY ``amount``. Each combination is sorted ascending and may repeat
    a piece. The cost is quadratic in a row's number of pieces, so large rows are split into tiles across tasks.
    """
    tiles = rows.selectExpr(
        *keys,
        "dues",
        "sort_array(pieces) AS pieces",
        f"explode(sequence(0, size(pieces) - 1, {TILE_PIECES})) AS start",
    ).selectExpr("*", f"least(start + {TILE_PIECES}, size(pieces)) AS stop")
    output_template = rows.selectExpr(
        *keys,
        "dues[0] AS due",
        *(f"pieces[0] AS {name}" for name in ("low", "middle", "high")),
    )
    return (
        tiles.repartition(shuffle_partitions(rows.sparkSession), *keys, "start")
        .mapInArrow(_search_batches, output_template.schema.toNullable())
        .filter("coalesce(low.amount, 0) + middle.amount + high.amount = due.amount")
        .selectExpr(*keys, "due", "array_compact(array(low, middle, high)) AS pieces")
    )


def _search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.drop_columns(["dues", "pieces", "start", "stop"])
        dues = batch["dues"].values
        pieces = batch["pieces"].values
        for row_idx, due_idx, low_idx, middle_idx, high_idx in _find_batch_matches(
            batch
        ):
            matches = keys.take(row_idx).append_column("due", dues.take(due_idx))
            for name, indices in (
                ("low", low_idx),
                ("middle", middle_idx),
                ("high", high_idx),
            ):
                matches = matches.append_column(
                    name, pieces.take(pa.array(indices, mask=indices < 0))
                )
            yield matches


def _find_batch_matches(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Run ``_find_sum_matches`` on each row, yielding row indices and indices into the flattened dues and pieces."""
    dues, pieces = (
        _low_64_bits(batch[name].values.field("amount")) for name in ("dues", "pieces")
    )
    due_offsets, piece_offsets = (
        batch[name].offsets.to_pylist() for name in ("dues", "pieces")
    )
    buffer, buffered_count = [], 0
    for row_idx, tile in enumerate(
        zip(batch["start"].to_pylist(), batch["stop"].to_pylist())
    ):
        row_amounts = (
            dues[due_offsets[row_idx] : due_offsets[row_idx + 1]],
            pieces[piece_offsets[row_idx] : piece_offsets[row_idx + 1]],
        )
        for due_idx, piece_idx in _find_sum_matches(*row_amounts, *tile):
            piece_idx = np.where(piece_idx < 0, -1, piece_idx + piece_offsets[row_idx])
            buffer.append(
                np.vstack(
                    [
                        np.full(len(due_idx), row_idx),
                        due_idx + due_offsets[row_idx],
                        piece_idx,
                    ]
                )
            )
            if (buffered_count := buffered_count + len(due_idx)) >= SUMS_AT_ONCE // 16:
                yield np.hstack(buffer)
                buffer, buffered_count = [], 0
    if buffer:
        yield np.hstack(buffer)


def _low_64_bits(amounts: pa.Decimal128Array) -> np.ndarray:
    """Return the low 64 bits of each amount.

    Exact sums also hold modulo 2**64, so no match is missed. False positives are filtered out later.
    """
    if not len(amounts):
        return np.empty(0, np.uint64)
    return np.frombuffer(
        amounts.buffers()[1], np.uint64, 2 * len(amounts), 16 * amounts.offset
    )[::2]


def _find_sum_matches(
    dues: np.ndarray, pieces: np.ndarray, start: int, stop: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matched dues and of the pieces that sum to them.

    Piece indices satisfy low <= middle <= high, with middle in ``[start, stop)``. For a two-piece match, low is -1.
    """
    chunk_size = max(SUMS_AT_ONCE // len(pieces), 1)
    lows = np.concatenate([np.zeros(1, np.uint64), pieces])
    highs = pieces[start:]
    for due_start in range(0, len(dues), chunk_size):
        complements = (dues[due_start : due_start + chunk_size, None] - highs).ravel()
        sort_order = complements.argsort()
        complements = complements[sort_order]
        for chunk_start in range(start, stop, chunk_size):
            chunk_end = min(chunk_start + chunk_size, stop)
            partial_sums = (
                pieces[chunk_start:chunk_end, None] + lows[: chunk_end + 1]
            ).ravel()
            for sum_idx, complement_idx in _find_equal_indices(
                partial_sums, complements
            ):
                (middle_idx, low_idx), (due_idx, high_idx) = np.divmod(
                    sum_idx, chunk_end + 1
                ), np.divmod(sort_order[complement_idx], len(highs))
                piece_idx = np.stack(
                    [low_idx - 1, middle_idx + chunk_start, high_idx + start]
                )
                if (is_ordered := (piece_idx[:-1] <= piece_idx[1:]).all(axis=0)).any():
                    yield due_idx[is_ordered] + due_start, piece_idx[:, is_ordered]


def _find_equal_indices(
    values: np.ndarray, ascending: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of equal elements in the two arrays: each value's first match, then its second, etc."""
    value_idx = np.arange(len(values))
    sorted_idx = ascending.searchsorted(values)
    while (
        is_match := (sorted_idx < len(ascending))
        & (ascending.take(sorted_idx, mode="clip") == values[value_idx])
    ).any():
        value_idx = value_idx[is_match]
        sorted_idx = sorted_idx[is_match]
        yield value_idx, sorted_idx
        sorted_idx = sorted_idx + 1
