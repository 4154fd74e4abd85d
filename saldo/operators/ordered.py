"""Skew-tolerant window operations: running totals and lag/lead.

A window sends a whole group to one task, so it is applied directly only to groups without a hot key. Hot
groups are range-partitioned into consecutive chunks, each chunk is windowed independently, and a small
summary table with one row per chunk carries values across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.columns import sql_list, named_columns
from saldo.operators.skew import HotKeys
from saldo.session import checkpoint, shuffle_partitions

THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(keys: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    """Build a SQL window clause."""
    return f"OVER (PARTITION BY {sql_list(keys)} ORDER BY {sql_list(order_by)} {frame})"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_keys: HotKeys,
    **exprs: str,
) -> DataFrame:
    """Add a per-group running total of each named expression, up to and including the current row.

    Expressions must not be null; the expression ``1`` gives row numbers. ``order_by`` lists ascending expressions.
    """
    regular_df, chunks = _split_hot_groups(df, keys, order_by, hot_keys)
    regular_result = regular_df.select(
        "*",
        *named_columns(
            **_window_sums(exprs, over(keys, order_by, THROUGH_CURRENT_ROW))
        ),
    )
    if chunks is None:
        return regular_result

    chunk_totals = chunks.groupBy(*keys, "chunk").agg(
        *named_columns(**_window_sums(exprs))
    )
    offset_exprs = {
        f"before_{name}": f"sum({name}) {over(keys, ['chunk'], BEFORE_CURRENT_ROW)}"
        for name in exprs
    }
    windowed_chunks = _repartition_chunks(chunks, keys).select(
        "*",
        *named_columns(
            **_window_sums(exprs, over([*keys, "chunk"], order_by, THROUGH_CURRENT_ROW))
        ),
    )
    dtypes = dict(regular_result.dtypes)
    total_exprs = {
        name: f"CAST({name} + coalesce(CAST(before_{name} AS {dtypes[name]}), 0) AS {dtypes[name]})"
        for name in exprs
    }
    hot_result = _join_chunk_values(windowed_chunks, chunk_totals, keys, offset_exprs)
    return regular_result.unionByName(
        hot_result.select(*df.columns, *named_columns(**total_exprs))
    )


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add ``previous`` and ``next`` structs holding the ``order_by`` columns of the adjacent rows in the group."""
    sort_key = f"struct({sql_list(order_by)})"

    def build_lag_lead(window: str) -> list:
        return named_columns(
            previous=f"lag({sort_key}) {window}", next=f"lead({sort_key}) {window}"
        )

    regular_df, chunks = _split_hot_groups(df, keys, order_by, hot_keys)
    regular_result = regular_df.select("*", *build_lag_lead(over(keys, order_by)))
    if chunks is None:
        return regular_result

    chunk_bounds = chunks.groupBy(*keys, "chunk").agg(
        *named_columns(head=f"min({sort_key})", tail=f"max({sort_key})")
    )
    chunk_window = over(keys, ["chunk"])
    boundary_exprs = {
        "previous_tail": f"lag(tail) {chunk_window}",
        "next_head": f"lead(head) {chunk_window}",
    }
    windowed_chunks = _repartition_chunks(chunks, keys).select(
        "*", *build_lag_lead(over([*keys, "chunk"], order_by))
    )
    hot_result = _join_chunk_values(
        windowed_chunks, chunk_bounds, keys, boundary_exprs
    ).select(
        *df.columns,
        *named_columns(
            previous="coalesce(previous, previous_tail)",
            next="coalesce(next, next_head)",
        ),
    )
    return regular_result.unionByName(hot_result)


def _split_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows; the latter get a ``chunk`` that increases with ``order_by``."""
    if not hot_keys:
        return df, None
    # Break ties by input partition ID so that a run of identical rows can also be split.
    range_partitioned = (
        df.filter(hot_keys.contains(keys))
        .selectExpr("*", "spark_partition_id() AS origin")
        .repartitionByRange(
            2 * shuffle_partitions(df.sparkSession),
            *map(F.expr, [*keys, *order_by, "origin"]),
        )
    )
    # Range bounds are resampled on each evaluation; checkpoint so that both consumers see the same chunks.
    chunks = checkpoint(
        range_partitioned.selectExpr(*df.columns, "spark_partition_id() AS chunk")
    )
    return df.filter(f"NOT {hot_keys.contains(keys)}"), chunks


def _repartition_chunks(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition the chunks into a fixed number of partitions.

    Otherwise adaptive query execution would coalesce them, because near-identical rows compress to very few bytes.
    """
    return chunks.repartition(shuffle_partitions(chunks.sparkSession), *keys, "chunk")


def _join_chunk_values(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str], exprs: dict[str, str]
) -> DataFrame:
    """Evaluate ``exprs`` over the chunk ``summaries`` and join the results to the rows of each chunk.

    There is one summary per chunk and hot key, at most four per shuffle partition regardless of data size, so
    they are broadcast. Comparing keys as a struct makes the join null-safe.
    """
    chunk_key = f"struct({sql_list(keys)}, chunk)"
    lookup = summaries.select(*named_columns(chunk_key=chunk_key, **exprs))
    return df.join(F.broadcast(lookup), F.expr(f"{chunk_key} = chunk_key"))


def _window_sums(exprs: dict[str, str], window: str = "") -> dict[str, str]:
    return {name: f"sum({expr}) {window}" for name, expr in exprs.items()}
