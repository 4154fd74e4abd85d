"""Merge overlapping or adjacent intervals (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.operators.ordered import BEFORE_CURRENT_ROW, THROUGH_CURRENT_ROW, over


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: str = "1",
    **aggregates: str,
) -> DataFrame:
    """Return one row per contiguous run of a group's intervals, with its ``start``, ``end`` and ``aggregates``.

    An interval continues a run if it starts at most ``max_gap`` after the greatest preceding end. Each group is
    sorted in one task, so its intervals must already be reduced to a calendar grain, such as days.
    """
    starts_new_run = (
        f"{start} > max({end}) {over(keys, [start], BEFORE_CURRENT_ROW)} + {max_gap}"
    )
    return (
        intervals.selectExpr("*", f"{starts_new_run} AS breaks")
        .selectExpr(
            "*", f"count_if(breaks) {over(keys, [start], THROUGH_CURRENT_ROW)} AS run"
        )
        .groupBy(*keys, "run")
        .agg(
            *named_columns(**{start: f"min({start})", end: f"max({end})"}, **aggregates)
        )
        .drop("run")
    )
