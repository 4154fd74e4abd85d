"""Keyed upsert of batches that may each supply different columns.

Change rows have the table's columns, a ``batch`` number, a ``line_no`` within the batch, and
``supplied``, the names of the columns present in the batch. A supplied null overwrites the existing value,
while an omitted column keeps it, so values cannot be merged with ``coalesce``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from saldo.functions.columns import any_of, named_columns
from saldo.operators.ordered import BEFORE_CURRENT_ROW, over


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return ``target`` with all ``changes`` upserted, as if applied in batch and line order.

    Changes are first aggregated to one row per key, so heavily duplicated keys are combined before the
    shuffle. The extra column ``inserted_by`` identifies the batch that inserted a new key.
    """
    latest_values = {
        f"new_{name}": f"max_by({name}, IF({_is_supplied(name)}, struct(batch, line_no), NULL))"
        for name in value_columns
    }
    supplied_flags = {
        f"has_{name}": f"bool_or({_is_supplied(name)})" for name in value_columns
    }
    latest_changes = changes.groupBy(*keys).agg(
        *named_columns(first_batch="min(batch)", **latest_values, **supplied_flags)
    )
    return (
        target.selectExpr("*", "true AS was_stored")
        .join(latest_changes, list(keys), "full")
        .select(
            *keys,
            *named_columns(
                **{
                    name: f"IF(has_{name}, new_{name}, {name})"
                    for name in value_columns
                },
                inserted_by="IF(was_stored, NULL, first_batch)",
            ),
        )
    )


def upsert_effects(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Dry-run an upsert, returning the number of ``lines`` and the last line's ``effect`` per batch and key.

    The effect is ``inserted``, ``updated`` or ``unchanged``, relative to the table state after all earlier
    batches. Each key's window holds at most one row per batch.
    """
    latest_values = {name: f"max_by({name}, line_no)" for name in value_columns}
    supplied_flags = {
        f"has_{name}": f"bool_or({_is_supplied(name)})" for name in value_columns
    }
    batch_changes = changes.groupBy(*keys, "batch").agg(
        *named_columns(lines="count(*)", **latest_values, **supplied_flags)
    )
    initial_state = target.selectExpr(
        *keys, *value_columns, *(f"true AS {flag}" for flag in supplied_flags)
    )

    prior_window = over(keys, ["batch NULLS FIRST"], BEFORE_CURRENT_ROW)
    has_changed = any_of(
        f"has_{name} AND NOT {name} <=> (last(IF(has_{name}, struct({name}), NULL), true) {prior_window}).{name}"
        for name in value_columns
    )
    effect = f"CASE WHEN count(*) {prior_window} = 0 THEN 'inserted' WHEN {has_changed} THEN 'updated' ELSE 'unchanged' END"
    return (
        batch_changes.unionByName(initial_state, allowMissingColumns=True)
        .select("batch", "lines", *named_columns(effect=effect))
        .filter("batch IS NOT NULL")
    )


def _is_supplied(column: str) -> str:
    return f"array_contains(supplied, '{column}')"
