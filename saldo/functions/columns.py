"""Helpers for building SQL expressions and aliased columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword for ``select`` or ``agg``, e.g. ``named_columns(total="sum(amount)")``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sql_list(items: Iterable[object]) -> str:
    """Format the items as a comma-separated SQL list."""
    return ", ".join(str(item) for item in items)


def is_in(value: str, options: Iterable[object]) -> str:
    """Build ``value IN (options)``, or ``false`` if ``options`` is empty."""
    in_list = sql_list(options)
    return f"({value} IN ({in_list}))" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR. Evaluates to false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def first_matching_label(**conditions: str) -> str:
    """Return the label of the first true condition, or null if none is true."""
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{label}'"
            for label, condition in conditions.items()
        )
        + " END"
    )


def explode_matching_labels(**conditions: str) -> str:
    """Explode the labels of all true conditions into one row each."""
    labels = sql_list(
        f"IF({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return f"explode(array_compact(array({labels})))"


def explode_between(values: str, low: str, high: str) -> str:
    """Explode the elements of the array ``values`` that are between ``low`` and ``high``, inclusive."""
    return (
        f"explode(filter({values}, element -> element >= {low} AND element <= {high}))"
    )


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(body: str, **bindings: str) -> str:
    """Bind named expressions for use in ``body``. Each is evaluated once per row and may reference earlier ones.

    A projected column has no such guarantee: the optimiser may inline it into a lambda that runs per element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
