"""Registry of queries by name. Each query takes a session and a data folder, which it treats as read-only."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "ingest",
    "marts",
    "plans",
    "exchange",
    "quality",
    "reports",
    "forensics",
    "monitoring",
    "streaming",
    "network",
    "estimates",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"saldo.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
