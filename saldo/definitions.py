"""Reference SQL definitions of the queries, for validating their results against a second engine.

Each package stores them in its ``sql`` folder, written in DuckDB's dialect for the default dates. They favour
obvious correctness over performance: balances roll forward one day at a time, and every posting is
converted individually. A ``-- uses: a, b`` line declares a statement's dependencies on other definitions.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def build_definition_sql(name: str, **overrides: str) -> str:
    """Build a self-contained statement over the warehouse tables, with its dependencies as CTEs.

    ``overrides`` maps table or definition names to the SQL statements that replace them.
    """
    *dependencies, _ = _resolve_dependencies(name)
    statements = overrides | {
        dependency: _text(dependency)
        for dependency in dependencies
        if dependency not in overrides
    }
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_text(name)})" if statements else _text(name)
    )


def _text(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _text(name), re.MULTILINE)
    dependencies = [
        dependency
        for direct_dependency in (uses_match[1].split(", ") if uses_match else ())
        for dependency in _resolve_dependencies(direct_dependency)
    ]
    return [*dict.fromkeys(dependencies), name]
