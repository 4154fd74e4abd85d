"""Connected components of the graph of accounts linked by postings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.operators.components import connected_components
from saldo.operators.skew import broadcast_or_salted_join
from saldo.session import checkpoint_counted


def find_account_components(postings: DataFrame) -> DataFrame:
    """Return each account with its ``component_rk`` (the component's smallest account key) and ``component_size``."""
    # Keep self-loops so that isolated accounts still appear in the result.
    edges = postings.selectExpr(
        "least(debet_account_rk, credit_account_rk) AS a",
        "greatest(debet_account_rk, credit_account_rk) AS b",
    )
    labels, _ = connected_components(edges.filter("a IS NOT NULL").distinct())
    components = labels.groupBy("leader").agg(
        *named_columns(component_rk="min(node)", component_size="count(*)")
    )
    return broadcast_or_salted_join(
        labels, *checkpoint_counted(components), ["leader"]
    ).selectExpr("node AS account_rk", "component_rk", "component_size")
