"""Helpers for reproducible Spark ML training."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.columns import sql_list

_ACCOUNTS_PER_TASK = 50_000


def training_set(
    accounts: DataFrame, account_count: int, features: Iterable[str], *extra_cols: str
) -> DataFrame:
    """Assemble a ``features`` vector per account, deterministically partitioned and sorted by account key.

    A seed makes Spark ML reproducible only for a fixed partitioning and row order. This layout depends
    neither on the input order nor on the cluster.
    """
    return (
        accounts.repartition(
            max(math.ceil(account_count / _ACCOUNTS_PER_TASK), 4), "account_rk"
        )
        .sortWithinPartitions("account_rk")
        .select(
            array_to_vector(F.expr(f"array({sql_list(features)})")).alias("features"),
            *extra_cols,
        )
    )


def double_literal(value: float) -> str:
    """Format a fitted value as a SQL double literal, rounding off digits that vary with summation order."""
    return f"({value:.9g}D)"
