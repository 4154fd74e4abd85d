"""Salted joins of group aggregates back to their rows, for skewed data where one key may hold a third of all rows.

Every row gets a ``salt``. Each group's aggregate collects the salts of its rows and is replicated once per
salt, so the join runs on key and salt. Hot keys are spread across all tasks, single-row groups add no
overhead, and no extra pass is needed to detect skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.session import shuffle_partitions


def add_salt(df: DataFrame, id_expr: str) -> DataFrame:
    """Add a ``salt`` column by hashing ``id_expr``, so salts are deterministic across task retries."""
    return df.select(
        "*",
        *named_columns(
            salt=f"pmod(hash({id_expr}), {shuffle_partitions(df.sparkSession)})"
        ),
    )


def aggregate_salted_groups(
    salted_df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per group in ``salted_df``, with its ``aggregates`` and distinct ``salts``."""
    return salted_df.groupBy(*keys).agg(
        *named_columns(salts="collect_set(salt)", **aggregates)
    )


def join_group_values(
    salted_df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    narrow: bool = True,
) -> DataFrame:
    """Join ``salted_df`` to its aggregates in ``groups_df`` on ``keys`` and salt.

    If the group rows are ``narrow``, a shuffle hash join holds each partition of them in memory, which avoids
    sorting the potentially wide rows of ``salted_df``.
    """
    exploded_df = groups_df.select("*", *named_columns(salt="explode(salts)")).drop(
        "salts"
    )
    return salted_df.join(
        exploded_df.hint("shuffle_hash" if narrow else "merge"), [*keys, "salt"], how
    )
