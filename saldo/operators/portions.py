"""Repartition by row count, so that more data produces more partitions rather than larger ones.

Spark sizes tasks by compressed bytes, but ledger rows take ten to twenty times that space in a sort or aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.columns import named_columns
from saldo.functions.money import KOPECKS, REMAINDER

# Session config key and default for the target number of rows per task.
TASK_ROWS = ("spark.saldo.taskRows", "500000")


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return 1 if the rows fit in one task, otherwise the required task count, raised if needed to use all cores."""
    required_tasks = math.ceil(row_count / int(spark.conf.get(*TASK_ROWS)))
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else 1
    )


def repartition_by_rows(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, sized for about ``row_count`` total rows. No-op if they fit in one task.

    A subsequent window, aggregation or join on the keys reuses this partitioning. There is no map-side
    aggregation before this shuffle, so the caller must handle hot keys.
    """
    num_partitions = task_count(df.sparkSession, row_count)
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df


def repartition_packed_amounts(
    df: DataFrame, keys: Sequence[str], row_count: int, amount_columns: Sequence[str]
) -> DataFrame:
    """Repartition like ``repartition_by_rows``, packing ``amount_columns`` to reduce shuffle size.

    Each amount must be MONEY or a sum of up to nine MONEY values. It is shuffled as whole kopecks and a remainder,
    which compress far better than one wide decimal, and is then restored losslessly.
    """
    if task_count(df.sparkSession, row_count) == 1:
        return df
    pack_exprs, unpack_exprs = {}, {}
    for name, dtype in df.dtypes:
        if name in amount_columns:
            pack_exprs[f"{name}_kopecks"] = f"CAST({name} AS {KOPECKS})"
            pack_exprs[f"{name}_remainder"] = (
                f"CAST({name} - CAST({name} AS {KOPECKS}) AS {REMAINDER})"
            )
            unpack_exprs[name] = f"CAST({name}_kopecks + {name}_remainder AS {dtype})"
        else:
            pack_exprs[name] = unpack_exprs[name] = name
    return repartition_by_rows(
        df.select(*named_columns(**pack_exprs)), keys, row_count
    ).select(*named_columns(**unpack_exprs))
