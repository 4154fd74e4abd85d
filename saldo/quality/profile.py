"""Exact column profiling: row, null and distinct counts, and the frequency of the most common value."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from saldo.functions.columns import sql_list, named_columns
from saldo.functions.money import MONEY
from saldo.schema import TableSpec
from saldo.sources.tables import local_table


def profile_columns(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return one row of statistics per column, using one scan per table and one shuffle of the distinct values."""
    spark = next(iter(tables.values())).sparkSession
    column_metadata, unpivoted_dfs = [], []
    for spec, df in tables.items():
        stack_args = []
        for column, dtype in spec.columns.items():
            stack_args.append(f"{len(column_metadata)}, {_slots(column, dtype)}")
            column_metadata.append((len(column_metadata), spec.name, column))
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {sql_list(stack_args)}) AS (column_no, whole, amount, text)"
            )
        )

    is_null = "whole IS NULL AND amount IS NULL AND text IS NULL"
    statistics = {
        "row_count": "sum(rows)",
        "null_count": f"sum(rows) FILTER (WHERE {is_null})",
        "distinct_count": f"count_if(NOT ({is_null}))",
        "top_value_count": f"max(rows) FILTER (WHERE NOT ({is_null}))",
    }
    column_stats_df = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("column_no", "whole", "amount", "text")
        .agg(*named_columns(rows="count(*)"))
        .groupBy("column_no")
        .agg(*named_columns(**statistics))
    )
    return (
        local_table(
            spark,
            column_metadata,
            "column_no int, table_name string, column_name string",
        )
        .join(column_stats_df, "column_no", "left")
        .select(
            "table_name",
            "column_name",
            *named_columns(**{name: f"coalesce({name}, 0)" for name in statistics}),
        )
    )


def _slots(column: str, dtype: str) -> str:
    """Encode a column losslessly as (whole, amount, text), so that all data types can share one aggregation."""
    exprs_by_type = {"bigint": "NULL", MONEY: "NULL", "string": "NULL"}
    if dtype == "string":
        exprs_by_type["string"] = column
    elif dtype.startswith("decimal"):
        exprs_by_type[MONEY] = column
    else:
        exprs_by_type["bigint"] = {
            "date": f"unix_date({column})",
            "timestamp": f"unix_micros({column})",
        }.get(dtype, column)
    return sql_list(
        f"CAST({expr} AS {sql_type})" for sql_type, expr in exprs_by_type.items()
    )
