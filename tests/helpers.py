"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from saldo.definitions import build_definition_sql
from saldo.functions.accounts import ASSET
from saldo.schema import TableSpec
from saldo.sources.tables import local_table

_ARROW_TYPES = {
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "decimal(23,8)": pa.decimal128(23, 8),
    "decimal(14,8)": pa.decimal128(14, 8),
}


def jan(day: int) -> date:
    """Return the given day of January 2018; 0 maps to 2017-12-31 and 32 to 2018-02-01."""
    return date(2017, 12, 31) + timedelta(days=day)


def at(day: int, minutes: float = 0) -> datetime:
    """Return the timestamp ``minutes`` after 00:00 UTC on ``jan(day)``."""
    return datetime(2017, 12, 31, tzinfo=timezone.utc) + timedelta(
        days=day, minutes=minutes
    )


def posting(day, debit, credit, amount, credit_amount=None, received=None) -> tuple:
    """Build a posting row booked on ``jan(day)``, received at noon by default."""
    amounts = [
        None if value is None else Decimal(value)
        for value in (credit_amount or amount, amount)
    ]
    return (
        None if day is None else jan(day),
        credit,
        debit,
        *amounts,
        received or at(day or 1, 720),
    )


def account(
    key, start=-30, end=None, kind=ASSET, ledger="40101", currency=1, code="810"
) -> tuple:
    """Build an account dimension row valid from ``jan(start)`` to ``jan(end)``."""
    return (
        jan(start),
        None if end is None else jan(end),
        key,
        f"{ledger}{key:015d}",
        kind,
        currency,
        code,
    )


def make_df(
    spark: SparkSession, spec: TableSpec, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    return local_table(spark, rows, spec.ddl).repartition(partitions)


def write_table(
    data_dir: Path | str,
    spec: TableSpec,
    rows: Sequence[tuple],
    parts: int = 1,
    label: str = "",
) -> None:
    """Write ``rows`` to ``<data_dir>/<table>.parquet``, split across ``parts`` files."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()
    )
    table_dir = Path(data_dir) / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for part in range(parts):
        records = [
            dict(zip(spec.columns, row, strict=True)) for row in rows[part::parts]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"part-{label}{part}.parquet",
        )


def read_table(data_dir: Path | str, spec: TableSpec) -> list[tuple]:
    return collect_rows(pq.read_table(Path(data_dir) / f"{spec.name}.parquet"))


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def run_reference_query(data_dir: Path | str, name: str) -> pa.Table:
    return run_sql(data_dir, build_definition_sql(name))


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance and other values exactly."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)

    def mask_floats(row: tuple) -> tuple:
        return tuple(float if isinstance(value, float) else value for value in row)

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not extra + missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"

    order = {key: index for index, key in enumerate(expected_counts)}

    def extract_floats(rows: list[tuple]) -> list[float]:
        keyed = sorted(
            (
                order[mask_floats(row)],
                [value for value in row if isinstance(value, float)],
            )
            for row in rows
        )
        return [value for _, values in keyed for value in values]

    for actual_value, expected_value in zip(
        extract_floats(actual), extract_floats(expected), strict=True
    ):
        assert math.isclose(actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, data types and rows match."""
    table = actual.toArrow()
    assert table.schema.names == expected.schema.names
    assert [str(dtype) for dtype in table.schema.types] == [
        str(dtype) for dtype in expected.schema.types
    ]
    assert_same_rows(table, expected)


def read_audit_events(warehouse) -> list[tuple]:
    """Return the audit log as (event type, table name, rows processed) tuples, oldest first."""
    events_df = warehouse.log.read().orderBy("event_timestamp")
    return collect_rows(events_df.select("event_type", "table_name", "rows_processed"))
