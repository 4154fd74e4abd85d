"""Query wrappers for the streaming jobs: each streams a ``data_dir`` table to completion and returns the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.defaults import MONTH
from saldo.periods import Period
from saldo.schema import ACCOUNTS, AUDIT_EVENTS, BALANCES, POSTINGS, TURNOVER, TableSpec
from saldo.sources.warehouse import Warehouse
from saldo.streaming import alerts, detail, marts
from saldo.streaming.batches import read_stream


def stream_posting_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming postings exactly once, quarantine invalid ones, and return a summary of both."""
    warehouse, postings = _open_source_stream(spark, data_dir, POSTINGS)
    detail.ingest_postings(warehouse, postings).awaitTermination()
    return detail.ingest_summary(warehouse)


def stream_current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest version of each account, handling out-of-order updates."""
    warehouse, versions = _open_source_stream(spark, data_dir, ACCOUNTS)
    detail.maintain_current_accounts(warehouse, versions).awaitTermination()
    return warehouse.mart(detail.CURRENT_ACCOUNTS).read().drop("bucket")


def stream_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the turnover mart from incoming postings, including arbitrarily late ones."""
    warehouse, postings = _open_source_stream(spark, data_dir, POSTINGS)
    marts.maintain_turnover(warehouse, postings).awaitTermination()
    return warehouse.read(TURNOVER)


def stream_daily_balances(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Incrementally update a period's daily balances, propagating backdated postings to later days."""
    warehouse, postings = _open_source_stream(spark, data_dir, POSTINGS)
    marts.maintain_balances(warehouse, postings, period).awaitTermination()
    return warehouse.mart(BALANCES).read(period.days())


def stream_debit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of ten or more debits on one account, each within ten minutes of the previous one."""
    warehouse, postings = _open_source_stream(spark, data_dir, POSTINGS)
    alerts.detect_debit_bursts(warehouse, postings).awaitTermination()
    return alerts.read_alerts(warehouse, alerts.DEBIT_BURSTS)


def stream_stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert from the audit stream when a job does not finish within an hour of starting."""
    warehouse, audit_events = _open_source_stream(spark, data_dir, AUDIT_EVENTS)
    alerts.detect_stalled_runs(warehouse, audit_events).awaitTermination()
    return alerts.read_alerts(warehouse, alerts.STALLED_RUNS)


def _open_source_stream(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[Warehouse, DataFrame]:
    return Warehouse.scratch(spark, data_dir), read_stream(
        spark, spec, f"{data_dir}/{spec.name}.parquet"
    )
