"""Monitoring reports exposed as queries over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.monitoring import lateness, runs
from saldo.sources.warehouse import Warehouse


def etl_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct job runs, with outcome and duration, from the audit log."""
    return runs.run_history(Warehouse.scratch(spark, data_dir).log.read())


def etl_table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's last successful load, its row count against the median, and the failures since."""
    return runs.table_health(Warehouse.scratch(spark, data_dir).log.read())


def posting_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posting arrival delays per booking day, to help decide when a day can safely be closed."""
    return lateness.lateness_by_day(Warehouse.scratch(spark, data_dir).postings)
