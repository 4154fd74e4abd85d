"""Queries for report export, import and edit validation over ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.defaults import QUARTER
from saldo.exchange import edits, transfer
from saldo.periods import Period
from saldo.plans.closing import close_months
from saldo.schema import REPORT_COPY
from saldo.sources.delimited import landed_report_edits
from saldo.sources.warehouse import Warehouse


def report_export(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Close the months of a period, export their trial balances as sorted CSV and read the export back."""
    warehouse = Warehouse.scratch(spark, data_dir)
    close_months(warehouse, period)
    return transfer.read_export(
        spark, transfer.export_report(warehouse, f"{warehouse.root}/exports")
    )


def report_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the spreadsheet-edited reports into a copy of the report table without losing numeric precision."""
    warehouse = Warehouse.scratch(spark, data_dir)
    transfer.import_revisions(warehouse, landed_report_edits(warehouse))
    return warehouse.read(REPORT_COPY)


def report_edit_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cell-level diff of the two latest importable revisions of the edited report."""
    return edits.diff_revisions(landed_report_edits(Warehouse.scratch(spark, data_dir)))


def report_edit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with missing values, duplicate keys or inconsistent totals in the latest importable revision."""
    revisions = landed_report_edits(Warehouse.scratch(spark, data_dir))
    return edits.find_line_issues(edits.get_latest_revisions(revisions, 1))
