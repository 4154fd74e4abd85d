"""Data quality checks and repairs exposed as queries over the tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.defaults import MONTH, QUARTER
from saldo.marts.computed import ComputedMarts
from saldo.marts.jobs import fill_missing_days
from saldo.periods import Period
from saldo.quality import dimensions, postings, profile, trial_balance
from saldo.quality.marts import reconcile_month_ends
from saldo.schema import BALANCES, DETAIL_TABLES, REPORTED_BALANCES
from saldo.session import run_concurrently
from saldo.sources.warehouse import Warehouse


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps and inverted validity periods in the account, rate and ledger versions."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return dimensions.version_conflicts(
        warehouse.accounts, warehouse.rates, warehouse.chart
    )


def account_versions_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account dimension with overlaps removed, and quarantine versions that end before they start."""
    warehouse = Warehouse.scratch(spark, data_dir)
    accounts = warehouse.accounts
    repaired_df, _ = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "md_account_d_repaired", dimensions.repair_versions(accounts), "ds"
        ),
        lambda: warehouse.publish(
            "inverted_accounts", dimensions.inverted_versions(accounts), "quarantine"
        ),
    )
    return repaired_df


def account_versions_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account dimension with consecutive unchanged versions merged."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return warehouse.publish(
        "md_account_d_compact", dimensions.compact_versions(warehouse.accounts), "ds"
    )


def account_master_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each account version's number, type and currency against the chart of accounts and currency table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return dimensions.master_data_issues(
        warehouse.accounts, warehouse.currencies, warehouse.chart
    )


def snapshot_account_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every balance snapshot with the account dimension, in both directions."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return dimensions.snapshot_issues(warehouse.snapshots, warehouse.accounts)


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate postings, distinguishing exact duplicates from later resends."""
    return postings.find_duplicates(Warehouse.scratch(spark, data_dir).postings)


def orphan_posting_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs excluded from the balances because their date, account or account type is invalid."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return postings.orphan_legs(warehouse.postings, warehouse.accounts)


def daily_double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that daily debits and credits balance in roubles, and count unbalanced postings."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return postings.double_entry_by_day(
        warehouse.postings, warehouse.accounts, warehouse.rates
    )


def conversion_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in the mart's rouble turnover caused by converting only on version start dates."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return postings.conversion_gap(
        warehouse.postings, warehouse.accounts, warehouse.rates
    )


def report_coverage_gaps(
    spark: SparkSession, data_dir: str, *, report_date: date = MONTH.day_after
) -> DataFrame:
    """List accounts with balances or turnover that a month's trial balance omits or counts more than once."""
    warehouse = Warehouse.scratch(spark, data_dir)
    month = Period.month_before(report_date)
    marts = ComputedMarts(warehouse, month)
    return trial_balance.coverage_gaps(
        marts.accounts, warehouse.chart, marts.opening, marts.turnover, month
    )


def trial_balance_check(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Check each report row's roll-forward, currency split and continuity with the previous month's closing balance."""
    return trial_balance.row_gaps(
        ComputedMarts(Warehouse.scratch(spark, data_dir), period).report
    )


def snapshot_rollforward_check(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Reconcile the mart's month-end balances with those reported by the source system."""
    warehouse = Warehouse.scratch(spark, data_dir, shares_marts=True)
    month_ends = [month.last for month in period.months()]
    fill_missing_days(warehouse, Period(period.first, month_ends[-1]))
    computed_df = warehouse.mart(BALANCES).read(month_ends)
    return reconcile_month_ends(
        computed_df, warehouse.read(REPORTED_BALANCES), month_ends
    )


def detail_layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six detail tables: row count, null count, distinct count and skew."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return profile.profile_columns(
        {spec: warehouse.read(spec) for spec in DETAIL_TABLES}
    )
