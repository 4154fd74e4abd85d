"""Mart jobs exposed as queries: each runs in a scratch warehouse over ``data_dir`` and returns the rows it wrote.

Queries that depend on other marts read the existing partitions in ``data_dir`` and compute any missing days.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from saldo.defaults import BUSINESS_DAY, CUT_OFF, MONTH, YEAR_END
from saldo.marts import jobs, late_postings, opening
from saldo.periods import Period
from saldo.schema import BALANCES, REPORT, TURNOVER
from saldo.session import run_concurrently
from saldo.sources.warehouse import Warehouse


def opening_balance(
    spark: SparkSession, data_dir: str, *, day: date = YEAR_END
) -> DataFrame:
    """Initialise the balance mart from a day's snapshot, in account currency and roubles."""
    warehouse = Warehouse.scratch(spark, data_dir)
    jobs.fill_opening_balance(warehouse, day)
    return warehouse.read(BALANCES)


def opening_balance_all_versions(
    spark: SparkSession, data_dir: str, *, day: date = YEAR_END
) -> DataFrame:
    """Value a day's snapshot using every account and rate version that starts on or before that day."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return opening.opening_balances_by_version(
        warehouse.snapshots, warehouse.accounts, warehouse.rates, day
    )


def daily_turnover(
    spark: SparkSession, data_dir: str, *, day: date = BUSINESS_DAY
) -> DataFrame:
    """Populate the turnover mart for one day."""
    return turnover_backfill(spark, data_dir, period=Period.day(day))


def turnover_backfill(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Backfill the turnover mart for every day of a period."""
    warehouse = Warehouse.scratch(spark, data_dir)
    jobs.fill_turnover(warehouse, period)
    return warehouse.read(TURNOVER)


def turnover_valid_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the turnover mart for all dates, converting with the account version valid on each date."""
    warehouse = Warehouse.scratch(spark, data_dir)
    jobs.rebuild_converted_turnover(warehouse)
    return warehouse.read(TURNOVER)


def daily_balance(
    spark: SparkSession, data_dir: str, *, day: date = MONTH.first
) -> DataFrame:
    """Roll every valid account's balance forward by one day."""
    return balance_backfill(spark, data_dir, period=Period.day(day))


def balance_backfill(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Backfill the balance mart for a period from the previous day's stored balances and the stored turnover."""
    warehouse = Warehouse.scratch(spark, data_dir, shares_marts=True)
    jobs.fill_missing_inputs(warehouse, period)
    jobs.fill_balances(warehouse, period)
    return warehouse.mart(BALANCES).read(period.days())


def trial_balance(
    spark: SparkSession, data_dir: str, *, report_date: date = MONTH.day_after
) -> DataFrame:
    """Build the trial balance for the month before the report date from the stored daily marts."""
    warehouse = Warehouse.scratch(spark, data_dir, shares_marts=True)
    month = Period.month_before(report_date)
    jobs.fill_missing_days(warehouse, month)
    jobs.fill_trial_balance(warehouse, report_date)
    return warehouse.mart(REPORT).read([month.first])


def late_posting_turnover_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MONTH,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Build the turnover mart as of a cut-off, merge late-arriving postings and return the affected rows."""
    warehouse = Warehouse.scratch(spark, data_dir)
    jobs.fill_turnover(warehouse, period, cut_off=cut_off)
    return late_postings.merge_late_turnover(warehouse, period, cut_off).rows


def late_posting_balance_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MONTH,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Build the daily marts as of a cut-off, restate them for late-arriving postings and return changed balances."""
    warehouse = Warehouse.scratch(spark, data_dir)
    run_concurrently(
        spark,
        lambda: jobs.seed_balances(warehouse, period.day_before),
        lambda: jobs.fill_turnover(warehouse, period, cut_off=cut_off),
    )
    jobs.fill_balances(warehouse, period)
    late_turnover = late_postings.merge_late_turnover(warehouse, period, cut_off)
    return late_postings.restate_balances(warehouse, period, late_turnover)
