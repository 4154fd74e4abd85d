"""Accounting report queries over the tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.defaults import BUSINESS_DAY, MONTH, QUARTER, YEAR_END
from saldo.functions.accounts import ledger_number
from saldo.marts.computed import ComputedMarts
from saldo.marts.legs import booking_days
from saldo.marts.seed import closing_balances
from saldo.marts.turnover import fully_converted_turnover
from saldo.periods import Period
from saldo.reports import accounts, balances, journal, ledger
from saldo.schema import JOURNAL
from saldo.sources.warehouse import Warehouse


def accounts_as_of(
    spark: SparkSession, data_dir: str, *, day: date = BUSINESS_DAY
) -> DataFrame:
    """List the accounts open on ``day``, with their currency name and chart entry as of that date."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return accounts.open_accounts(
        warehouse.accounts, warehouse.currencies, warehouse.chart, day
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """List open accounts without a posting in the last 60 days, with their latest snapshot balance."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return accounts.dormant(
        warehouse.accounts, warehouse.postings, warehouse.snapshots, day
    )


def asset_balance_aging(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Split each asset account's outstanding balance into aging buckets, settling debits in FIFO order."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return accounts.asset_aging(
        warehouse.postings,
        closing_balances(warehouse, period.day_before),
        warehouse.accounts,
        period,
    )


def account_turnover_sheet(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Report each account's opening balance, debits, credits, closing balance and any unexplained difference."""
    marts = _computed_marts(spark, data_dir, period)
    return accounts.turnover_sheet(
        marts.opening, marts.turnover, marts.balance_spans(), marts.accounts, period
    )


def ledger_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the general journal: each posting leg with its ledger account, currency, rate and rouble amount."""
    warehouse = Warehouse.scratch(spark, data_dir)
    journal.fill_journal(warehouse)
    return warehouse.read(JOURNAL)


def account_statement(
    spark: SparkSession, data_dir: str, *, day: date = YEAR_END
) -> DataFrame:
    """Write each account's statement: its entries after ``day``, with a running balance."""
    warehouse = Warehouse.scratch(spark, data_dir)
    entries = journal.statements(
        warehouse.postings, closing_balances(warehouse, day), warehouse.accounts, day
    )
    return warehouse.publish("dm_account_statement_f", entries)


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly turnover for each pair of debit and credit ledger accounts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return journal.correspondence(
        warehouse.postings, warehouse.accounts, warehouse.rates
    )


def balance_intervals(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Write the daily balances compactly, as intervals of unchanged balance."""
    marts = _computed_marts(spark, data_dir, period)
    return marts.warehouse.publish(
        "dm_balance_period_f", balances.unchanged_periods(marts.balance_spans())
    )


def negative_balance_spells(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Find the intervals in which an account's closing balance stayed negative."""
    return balances.negative_spells(
        _computed_marts(spark, data_dir, period).balance_spans(), period
    )


def average_daily_balance(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Compute each account's average, minimum and maximum daily balance for interest and reserve calculations."""
    return balances.average_balances(
        _computed_marts(spark, data_dir, period).balance_spans(), period
    )


def daily_ledger_balances(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Build the daily balance sheet: rouble turnover and closing balance per ledger account and type."""
    spans = _computed_marts(spark, data_dir, period).balance_spans(
        ledger_account=ledger_number("account_number")
    )
    return balances.ledger_totals(spans)


def currency_position(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Compute the daily open position per currency and its rouble value at that day's exchange rate."""
    marts = _computed_marts(spark, data_dir, period)
    return balances.currency_positions(
        marts.balance_spans(currency_rk="currency_rk"), marts.rates, period
    )


def fx_revaluation(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Revalue foreign-currency balances at daily exchange rates. The balance mart does not revalue them."""
    marts = _computed_marts(spark, data_dir, period)
    spans = marts.balance_spans(
        currency_rk="currency_rk", currency_code="currency_code"
    )
    return balances.revaluations(spans, marts.rates, period)


def trial_balance_rollup(
    spark: SparkSession, data_dir: str, *, report_date: date = MONTH.day_after
) -> DataFrame:
    """Roll up a trial balance by the chart of accounts: parent account, section, chapter and grand total."""
    marts = _computed_marts(spark, data_dir, Period.month_before(report_date))
    return ledger.subtotals(marts.report, marts.warehouse.chart, marts.period)


def top_accounts_by_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten accounts by rouble turnover within each ledger account and month."""
    warehouse = Warehouse.scratch(spark, data_dir)
    postings = warehouse.postings
    account_versions = warehouse.accounts
    turnover = fully_converted_turnover(
        postings, account_versions, warehouse.rates, booking_days(postings)
    )
    return ledger.top_accounts(turnover, account_versions)


def _computed_marts(
    spark: SparkSession, data_dir: str, period: Period
) -> ComputedMarts:
    return ComputedMarts(Warehouse.scratch(spark, data_dir), period)
