"""Opening balances for the balance mart, derived from a source system snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.functions.dates import date_literal
from saldo.functions.money import roubles
from saldo.operators.versions import ACCOUNT, EXCHANGE_RATE, latest, started_by


def snapshot_on(snapshots: DataFrame, day: date) -> DataFrame:
    """Return the snapshot balances for ``day``. Their currency is dropped because the account's is authoritative."""
    return snapshots.filter(f"on_date = {date_literal(day)}").select(
        "on_date", "account_rk", "balance_out"
    )


def opening_balances(
    snapshots: DataFrame, accounts: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Return the snapshot for ``day`` with rouble values, one row per account, including unknown accounts.

    The currency and rate come from the latest versions starting on or before that day, even if they have expired.
    """
    currencies = latest(started_by(accounts, ACCOUNT, day), ACCOUNT, "currency_rk")
    latest_rates = latest(
        started_by(rates, EXCHANGE_RATE, day), EXCHANGE_RATE, "reduced_cource"
    )
    return (
        snapshot_on(snapshots, day)
        .join(currencies.join(latest_rates, "currency_rk"), "account_rk", "left")
        .select("on_date", "account_rk", *_balance_value_columns())
    )


def opening_balances_by_version(
    snapshots: DataFrame, accounts: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Return the snapshot for ``day`` valued at *every* account and rate version starting on or before it.

    This reproduces a mart that was seeded without deduplicating to the latest version, and is used to
    reconcile such a mart.
    """
    account_versions = started_by(accounts, ACCOUNT, day).selectExpr(
        "account_rk", "currency_rk", "data_actual_date AS account_start"
    )
    rate_versions = started_by(rates, EXCHANGE_RATE, day).selectExpr(
        "currency_rk", "reduced_cource", "data_actual_date AS rate_start"
    )
    return (
        snapshot_on(snapshots, day)
        .join(account_versions, "account_rk", "left")
        .join(rate_versions, "currency_rk", "left")
        .select(
            "on_date",
            "account_rk",
            "account_start",
            "rate_start",
            *_balance_value_columns(),
        )
    )


def _balance_value_columns() -> list:
    return named_columns(
        balance_out="balance_out",
        balance_out_rub=roubles("balance_out", "reduced_cource"),
    )
