"""Posting-level reports: the journal, account statements and ledger correspondence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from saldo.functions.accounts import is_liability, ledger_number
from saldo.functions.columns import named_columns
from saldo.functions.dates import date_literal, month_start
from saldo.functions.money import (
    TOTAL,
    to_roubles_unrounded,
    cast_money,
    coalesce_zero,
    rate_or_one,
    roubles,
    sum_or_zero,
)
from saldo.marts.legs import LegLookup, find_hot_accounts, legs
from saldo.marts.opening import snapshot_on
from saldo.operators.ordered import running_totals
from saldo.operators.versions import ACCOUNT, latest
from saldo.periods import Period
from saldo.schema import JOURNAL
from saldo.sources.warehouse import Warehouse


def journal(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per posting leg, enriched with ledger account, currency, exchange rate and rouble amount."""
    enriched_legs = LegLookup.prepare(postings).with_account_and_rate(
        legs(postings),
        accounts,
        rates,
        ledger_account=ledger_number("account_number"),
        currency_code="currency_code",
    )
    conversion_exprs = {
        "rate": rate_or_one("rate"),
        "amount_rub": roubles("amount", "rate"),
    }
    return enriched_legs.select(
        *named_columns(**{name: name for name in JOURNAL.columns} | conversion_exprs)
    )


def fill_journal(warehouse: Warehouse, period: Period | None = None) -> int:
    """Overwrite the journal's date partitions for ``period``, or the whole table if no period is given."""
    with warehouse.log.step(JOURNAL, f"journal {period or 'of all days'}") as step:
        postings = warehouse.postings.filter(
            period.covers("oper_date") if period else "true"
        )
        entries = journal(postings, warehouse.accounts, warehouse.rates)
        step.rows = warehouse.mart(JOURNAL).replace(
            entries, period.days() if period else None
        )["rows"]
    return step.rows


def statements(
    postings: DataFrame, snapshots: DataFrame, accounts: DataFrame, opening_day: date
) -> DataFrame:
    """Return each account's entries after ``opening_day`` with a sequence number and running balance.

    Credits increase the balance if the account's latest version is a liability; otherwise debits do. Unlike
    in the balance mart, validity dates are ignored and the balance is never reset.

    The account type and opening balance are unioned in as a null-dated row that sorts before the account's
    entries. The legs are therefore shuffled only for the running totals, with no extra shuffle for a join.
    """
    account_types = latest(
        accounts.select("*", *named_columns(is_liability=is_liability("char_type"))),
        ACCOUNT,
        "is_liability",
    )
    opening_entries = (
        snapshot_on(snapshots, opening_day)
        .join(account_types, "account_rk", "full")
        .selectExpr(
            "account_rk",
            "IF(is_liability, 'credit', 'debit') AS side",
            f"{coalesce_zero('balance_out')} AS amount",
        )
    )
    statement_postings = postings.filter(f"oper_date > {date_literal(opening_day)}")
    entries = legs(statement_postings, "received_at").filter(
        "account_rk IS NOT NULL AND amount IS NOT NULL"
    )
    entries_with_totals = running_totals(
        entries.unionByName(opening_entries, allowMissingColumns=True),
        ["account_rk"],
        [
            "oper_date",
            "received_at",
            "side",
            "amount",
            "other_account_rk IS NULL",
            "other_account_rk",
        ],
        find_hot_accounts(statement_postings),
        entry_no="IF(oper_date IS NULL, 0, 1)",
        credits_add="IF(oper_date IS NULL AND side = 'credit', 1, 0)",
        net_debit="IF(side = 'debit', amount, -amount)",
    )
    balance_expr = cast_money("IF(credits_add > 0, -net_debit, net_debit)")
    return entries_with_totals.filter("entry_no > 0").select(
        "account_rk",
        "entry_no",
        "oper_date",
        "side",
        "other_account_rk",
        "amount",
        *named_columns(balance_after=balance_expr),
    )


def correspondence(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate posting counts and rouble turnover by month, debit ledger account and credit ledger account."""
    dated_postings = postings.filter("oper_date IS NOT NULL").select(
        "oper_date", "debet_account_rk", "credit_account_rk", "debet_amount"
    )
    lookup = LegLookup.prepare(dated_postings)
    ledger_expr = ledger_number("account_number")
    with_credit_ledger = lookup.with_account(
        dated_postings, accounts, "credit_account_rk", credit_ledger=ledger_expr
    )
    amount_rub_expr = to_roubles_unrounded("debet_amount", rate_or_one("debet_rate"))
    return (
        lookup.with_account_and_rate(
            with_credit_ledger, accounts, rates, "debet_", debet_ledger=ledger_expr
        )
        .groupBy(
            *named_columns(month_start=month_start("oper_date")),
            "debet_ledger",
            "credit_ledger",
        )
        .agg(
            *named_columns(
                postings="count(*)", amount_rub=sum_or_zero(amount_rub_expr, TOTAL)
            )
        )
    )
