"""Validate and repair the versioned dimensions, and reconcile them with the balance snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from saldo.functions.accounts import (
    ROUBLE_CODES,
    has_known_type,
    is_rouble,
    ledger_number,
)
from saldo.functions.columns import (
    explode_between,
    explode_matching_labels,
    named_columns,
)
from saldo.functions.dates import OPEN_END, date_array
from saldo.functions.text import matches
from saldo.operators.intervals import merge_intervals
from saldo.operators.versions import (
    ACCOUNT,
    EXCHANGE_RATE,
    LEDGER_ACCOUNT,
    find_conflicts,
    distinct_days,
    in_force_spans,
    latest,
)
from saldo.periods import Period
from saldo.schema import ACCOUNTS, CHART, RATES


def version_conflicts(
    accounts: DataFrame, rates: DataFrame, chart: DataFrame
) -> DataFrame:
    """Find overlaps, gaps and inverted validity periods in the three dimensions that the marts depend on."""
    dimensions = (
        (ACCOUNTS, accounts, ACCOUNT),
        (RATES, rates, EXCHANGE_RATE),
        (CHART, chart, LEDGER_ACCOUNT),
    )
    conflict_dfs = (
        find_conflicts(versions_df, dimension).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )
        for spec, versions_df, dimension in dimensions
    )
    return reduce(DataFrame.union, conflict_dfs)


def inverted_versions(accounts: DataFrame) -> DataFrame:
    return accounts.filter(ACCOUNT.is_inverted)


def repair_versions(accounts: DataFrame) -> DataFrame:
    """Truncate versions that overlap the next one and flag them as ``was_cut``. Inverted versions are dropped."""
    next_start = f"lead({ACCOUNT.start}) {ACCOUNT.in_order()}"
    columns = {name: name for name in ACCOUNTS.columns}
    columns[ACCOUNT.end] = f"IF(was_cut, date_sub(successor, 1), {ACCOUNT.end})"
    return (
        accounts.filter(f"NOT {ACCOUNT.is_inverted}")
        .selectExpr("*", f"{next_start} AS successor")
        .selectExpr("*", f"coalesce({ACCOUNT.last_day} >= successor, false) AS was_cut")
        .select(*named_columns(**columns), "was_cut")
    )


def compact_versions(accounts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent versions with identical attributes. Inverted versions are dropped."""
    group_cols = [
        name for name in ACCOUNTS.columns if name not in (ACCOUNT.start, ACCOUNT.end)
    ]
    intervals_df = accounts.filter(f"NOT {ACCOUNT.is_inverted}").selectExpr(
        "*", f"{ACCOUNT.last_day} AS last_day"
    )
    return (
        merge_intervals(
            intervals_df, group_cols, ACCOUNT.start, "last_day", versions="count(*)"
        )
        .selectExpr("*", f"nullif(last_day, {OPEN_END}) AS {ACCOUNT.end}")
        .selectExpr(*ACCOUNTS.columns, "versions")
    )


def master_data_issues(
    accounts: DataFrame, currencies: DataFrame, chart: DataFrame
) -> DataFrame:
    """Validate each account version's number, type and currency, returning one row per issue.

    A valid account number has 20 digits: the first five are the ledger account and the next three the currency code.
    """

    def normalize_currency(code: str) -> str:
        return f"IF({is_rouble(code)}, '{ROUBLE_CODES[0]}', {code})"

    known_currencies_df = currencies.selectExpr(
        "currency_rk", "true AS known_currency"
    ).distinct()
    expected_types_df = latest(chart, LEDGER_ACCOUNT, "characteristic").selectExpr(
        "*", "true AS known_ledger"
    )
    issue_expr = explode_matching_labels(
        bad_number="NOT good_number",
        bad_type=f"NOT {has_known_type('char_type')}",
        null_code="currency_code IS NULL",
        unknown_currency="known_currency IS NULL",
        code_mismatch=f"good_number AND {normalize_currency('substr(account_number, 6, 3)')} <> {normalize_currency('currency_code')}",
        unknown_ledger="good_number AND known_ledger IS NULL",
        type_mismatch=f"good_number AND {has_known_type('char_type')} AND char_type <> characteristic",
    )
    return (
        accounts.selectExpr(
            "*",
            f"coalesce({matches('account_number', '[0-9]{20}')}, false) AS good_number",
            f"CAST({ledger_number('account_number')} AS int) AS ledger_account",
        )
        .join(known_currencies_df, "currency_rk", "left")
        .join(expected_types_df, "ledger_account", "left")
        .select("account_rk", ACCOUNT.start, *named_columns(issue=issue_expr))
    )


def snapshot_issues(snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find mismatches in either direction between each snapshot and the account versions effective on its date."""
    days = distinct_days(snapshots, "on_date")
    intervals_df = in_force_spans(
        accounts, ACCOUNT, Period.around(days), {"account_currency_rk": "currency_rk"}
    )
    on_date = explode_between(date_array(days), "valid_from", "valid_to")
    open_accounts_df = intervals_df.select(
        "*", *named_columns(is_open="true", on_date=on_date)
    )
    issue_expr = explode_matching_labels(
        no_account="is_open IS NULL",
        currency_mismatch="currency_rk <> account_currency_rk",
        null_balance="is_reported AND balance_out IS NULL",
        no_snapshot="is_reported IS NULL",
    )
    return (
        snapshots.selectExpr("*", "true AS is_reported")
        .join(open_accounts_df, ["on_date", "account_rk"], "full")
        .select(
            "on_date", "account_rk", *named_columns(issue=issue_expr), "balance_out"
        )
    )
