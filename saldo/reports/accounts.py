"""Reports with one row per account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from saldo.functions.accounts import is_asset, ledger_number, balance_change
from saldo.functions.columns import named_columns
from saldo.functions.dates import date_literal
from saldo.functions.money import SUBTOTAL, cast_money, sum_or_zero
from saldo.marts.legs import leg_account_dates, legs
from saldo.marts.opening import snapshot_on
from saldo.operators.ordered import THROUGH_CURRENT_ROW, over
from saldo.operators.versions import (
    ACCOUNT,
    CURRENCY,
    LEDGER_ACCOUNT,
    in_force_on,
    latest,
    started_by,
)
from saldo.periods import Period


def open_accounts(
    accounts: DataFrame, currencies: DataFrame, chart: DataFrame, day: date
) -> DataFrame:
    """Return the accounts open on ``day``, left-joined to the currency name and chart entry as of that date."""
    account_columns = ["account_number", "char_type", "currency_code"]
    chart_entries = in_force_on(
        chart, LEDGER_ACCOUNT, day, "chapter", "ledger_account_name"
    )
    return (
        in_force_on(accounts, ACCOUNT, day, *account_columns, "currency_rk")
        .selectExpr("*", f"{ledger_number('account_number')} AS ledger_account")
        .selectExpr("*", "CAST(ledger_account AS int) AS ledger_no")
        .join(
            in_force_on(currencies, CURRENCY, day, "currency_name"),
            "currency_rk",
            "left",
        )
        .join(
            chart_entries.withColumnRenamed("ledger_account", "ledger_no"),
            "ledger_no",
            "left",
        )
        .select(
            "account_rk",
            *account_columns,
            "currency_name",
            "ledger_account",
            "chapter",
            "ledger_account_name",
        )
    )


def dormant(
    accounts: DataFrame,
    postings: DataFrame,
    snapshots: DataFrame,
    day: date,
    idle_days: int = 60,
) -> DataFrame:
    """Return the accounts open on ``day`` with no postings in the ``idle_days`` days ending on that date."""
    as_of_date = date_literal(day)
    last_activity = (
        leg_account_dates(postings.filter(f"oper_date <= {as_of_date}"))
        .groupBy("account_rk")
        .agg(
            *named_columns(
                last_posting_date="max(oper_date)",
                idle_days=f"datediff({as_of_date}, max(oper_date))",
            )
        )
    )
    latest_snapshots = (
        snapshots.filter(f"on_date <= {as_of_date}")
        .groupBy("account_rk")
        .agg(*named_columns(snapshot_balance="max_by(balance_out, on_date)"))
    )
    return (
        in_force_on(accounts, ACCOUNT, day, "account_number")
        .join(last_activity, "account_rk", "left")
        .filter(f"idle_days IS NULL OR idle_days >= {idle_days}")
        .join(latest_snapshots, "account_rk", "left")
    )


def turnover_sheet(
    opening: DataFrame,
    turnover: DataFrame,
    spans: DataFrame,
    accounts: DataFrame,
    period: Period,
) -> DataFrame:
    """Return each account's opening balance, debits, credits, closing balance and unexplained difference in roubles."""
    closing_expr = f"IF(to_date = {date_literal(period.last)}, balance_out_rub, NULL)"
    totals = (
        opening.selectExpr("account_rk", "balance_out_rub AS opening")
        .unionByName(
            turnover.select("account_rk", "debet_amount_rub", "credit_amount_rub"),
            allowMissingColumns=True,
        )
        .unionByName(
            spans.selectExpr("account_rk", f"{closing_expr} AS closing"),
            allowMissingColumns=True,
        )
        .filter("account_rk IS NOT NULL")
        .groupBy("account_rk")
        .agg(
            *named_columns(
                opening_rub=sum_or_zero("opening"),
                debet_rub=sum_or_zero("debet_amount_rub"),
                credit_rub=sum_or_zero("credit_amount_rub"),
                closing_rub=sum_or_zero("closing"),
            )
        )
    )
    account_types = latest(
        started_by(accounts, ACCOUNT, period.last), ACCOUNT, "char_type"
    )
    unexplained_expr = cast_money(
        f"closing_rub - opening_rub - {balance_change('char_type', 'debet_rub - credit_rub')}"
    )
    return totals.join(account_types, "account_rk", "left").select(
        "account_rk",
        "char_type",
        *totals.columns[1:],
        *named_columns(unexplained_rub=unexplained_expr),
    )


def asset_aging(
    postings: DataFrame, snapshots: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Split each asset account's outstanding balance at the end of ``period`` into aging buckets.

    Total credits are applied to debits in FIFO order. The opening balance is treated as the oldest debit,
    and a negative amount counts on the opposite side. Same-day debits have the same age, so they are
    aggregated by day before sorting.
    """
    movements = (
        legs(postings.filter(period.covers("oper_date")))
        .selectExpr(
            "oper_date AS on_date",
            "account_rk",
            "IF(side = 'debit', amount, -amount) AS amount",
        )
        .unionByName(
            snapshot_on(snapshots, period.day_before).withColumnRenamed(
                "balance_out", "amount"
            )
        )
    )
    daily_totals = movements.groupBy("account_rk", "on_date").agg(
        *named_columns(
            debits=sum_or_zero("amount", SUBTOTAL, where="amount > 0"),
            credits=sum_or_zero("-amount", SUBTOTAL, where="amount < 0"),
        )
    )
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    running_debits = f"CAST(sum(debits) {over(['account_rk'], ['on_date'], THROUGH_CURRENT_ROW)} AS {SUBTOTAL})"
    total_credits = f"CAST(sum(credits) {over(['account_rk'], ['on_date'], unbounded_frame)} AS {SUBTOTAL})"
    account_types = latest(
        accounts.select("*", *named_columns(is_asset=is_asset("char_type"))),
        ACCOUNT,
        "is_asset",
    )
    age_days = f"datediff({date_literal(period.last)}, on_date)"
    return (
        daily_totals.selectExpr(
            "account_rk",
            "on_date",
            f"least(debits, {running_debits} - {total_credits}) AS unsettled",
        )
        .filter("unsettled > 0")
        .groupBy("account_rk")
        .agg(
            *named_columns(
                outstanding=sum_or_zero("unsettled"),
                age_0_30=sum_or_zero("unsettled", where=f"{age_days} <= 30"),
                age_31_60=sum_or_zero(
                    "unsettled", where=f"{age_days} > 30 AND {age_days} <= 60"
                ),
                age_over_60=sum_or_zero("unsettled", where=f"{age_days} > 60"),
                oldest_open_date="min(on_date)",
            )
        )
        .join(account_types.filter("is_asset"), "account_rk", "left_semi")
    )
