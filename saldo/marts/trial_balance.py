"""The monthly trial balance (form 101): opening balance, turnovers and closing balance per ledger account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.functions.accounts import is_foreign, is_rouble, ledger_number
from saldo.functions.columns import named_columns
from saldo.functions.dates import date_literal, month_start
from saldo.functions.money import sum_or_zero
from saldo.operators.portions import repartition_by_rows, repartition_packed_amounts
from saldo.operators.versions import ACCOUNT, LEDGER_ACCOUNT, Dimension, overlapping
from saldo.periods import Period
from saldo.schema import REPORT, REPORT_FIGURES

_ACCOUNT_MONTH = ["from_date", "account_rk"]


def estimate_report_rows(account_count: int, period: Period) -> int:
    """Estimate the intermediate row count: one row of figures and one ledger mapping per account and month."""
    return 2 * account_count * len(period.months())


def trial_balances(
    accounts: DataFrame,
    chart: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    period: Period,
    row_count: int = 0,
) -> DataFrame:
    """Build the report for every month of ``period`` from the daily marts in a single query plan.

    ``balances`` must contain at least the month ends and the day before the first month. Ledger accounts
    with no activity are reported with zeros. An account without a currency code is included only in the
    totals, so a total is not always the sum of its rouble and foreign currency parts.

    Pass ``row_count`` from ``estimate_report_rows`` to size partitions so that each task can aggregate in memory.
    """
    # Aggregate the accounts first, then pivot the small result into the twelve measures.
    report_keys = ["from_date", "chapter", "ledger_account", "characteristic"]
    by_currency = (
        reported_accounts(accounts, chart, period, row_count)
        .join(
            monthly_figures(balances, turnover, period, row_count),
            _ACCOUNT_MONTH,
            "left",
        )
        .groupBy(*report_keys, "currency_code")
        .agg(*named_columns(**{figure: f"sum({figure})" for figure in REPORT_FIGURES}))
    )
    currency_filters = {
        "rub": is_rouble("currency_code"),
        "val": is_foreign("currency_code"),
        "total": None,
    }
    measures = {
        f"{figure}_{suffix}": sum_or_zero(figure, where=condition)
        for figure in REPORT_FIGURES
        for suffix, condition in currency_filters.items()
    }
    return (
        by_currency.groupBy(*report_keys)
        .agg(*named_columns(to_date="last_day(from_date)", **measures))
        .selectExpr(*REPORT.columns)
    )


def reported_accounts(
    accounts: DataFrame, chart: DataFrame, period: Period, row_count: int = 0
) -> DataFrame:
    """Map each account to its report rows and currency codes for each month (``from_date``).

    An account whose type, currency, number or chapter changes within the month is counted in full under each
    combination. Accounts without a chart entry, chapter or type are excluded.
    """
    versions = _explode_by_month(
        accounts.filter("char_type IS NOT NULL"), ACCOUNT, period
    ).select(
        "from_date",
        "account_rk",
        "currency_code",
        *named_columns(
            characteristic="char_type", ledger_account=ledger_number("account_number")
        ),
    )
    chapters = _explode_by_month(
        chart.filter("chapter IS NOT NULL"), LEDGER_ACCOUNT, period
    ).selectExpr("from_date", "ledger_account AS ledger_no", "chapter")
    mapped_accounts = (
        versions.selectExpr("*", "CAST(ledger_account AS int) AS ledger_no")
        .join(chapters, ["from_date", "ledger_no"])
        .drop("ledger_no")
        # Each account has few versions, so one shuffle serves both the distinct and the downstream join.
        .repartition(*_ACCOUNT_MONTH)
    )
    return repartition_by_rows(mapped_accounts, _ACCOUNT_MONTH, row_count).distinct()


def monthly_figures(
    balances: DataFrame, turnover: DataFrame, period: Period, row_count: int = 0
) -> DataFrame:
    """Aggregate the four rouble figures per month (``from_date``) and account; null where the marts have no row."""
    # A month-end balance is both that month's closing balance and the next month's opening balance.
    month_ends = balances.filter("on_date = last_day(on_date)").selectExpr(
        "account_rk",
        f"""stack(2,
            {month_start("on_date")}, NULL, balance_out_rub,
            date_add(on_date, 1), balance_out_rub, NULL
        ) AS (from_date, balance_in, balance_out)""",
    )
    account_turnover = turnover.filter("account_rk IS NOT NULL").selectExpr(
        "account_rk",
        f"{month_start('on_date')} AS from_date",
        "debet_amount_rub AS turn_deb",
        "credit_amount_rub AS turn_cre",
    )
    figures = month_ends.filter(period.covers("from_date")).unionByName(
        account_turnover, allowMissingColumns=True
    )
    # An account's daily rows are in separate files, so map-side aggregation barely reduces the shuffle in large marts.
    return (
        repartition_packed_amounts(figures, _ACCOUNT_MONTH, row_count, REPORT_FIGURES)
        .groupBy(*_ACCOUNT_MONTH)
        .agg(*named_columns(**{figure: f"sum({figure})" for figure in REPORT_FIGURES}))
    )


def unnumbered_accounts(accounts: DataFrame, period: Period) -> DataFrame:
    """Return the period's account versions that have no numeric prefix and so cannot be mapped to a ledger account."""
    return (
        overlapping(accounts, ACCOUNT, period)
        .filter(f"{ledger_number('account_number')} IS NULL")
        .select("account_rk", "data_actual_date", "account_number")
    )


def _explode_by_month(
    versions: DataFrame, dimension: Dimension, period: Period
) -> DataFrame:
    """Explode each version into one row per month of ``period`` that it overlaps."""
    start = f"greatest({dimension.start}, {date_literal(period.first)})"
    end = f"least({dimension.last_day}, {date_literal(period.last)})"
    month_diff = f"12 * (year({end}) - year({start})) + month({end}) - month({start})"
    return (
        overlapping(versions, dimension, period)
        .filter(f"{month_diff} >= 0")
        .selectExpr("*", f"explode(sequence(0, {month_diff})) AS months_on")
        .selectExpr(
            *versions.columns,
            f"add_months({month_start(start)}, months_on) AS from_date",
        )
    )
