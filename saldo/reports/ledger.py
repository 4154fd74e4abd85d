"""Reports grouped by the chart of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.functions.accounts import ledger_number
from saldo.functions.columns import first_matching_label, named_columns
from saldo.functions.dates import month_start
from saldo.functions.money import TOTAL, cast_money, sum_or_zero
from saldo.operators.ordered import over
from saldo.operators.versions import ACCOUNT, LEDGER_ACCOUNT, latest, overlapping
from saldo.periods import Period
from saldo.schema import REPORT_FIGURES
from saldo.session import checkpoint


def current_ledgers(accounts: DataFrame) -> DataFrame:
    """Return the ``ledger_account`` from each account's latest version, excluding nulls."""
    return (
        latest(accounts, ACCOUNT, "account_number")
        .select(
            "account_rk", *named_columns(ledger_account=ledger_number("account_number"))
        )
        .filter("ledger_account IS NOT NULL")
    )


def subtotals(report: DataFrame, chart: DataFrame, month: Period) -> DataFrame:
    """Roll up a monthly trial balance to parent account, section, chapter and grand total for each characteristic."""
    hierarchy = ["characteristic", "chapter", "section_number", "ledger1_account"]
    parent_accounts = latest(
        overlapping(chart, LEDGER_ACCOUNT, month),
        LEDGER_ACCOUNT,
        "section_number",
        "ledger1_account",
    )
    level_expr = first_matching_label(
        parent="grouping(ledger1_account) = 0",
        section="grouping(section_number) = 0",
        chapter="grouping(chapter) = 0",
        total="true",
    )
    measures = {
        f"{figure}_total": sum_or_zero(f"{figure}_total", TOTAL)
        for figure in REPORT_FIGURES
    }
    return (
        report.selectExpr(
            "characteristic",
            "chapter",
            "CAST(ledger_account AS int) AS ledger_account",
            *measures,
        )
        .join(parent_accounts, "ledger_account", "left")
        .groupingSets(
            [hierarchy[:depth] for depth in range(1, len(hierarchy) + 1)], *hierarchy
        )
        .agg(*named_columns(level=level_expr, **measures))
        .select("level", *hierarchy, *measures)
    )


def top_accounts(
    turnover: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` accounts by rouble turnover per month and ledger account, with their share of the total.

    Spark also applies the rank limit in each map task, so even a large ledger account shuffles only its
    top rows from each task for the final ranking.
    """
    group_keys = ["month_start", "ledger_account"]
    monthly_turnover = checkpoint(
        turnover.groupBy(
            *named_columns(month_start=month_start("on_date")), "account_rk"
        )
        .agg(
            *named_columns(
                turnover_rub=cast_money("sum(debet_amount_rub + credit_amount_rub)")
            )
        )
        .filter("turnover_rub > 0")
        .join(current_ledgers(accounts), "account_rk")
    )
    rank_expr = f"row_number() {over(group_keys, ['turnover_rub DESC', 'account_rk'])}"
    group_totals = monthly_turnover.groupBy(*group_keys).agg(
        *named_columns(group_total="CAST(sum(turnover_rub) AS double)")
    )
    return (
        monthly_turnover.selectExpr("*", f"{rank_expr} AS place")
        .filter(f"place <= {top_n}")
        .join(group_totals, group_keys)
        .select(
            *group_keys,
            "place",
            "account_rk",
            "turnover_rub",
            *named_columns(share="turnover_rub / group_total"),
        )
    )
