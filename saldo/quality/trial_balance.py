"""Data quality checks for the trial balance: row consistency and account coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.functions.accounts import balance_change
from saldo.functions.columns import named_columns
from saldo.functions.money import sum_or_zero, total
from saldo.marts.trial_balance import reported_accounts
from saldo.operators.ordered import over
from saldo.periods import Period
from saldo.schema import REPORT


def row_gaps(report: DataFrame) -> DataFrame:
    """Compute each report row's roll-forward, currency split and month-to-month carry-over discrepancies.

    A discrepancy is null when its check does not apply. ``is_sound`` is true when all non-null discrepancies are 0.
    """
    window = over(["chapter", "ledger_account", "characteristic"], ["from_date"])
    is_consecutive = f"lag(to_date) {window} = date_sub(from_date, 1)"
    net_change = balance_change("characteristic", "turn_deb_total - turn_cre_total")
    diff_exprs = {
        "rollforward_gap": total(
            f"balance_out_total - balance_in_total - {net_change}"
        ),
        "split_gap": total("balance_out_total - balance_out_rub - balance_out_val"),
        "carry_gap": total(
            f"balance_in_total - IF({is_consecutive}, lag(balance_out_total) {window}, NULL)"
        ),
    }
    is_valid = " AND ".join(f"({name} = 0) IS NOT FALSE" for name in diff_exprs)
    return report.select(*REPORT.keys, *named_columns(**diff_exprs)).selectExpr(
        "*", f"{is_valid} AS is_sound"
    )


def coverage_gaps(
    accounts: DataFrame,
    chart: DataFrame,
    opening: DataFrame,
    turnover: DataFrame,
    month: Period,
) -> DataFrame:
    """Find accounts with an opening balance or turnover that the month's report does not count exactly once."""
    amounts_df = opening.selectExpr("account_rk", "balance_out_rub").unionByName(
        turnover.select("account_rk", "debet_amount_rub", "credit_amount_rub"),
        allowMissingColumns=True,
    )
    reported_df = reported_accounts(accounts, chart, month).selectExpr(
        "account_rk", "true AS counted"
    )
    return (
        amounts_df.unionByName(reported_df, allowMissingColumns=True)
        .filter("account_rk IS NOT NULL")
        .groupBy("account_rk")
        .agg(
            *named_columns(
                times_counted="count(counted)",
                opening_rub=sum_or_zero("balance_out_rub"),
                debet_rub=sum_or_zero("debet_amount_rub"),
                credit_rub=sum_or_zero("credit_amount_rub"),
                has_figures="bool_or(counted IS NULL)",
            )
        )
        .filter("has_figures AND times_counted <> 1")
        .drop("has_figures")
    )
