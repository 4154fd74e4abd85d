"""Data quality checks for the posting journal."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.functions.accounts import has_known_type, is_foreign
from saldo.functions.columns import first_matching_label, named_columns
from saldo.functions.money import (
    SUBTOTAL,
    to_roubles_unrounded,
    cast_money,
    coalesce_zero,
    rate_or_one,
    sum_or_zero,
    total,
)
from saldo.marts.legs import LegLookup, booking_days, legs, with_rate
from saldo.marts.turnover import attributable_legs, start_date_rates
from saldo.operators.versions import ACCOUNT, join_in_force
from saldo.schema import POSTINGS


def find_duplicates(postings: DataFrame) -> DataFrame:
    """Find groups of duplicate postings. ``receipts`` is 1 for exact duplicates and higher for later resends."""
    return (
        postings.groupBy(*POSTINGS.file_columns)
        .agg(
            *named_columns(
                copies="count(*)",
                receipts="count(DISTINCT received_at)",
                first_received_at="min(received_at)",
                last_received_at="max(received_at)",
            )
        )
        .filter("copies > 1")
    )


def orphan_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate legs that cannot be applied to a balance by day, account and side, with the first matching reason."""
    leg_totals_df = (
        legs(postings)
        .groupBy("oper_date", "account_rk", "side")
        .agg(*named_columns(legs="count(*)", amount="sum(amount)"))
    )
    type_cols = {"is_typed": has_known_type("char_type")}
    known_accounts_df = accounts.selectExpr("account_rk", "true AS is_known").distinct()
    reason = first_matching_label(
        null_date="oper_date IS NULL",
        null_account="account_rk IS NULL",
        unknown_account="is_known IS NULL",
        not_valid="is_typed IS NULL",
        unknown_type="NOT is_typed",
    )
    return (
        join_in_force(
            leg_totals_df,
            accounts,
            ACCOUNT,
            type_cols,
            day="oper_date",
            days=booking_days(postings),
        )
        .filter("is_typed IS NOT TRUE")
        .join(known_accounts_df, "account_rk", "left")
        .select(
            "oper_date",
            "account_rk",
            "side",
            *named_columns(reason=reason, legs="legs", amount=coalesce_zero("amount")),
        )
    )


def double_entry_by_day(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, tolerance: int = 1
) -> DataFrame:
    """Compare daily debits and credits in roubles, and count postings whose legs differ by more than ``tolerance``."""
    converted_df = postings.filter("oper_date IS NOT NULL").select(
        *POSTINGS.file_columns
    )
    lookup = LegLookup.prepare(converted_df)
    for side in ("debet", "credit"):
        amount_rub = to_roubles_unrounded(
            coalesce_zero(f"{side}_amount"), rate_or_one(f"{side}_rate")
        )
        converted_df = (
            lookup.with_account_and_rate(converted_df, accounts, rates, f"{side}_")
            .selectExpr("*", f"{amount_rub} AS {side}_value")
            .drop(f"{side}_amount", f"{side}_rate", f"{side}_currency_rk")
        )
    daily_totals_df = converted_df.groupBy("oper_date").agg(
        *named_columns(
            postings="count(*)",
            debits=sum_or_zero("debet_value", SUBTOTAL),
            credits=sum_or_zero("credit_value", SUBTOTAL),
            unbalanced_postings=f"count_if(abs(debet_value - credit_value) > {tolerance})",
        )
    )
    measures = named_columns(
        debet_rub=total("debits"),
        credit_rub=total("credits"),
        difference_rub=total("debits - credits"),
    )
    return daily_totals_df.select(
        "oper_date", "postings", *measures, "unbalanced_postings"
    )


def conversion_gap(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compare the legs' correct rouble value with the turnover mart's value, per day and foreign currency.

    The mart converts an account's turnover only on days when one of its versions starts.
    """
    days = booking_days(postings)
    leg_totals_df = (
        attributable_legs(postings)
        .filter("amount IS NOT NULL")
        .groupBy(*named_columns(on_date="oper_date"), "account_rk")
        .agg(*named_columns(legs="count(*)", amount=cast_money("sum(amount)")))
        .join(
            start_date_rates(accounts, rates, days), ["on_date", "account_rk"], "left"
        )
    )
    currency_cols = {
        "currency_code": "currency_code",
        "true_currency_rk": "currency_rk",
    }
    foreign_df = join_in_force(
        leg_totals_df, accounts, ACCOUNT, currency_cols, day="on_date", days=days
    ).filter(is_foreign("currency_code"))
    currency_totals_df = (
        with_rate(foreign_df, rates, "on_date", days, prefix="true_")
        .groupBy(*named_columns(oper_date="on_date"), "currency_code")
        .agg(
            *named_columns(
                legs="sum(legs)",
                legs_without_rate="sum(IF(true_rate IS NULL, legs, 0))",
                truly=sum_or_zero(
                    to_roubles_unrounded("amount", rate_or_one("true_rate")), SUBTOTAL
                ),
                in_mart=sum_or_zero(
                    to_roubles_unrounded("amount", rate_or_one("rate")), SUBTOTAL
                ),
            )
        )
    )
    measures = named_columns(
        true_rub=total("truly"),
        mart_rub=total("in_mart"),
        gap_rub=total("truly - in_mart"),
    )
    return currency_totals_df.select(
        "oper_date", "currency_code", "legs", "legs_without_rate", *measures
    )
