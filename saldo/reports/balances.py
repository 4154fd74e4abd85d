"""Reports on daily balances.

These reports take date ranges from ``marts.balances.balance_spans`` rather than one row per account and day.
Spans are exploded into daily rows only for results at daily grain, and are pre-aggregated where possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.functions.accounts import has_known_type, is_asset, is_foreign, is_liability
from saldo.functions.columns import named_columns
from saldo.functions.dates import date_literal
from saldo.functions.money import (
    SUBTOTAL,
    TOTAL,
    to_roubles_unrounded,
    cast_money,
    roubles,
    sum_or_zero,
    total,
    total_roubles,
)
from saldo.marts.balances import explode_by_day
from saldo.marts.legs import with_rate
from saldo.operators.intervals import merge_intervals
from saldo.operators.ordered import over
from saldo.periods import Period

_DAYS = "(datediff(to_date, from_date) + 1)"


def unchanged_periods(spans: DataFrame) -> DataFrame:
    """Merge each account's consecutive spans that have the same account-currency and rouble balances."""
    group_keys = ["account_rk", "balance_out", "balance_out_rub"]
    return merge_intervals(spans, group_keys, "from_date", "to_date").select(
        "account_rk", "from_date", "to_date", "balance_out", "balance_out_rub"
    )


def negative_spells(spans: DataFrame, period: Period) -> DataFrame:
    """Return each account's contiguous negative-balance intervals, with the lowest balance in each."""
    negative_spans = spans.filter("balance_out < 0")
    intervals = merge_intervals(
        negative_spans,
        ["account_rk"],
        "from_date",
        "to_date",
        low="min(struct(balance_out, from_date))",
    )
    return intervals.select(
        "account_rk",
        "from_date",
        "to_date",
        *named_columns(
            days=_DAYS,
            lowest_balance="low.balance_out",
            lowest_date="low.from_date",
            still_negative=f"to_date = {date_literal(period.last)}",
        ),
    )


def average_balances(spans: DataFrame, period: Period) -> DataFrame:
    """Compute each account's average balance over all days of ``period``, and its min and max over its open days."""
    return spans.groupBy("account_rk").agg(
        *named_columns(
            days_open=f"CAST(sum({_DAYS}) AS int)",
            avg_balance=f"CAST(sum(balance_out * {_DAYS}) AS double) / {period.length}",
            avg_balance_rub=f"CAST(sum(balance_out_rub * {_DAYS}) AS double) / {period.length}",
            min_balance="min(balance_out)",
            max_balance="max(balance_out)",
            peak_date="min_by(from_date, struct(-balance_out, from_date))",
        )
    )


def ledger_totals(spans: DataFrame) -> DataFrame:
    """Build the daily balance sheet in roubles. ``spans`` must include the ``ledger_account`` column."""
    span_totals = spans.groupBy(
        "ledger_account",
        *named_columns(characteristic="char_type"),
        "from_date",
        "to_date",
    ).agg(
        *named_columns(
            accounts="count(*)",
            debits="sum(debet_amount_rub)",
            credits="sum(credit_amount_rub)",
            closing="sum(balance_out_rub)",
        )
    )
    return (
        explode_by_day(span_totals)
        .groupBy("on_date", "ledger_account", "characteristic")
        .agg(
            *named_columns(
                accounts="sum(accounts)",
                debet_rub=sum_or_zero("debits", TOTAL, where="on_date = from_date"),
                credit_rub=sum_or_zero("credits", TOTAL, where="on_date = from_date"),
                closing_rub=sum_or_zero("closing", TOTAL),
            )
        )
    )


def currency_positions(spans: DataFrame, rates: DataFrame, period: Period) -> DataFrame:
    """Compute assets minus liabilities per day and currency. ``spans`` must include the ``currency_rk`` column."""
    span_totals = (
        spans.filter(has_known_type("char_type"))
        .groupBy("currency_rk", "char_type", "from_date", "to_date")
        .agg(*named_columns(balance="sum(balance_out)"))
    )
    positions = (
        explode_by_day(span_totals)
        .groupBy("on_date", "currency_rk")
        .agg(
            *named_columns(
                assets=sum_or_zero("balance", SUBTOTAL, where=is_asset("char_type")),
                liabilities=sum_or_zero(
                    "balance", SUBTOTAL, where=is_liability("char_type")
                ),
            )
        )
        .selectExpr("*", f"CAST(assets - liabilities AS {SUBTOTAL}) AS net")
    )
    return with_rate(positions, rates, "on_date", period.days()).select(
        "on_date",
        "currency_rk",
        *named_columns(
            assets=total("assets"),
            liabilities=total("liabilities"),
            net_position=total("net"),
            net_position_rub=total_roubles("net", "rate"),
        ),
    )


def revaluations(spans: DataFrame, rates: DataFrame, period: Period) -> DataFrame:
    """Revalue foreign-currency balances at daily rates. ``spans`` must include ``currency_rk`` and ``currency_code``.

    ``adjustment_rub`` is the revalued balance minus the mart's rouble balance. ``rate_effect_rub`` is the part of
    the daily change caused by the exchange rate alone; it is null unless the previous day was also revalued.
    """
    daily_fx_balances = explode_by_day(spans.filter(is_foreign("currency_code")))
    window = over(["account_rk"], ["on_date"])
    revalued_balances = (
        with_rate(daily_fx_balances, rates, "on_date", period.days())
        .filter("rate IS NOT NULL")
        .selectExpr(
            "*",
            f"{roubles('balance_out', 'rate')} AS revalued_rub",
            f"IF(lag(on_date) {window} = date_sub(on_date, 1), lag(balance_out) {window}, NULL) AS held",
            f"lag(rate) {window} AS old_rate",
        )
    )
    effect_columns = named_columns(
        adjustment_rub=cast_money("revalued_rub - balance_out_rub"),
        rate_effect_rub=cast_money(
            f"{to_roubles_unrounded('held', 'rate')} - {to_roubles_unrounded('held', 'old_rate')}"
        ),
    )
    return revalued_balances.select(
        "on_date", "account_rk", "balance_out", "rate", "revalued_rub", *effect_columns
    )
