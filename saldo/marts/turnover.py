"""Credit and debit turnover per account and day, in account currency and in roubles.

All legs of an account on one day share an exchange rate, so they are aggregated before conversion.
This is exact, and it reduces high-volume accounts to one row per day before any join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame

from saldo.functions.columns import is_in, first_matching_label, named_columns
from saldo.functions.dates import date_literal
from saldo.functions.money import TOTAL, roubles, sum_or_zero
from saldo.marts.legs import legs, with_rate
from saldo.operators.portions import repartition_packed_amounts
from saldo.operators.skew import NO_HOT_KEYS, HotKeys
from saldo.operators.versions import ACCOUNT, join_in_force
from saldo.periods import Period
from saldo.schema import TURNOVER


class AccountMatch(StrEnum):
    """Strategy for selecting the account version that determines a leg's currency."""

    # Match only a version that starts on the posting date; on other days amounts stay unconverted. This is the
    # mart's established rule and published reports depend on it; `conversion_gap` measures its impact.
    START_DATE = "start_date"
    # Match the version valid on the posting date, so foreign currency accounts are converted every day.
    VALID_ON = "valid_on"


def daily_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period,
    match: AccountMatch = AccountMatch.START_DATE,
    size: int = 0,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Compute turnover mart rows for every day of ``period`` in one pass over the postings.

    If ``size`` (the posting count) is given, partitions are sized by row count and ``hot`` accounts are
    pre-aggregated in a separate pass.
    """
    posting_legs = legs(postings.filter(period.covers("oper_date")))
    sums = mart_sums(
        _repartition_legs(posting_legs, size, hot) if size else posting_legs
    )
    return convert_to_roubles(sums, accounts, rates, period.days(), match)


def revalue_turnover(
    turnover: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    days: Sequence[date],
    match: AccountMatch = AccountMatch.START_DATE,
    size: int = 0,
) -> DataFrame:
    """Recompute the rouble amounts for ``days``. Account currency sums depend only on postings and are unchanged.

    If ``size`` (the mart row count) is given, partitions are sized by row count. Each account has one row
    per day, so there is no key skew.
    """
    amount_cols = ["credit_amount", "debet_amount"]
    sums = repartition_packed_amounts(
        turnover.select(*TURNOVER.keys, *amount_cols), TURNOVER.keys, size, amount_cols
    )
    return convert_to_roubles(sums, accounts, rates, days, match)


def _repartition_legs(posting_legs: DataFrame, size: int, hot: HotKeys) -> DataFrame:
    """Repartition the legs of ``size`` account-days, pre-aggregating hot accounts to one leg per day and side."""
    keys = ["oper_date", "account_rk"]
    is_hot = hot.contains(["account_rk"])
    leg_amounts = posting_legs.selectExpr(*keys, "side = 'debit' AS is_debit", "amount")
    if hot:
        hot_sums = (
            leg_amounts.filter(is_hot)
            .groupBy(*keys, "is_debit")
            .agg(*named_columns(amount=sum_or_zero("amount")))
        )
        leg_amounts = leg_amounts.filter(f"NOT {is_hot}").unionByName(hot_sums)
    return repartition_packed_amounts(leg_amounts, keys, size, ["amount"]).selectExpr(
        "*", "IF(is_debit, 'debit', 'credit') AS side"
    )


def account_day_sums(
    posting_legs: DataFrame, *extra_keys: str, **aggregates: str
) -> DataFrame:
    """Compute credit and debit sums and ``aggregates``, grouped by ``on_date``, ``account_rk`` and ``extra_keys``."""
    return posting_legs.groupBy(
        *named_columns(on_date="oper_date"), "account_rk", *extra_keys
    ).agg(
        *named_columns(
            credit_amount=sum_or_zero("amount", where="side = 'credit'"),
            debet_amount=sum_or_zero("amount", where="side = 'debit'"),
            **aggregates,
        )
    )


def mart_sums(posting_legs: DataFrame, **aggregates: str) -> DataFrame:
    """Like ``account_day_sums``, but emit one row per side for legs with a null account, as they may be unrelated."""
    sums = account_day_sums(
        posting_legs, sides="bit_or(IF(side = 'debit', 1, 2))", **aggregates
    )
    output_sides = (
        "IF(account_rk IS NULL AND sides = 3, array('debit', 'credit'), array('both'))"
    )
    return sums.selectExpr("*", f"explode({output_sides}) AS shown").select(
        "on_date",
        "account_rk",
        *named_columns(
            credit_amount="IF(shown = 'debit', 0, credit_amount)",
            debet_amount="IF(shown = 'credit', 0, debet_amount)",
        ),
        *aggregates,
    )


def convert_to_roubles(
    sums: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    days: Sequence[date],
    match: AccountMatch = AccountMatch.START_DATE,
) -> DataFrame:
    """Add rouble amounts to the ``account_day_sums`` for ``days`` to produce mart rows, preserving extra columns."""
    if match is AccountMatch.VALID_ON:
        currency_cols = {"currency_rk": "currency_rk"}
        with_currency = join_in_force(
            sums, accounts, ACCOUNT, currency_cols, day="on_date", days=days
        )
        sums_with_rate = with_rate(with_currency, rates, "on_date", days)
    else:
        sums_with_rate = sums.join(
            start_date_rates(accounts, rates, days), ["on_date", "account_rk"], "left"
        )
    converted = sums_with_rate.select(
        "*",
        *named_columns(
            credit_amount_rub=roubles("credit_amount", "rate"),
            debet_amount_rub=roubles("debet_amount", "rate"),
        ),
    )
    return converted.selectExpr(
        *TURNOVER.columns,
        *(name for name in sums.columns if name not in TURNOVER.columns),
    )


def start_date_rates(
    accounts: DataFrame, rates: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return each account's exchange ``rate`` for the dates in ``days`` on which one of its versions starts."""
    version_starts = accounts.filter(
        is_in("data_actual_date", map(date_literal, days))
    ).selectExpr("data_actual_date AS on_date", "account_rk", "currency_rk")
    return (
        with_rate(version_starts, rates, "on_date", days)
        .filter("rate IS NOT NULL")
        .drop("currency_rk")
    )


def attributable_legs(postings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the legs that have both a date and an account."""
    return legs(postings.filter("oper_date IS NOT NULL"), *extra_cols).filter(
        "account_rk IS NOT NULL"
    )


def fully_converted_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute turnover for all attributable legs, converting with the account version valid on each date."""
    return convert_to_roubles(
        account_day_sums(attributable_legs(postings)),
        accounts,
        rates,
        days,
        AccountMatch.VALID_ON,
    )


def unattributable_legs(postings: DataFrame) -> DataFrame:
    """Count and sum the legs with a null date or account, per day, side and reason."""
    incomplete = postings.filter(
        "oper_date IS NULL OR debet_account_rk IS NULL OR credit_account_rk IS NULL"
    )
    reason = first_matching_label(
        null_date="oper_date IS NULL", null_account="account_rk IS NULL"
    )
    return (
        legs(incomplete)
        .select("oper_date", "side", "amount", *named_columns(reason=reason))
        .filter("reason IS NOT NULL")
        .groupBy("oper_date", "side", "reason")
        .agg(*named_columns(legs="count(*)", amount=sum_or_zero("amount", TOTAL)))
    )
