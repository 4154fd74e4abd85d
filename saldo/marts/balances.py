"""Daily closing balances, rolled forward from the previous day.

An asset's balance is the previous day's balance plus debits minus credits; for a liability the signs are
reversed. An account of unknown type has a balance of 0, and an account without a valid version has no row.
In both cases the running balance is reset, so the next day starts from 0.

Balances are not computed day by day. They change only when an account has turnover or a new version, so
these sparse events are ordered per account and summed in a single window, producing *spans* of constant
balance. Spans are exploded into daily rows as the last step, which many reports can skip.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from saldo.functions.accounts import has_known_type, balance_change
from saldo.functions.columns import explode_between, named_columns
from saldo.functions.dates import date_array, date_literal
from saldo.functions.money import coalesce_zero
from saldo.operators.ordered import THROUGH_CURRENT_ROW, over
from saldo.operators.portions import repartition_packed_amounts
from saldo.operators.versions import ACCOUNT, in_force_spans
from saldo.periods import Period

# Sort order of an account's events within a day.
_VERSION, _CARRIED_IN, _TURNOVER = range(3)

# Daily balance rows are narrow and sorted only once, so this many count as one regular row when sizing tasks.
_BALANCES_PER_ROW = 5


def estimate_roll_forward_rows(account_count: int, period: Period) -> int:
    """Estimate the row count used to size tasks when rolling ``account_count`` accounts forward over ``period``."""
    return account_count * max(period.length // _BALANCES_PER_ROW, 2)


def balance_spans(
    previous: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    period: Period,
    size: int = 0,
    **attributes: str,
) -> DataFrame:
    """Compute each account's closing balances in ``period`` as ``from_date``..``to_date`` spans.

    ``previous`` holds the balances for the day before the period, and ``turnover`` holds the turnover mart
    rows for the period. Each span includes the ``char_type`` and requested ``attributes`` of the effective
    account version, plus the rouble turnover of its first day. Adjacent spans may have equal balances.

    An account has at most two events per day, so the period length bounds each window partition. Pass the
    ``size`` from ``estimate_roll_forward_rows`` so that each task's accounts can be exploded into daily rows
    in memory.
    """
    versions = _version_chains(accounts, period, attributes).selectExpr(
        "account_rk",
        "valid_from AS from_date",
        f"{_VERSION} AS event",
        f"struct({', '.join(['valid_to', 'chain', 'char_type', *attributes])}) AS version",
    )
    opening_balances = previous.selectExpr(
        "account_rk",
        f"{date_literal(period.first)} AS from_date",
        f"{_CARRIED_IN} AS event",
        f"{coalesce_zero('balance_out')} AS amount",
        f"{coalesce_zero('balance_out_rub')} AS amount_rub",
    )
    net_debits = turnover.filter("account_rk IS NOT NULL").selectExpr(
        "account_rk",
        "on_date AS from_date",
        f"{_TURNOVER} AS event",
        f"{coalesce_zero('debet_amount')} - {coalesce_zero('credit_amount')} AS amount",
        f"{coalesce_zero('debet_amount_rub')} - {coalesce_zero('credit_amount_rub')} AS amount_rub",
        "debet_amount_rub",
        "credit_amount_rub",
    )
    events = versions.unionByName(
        opening_balances, allowMissingColumns=True
    ).unionByName(net_debits, allowMissingColumns=True)
    # Unconverted amounts equal their rouble value, so shuffle the difference instead of the rouble amount.
    events = events.selectExpr("*", "amount_rub - amount AS conversion").drop(
        "amount_rub"
    )
    events = repartition_packed_amounts(
        events, ["account_rk"], size, ["amount", "conversion"]
    )

    order = ["from_date", "event"]
    valid_events = events.select(
        *(column for column in events.columns if column != "version"),
        *named_columns(
            held=f"last(version, true) {over(['account_rk'], order, THROUGH_CURRENT_ROW)}",
            next_date=f"lead(from_date) {over(['account_rk'], order)}",
        ),
    ).filter("from_date <= held.valid_to")

    def running_balance_expr(amount: str) -> str:
        opening_amount = f"IF({has_known_type('held.char_type')}, {amount}, NULL)"
        change = f"IF(event = {_CARRIED_IN}, {opening_amount}, {balance_change('held.char_type', amount)})"
        return coalesce_zero(
            f"sum({change}) {over(['account_rk', 'chain'], order, THROUGH_CURRENT_ROW)}"
        )

    # Only the last event of each day produces a non-empty span, which holds that day's closing balance.
    return (
        valid_events.selectExpr("*", "held.chain")
        .select(
            "account_rk",
            "from_date",
            *named_columns(
                to_date="least(held.valid_to, date_sub(next_date, 1))",
                balance_out=running_balance_expr("amount"),
                balance_out_rub=running_balance_expr("amount + conversion"),
                **{name: f"held.{name}" for name in ("char_type", *attributes)},
            ),
            "debet_amount_rub",
            "credit_amount_rub",
        )
        .filter("from_date <= to_date")
    )


def _version_chains(
    accounts: DataFrame, period: Period, attributes: dict[str, str]
) -> DataFrame:
    """Return the effective version spans, with ``chain`` set to the start date of each contiguous run.

    A gap in validity or an unknown account type starts a new run.
    """
    spans = in_force_spans(
        accounts, ACCOUNT, period, {"char_type": "char_type", **attributes}
    )
    keys, order = ["account_rk"], ["valid_from"]
    continues_chain = f"{has_known_type('char_type')} AND lag(valid_to) {over(keys, order)} = date_sub(valid_from, 1)"
    return spans.selectExpr(
        "*", f"IF({continues_chain}, NULL, valid_from) AS restart"
    ).selectExpr("*", f"max(restart) {over(keys, order, THROUGH_CURRENT_ROW)} AS chain")


def explode_by_day(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per day, adding an ``on_date`` column."""
    return spans.selectExpr(
        "*", "explode(sequence(0, datediff(to_date, from_date))) AS elapsed"
    ).selectExpr("date_add(from_date, elapsed) AS on_date", *spans.columns)


def daily_balances(spans: DataFrame) -> DataFrame:
    """Return the balance mart rows, one per account and day."""
    return explode_by_day(spans).select(
        "on_date", "account_rk", "balance_out", "balance_out_rub"
    )


def balances_on(spans: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the balance mart rows for a small set of ``days``."""
    on_date = explode_between(date_array(days), "from_date", "to_date")
    return spans.select(
        *named_columns(on_date=on_date), "account_rk", "balance_out", "balance_out_rub"
    )
