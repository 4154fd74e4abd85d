"""Forecast daily rouble debit turnover per ledger account as a per-series level times a weekday factor.

Rare spikes in turnover pull the mean far above a typical day, so the model uses medians. A single
series has too few observations per weekday, so the weekday factors are pooled across the bank. A series
has one value per day, so the input to each median is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.functions.dates import date_array
from saldo.functions.money import TOTAL, coalesce_zero
from saldo.marts.turnover import fully_converted_turnover
from saldo.periods import Period
from saldo.reports.ledger import current_ledgers
from saldo.session import checkpoint


def ledger_series(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Sum debit turnover as ``actual_rub`` per ledger account and day of ``period``, omitting days without legs."""
    turnover = fully_converted_turnover(
        postings.filter(period.covers("oper_date")), accounts, rates, period.days()
    )
    return (
        turnover.join(current_ledgers(accounts), "account_rk")
        .groupBy("ledger_account", "on_date")
        .agg(*named_columns(actual_rub="sum(debet_amount_rub)"))
    )


def forecast(series: DataFrame, train_period: Period, horizon: Period) -> DataFrame:
    """Return the actual, forecast and training mean per series seen in ``train_period`` and day of ``horizon``."""
    series = checkpoint(series)
    train_ledgers = (
        series.filter(train_period.covers("on_date"))
        .select("ledger_account")
        .distinct()
    )
    dense_series = checkpoint(
        train_ledgers.selectExpr(
            "*",
            f"explode({date_array(sorted({*train_period.days(), *horizon.days()}))}) AS on_date",
        )
        .join(series, ["ledger_account", "on_date"], "left")
        .select(
            "ledger_account",
            "on_date",
            *named_columns(actual_rub=coalesce_zero("actual_rub", TOTAL)),
        )
        .selectExpr("*", "weekday(on_date) AS weekday")
    )
    history = dense_series.filter(train_period.covers("on_date")).selectExpr(
        "*", "CAST(actual_rub AS double) AS value"
    )
    # Sum as decimals so that the result does not depend on row order.
    weekday_factors = (
        history.groupBy("weekday", "ledger_account")
        .agg(*named_columns(typical=f"CAST(median(value) AS {TOTAL})"))
        .groupBy("weekday")
        .agg(*named_columns(factor="greatest(CAST(sum(typical) AS double), 0)"))
    )
    levels = (
        history.join(weekday_factors, "weekday")
        .groupBy("ledger_account")
        .agg(
            *named_columns(
                level="greatest(median(try_divide(value, factor)), 0)",
                mean_rub="avg(value)",
            )
        )
    )
    return (
        dense_series.filter(horizon.covers("on_date"))
        .join(weekday_factors, "weekday")
        .join(levels, "ledger_account")
        .select(
            "ledger_account",
            "on_date",
            "actual_rub",
            *named_columns(forecast_rub="level * factor"),
            "mean_rub",
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the model and of a per-series mean baseline."""
    return forecasts.agg(
        *named_columns(
            forecasts="count(*)",
            model_error_rub="sum(abs(actual_rub - forecast_rub))",
            mean_error_rub="sum(abs(actual_rub - mean_rub))",
        )
    )
