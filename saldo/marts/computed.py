"""A period's marts as query plans over the detail tables, for analyses that do not write to a mart."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from saldo.marts.balances import balance_spans, balances_on
from saldo.marts.seed import closing_balances
from saldo.marts.trial_balance import trial_balances
from saldo.marts.turnover import account_day_sums, attributable_legs, convert_to_roubles
from saldo.periods import Period
from saldo.session import checkpoint
from saldo.sources.warehouse import Warehouse


class ComputedMarts:
    """The per-account mart data that closing ``period`` would write, computed on demand."""

    def __init__(self, warehouse: Warehouse, period: Period) -> None:
        self.warehouse, self.period = warehouse, period
        self.accounts = warehouse.accounts
        self.rates = warehouse.rates

    @cached_property
    def opening(self) -> DataFrame:
        return closing_balances(self.warehouse, self.period.day_before)

    @cached_property
    def turnover(self) -> DataFrame:
        """The turnover mart, excluding rows without an account. Checkpointed so postings are scanned only once."""
        postings = self.warehouse.postings.filter(self.period.covers("oper_date"))
        daily_totals = account_day_sums(attributable_legs(postings))
        return checkpoint(
            convert_to_roubles(
                daily_totals, self.accounts, self.rates, self.period.days()
            )
        )

    def balance_spans(self, **attributes: str) -> DataFrame:
        return balance_spans(
            self.opening, self.turnover, self.accounts, self.period, **attributes
        )

    @cached_property
    def month_end_balances(self) -> DataFrame:
        """The balance mart rows for the day before the period and for each month end within it."""
        closing = balances_on(
            self.balance_spans(), [month.last for month in self.period.months()]
        )
        return self.opening.unionByName(closing)

    @cached_property
    def report(self) -> DataFrame:
        chart = self.warehouse.chart
        return trial_balances(
            self.accounts, chart, self.month_end_balances, self.turnover, self.period
        )
