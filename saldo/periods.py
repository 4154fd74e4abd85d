"""Inclusive date ranges, the unit in which every data mart is loaded."""

from __future__ import annotations

import calendar
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from saldo.functions.dates import EPOCH, date_literal


@dataclass(frozen=True, order=True)
class Period:
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def month_before(cls, report_date: date) -> Period:
        """Return the reporting period for ``report_date``: the previous calendar month."""
        return cls.month_of(cls.month_of(report_date).day_before)

    @classmethod
    def around(cls, days: Collection[date]) -> Period:
        """Return the shortest period containing all of ``days``, or an arbitrary single day if it is empty."""
        return cls(min(days, default=EPOCH), max(days, default=EPOCH))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a month (``2018-01``), a day (``2018-01-16``) or a range of either (``2018-01..2018-03``)."""
        start, separator, end = text.partition("..")
        if separator:
            return cls(cls.parse(start).first, cls.parse(end).last)
        if text.count("-") == 1:
            return cls.month_of(date.fromisoformat(f"{text}-01"))
        return cls.day(date.fromisoformat(text))

    @property
    def day_before(self) -> date:
        return self.first - timedelta(days=1)

    @property
    def day_after(self) -> date:
        return self.last + timedelta(days=1)

    @property
    def length(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.length)]

    def months(self) -> list[Period]:
        """Return the full calendar months that overlap the period."""
        months = [Period.month_of(self.first)]
        while months[-1].last < self.last:
            months.append(Period.month_of(months[-1].day_after))
        return months

    def covers(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether ``date_expr`` falls within the period."""
        return f"({date_expr} BETWEEN {date_literal(self.first)} AND {date_literal(self.last)})"
