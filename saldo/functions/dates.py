"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from saldo.functions.columns import sql_list

EPOCH = date(1970, 1, 1)

# Sentinel for a null (open-ended) end date in comparisons. It is later than any date a table can contain.
OPEN_END = "DATE'99999-12-31'"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def date_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def date_array(days: Iterable[date]) -> str:
    return f"CAST(array({sql_list(map(date_literal, days))}) AS array<date>)"


def timestamp_literal(timestamp: datetime) -> str:
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone")
    return f"TIMESTAMP'{timestamp.isoformat()}'"


def time_slot(timestamp: str, slot_micros: int) -> str:
    """Return the number of whole intervals of ``slot_micros`` microseconds from the epoch to ``timestamp``."""
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {slot_micros})) DIV {slot_micros})"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date({time_slot(timestamp, MICROS_PER_DAY)})"


def month_start(day: str) -> str:
    return f"trunc({day}, 'month')"
