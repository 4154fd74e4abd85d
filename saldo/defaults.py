"""Default reporting dates and periods, used by queries when the caller provides none."""

from datetime import date, datetime, timezone

from saldo.periods import Period

MONTH = Period.parse("2018-01")
QUARTER = Period.parse("2018-01..2018-03")
YEAR_END = MONTH.day_before
BUSINESS_DAY = date(2018, 1, 16)
RUN_DATES = (date(2018, 1, 16), date(2018, 2, 1), date(2018, 2, 16), date(2018, 4, 1))
CUT_OFF = datetime(2018, 2, 1, tzinfo=timezone.utc)
