"""Calendar helpers. ``as_of`` replaces the wall clock in every report, so results do not
depend on when a job runs. Values are UTC wall-clock text, 'yyyy-MM-dd HH:mm:ss'."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-04-01 00:00:00"


def to_utc_text(value: str | datetime | date) -> str:
    """Normalise an as_of value to 'yyyy-MM-dd HH:mm:ss' (values without
    an offset are UTC)."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return to_utc_text(datetime.fromisoformat(str(value).strip()))


def _parse(value: str | datetime | date) -> datetime:
    return datetime.strptime(to_utc_text(value), "%Y-%m-%d %H:%M:%S")


def as_of_lit(value: str | datetime | date = DEFAULT_AS_OF) -> Column:
    """The as_of instant as a timestamp literal (UTC session)."""
    return F.lit(to_utc_text(value)).cast("timestamp")


def date_lit(value: str | date) -> Column:
    return F.lit(str(value)[:10]).cast("date")


def lookback_start(as_of: str | datetime | date, days: int) -> str:
    """Midnight of (date of as_of - days), as UTC text."""
    start = _parse(as_of).date() - timedelta(days=days)
    return start.strftime("%Y-%m-%d 00:00:00")


def shift(as_of: str | datetime | date, days: int = 0, seconds: int = 0) -> str:
    return (_parse(as_of) + timedelta(days=days, seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def as_of_date(as_of: str | datetime | date) -> date:
    return _parse(as_of).date()


def month_bounds(year: int, month: int) -> tuple[date, date]:
    """First day of the month and first day of the next month."""
    first = date(year, month, 1)
    nxt = date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt
