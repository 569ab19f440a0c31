"""Parameters shared by the batch jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DATE = _dt.date(2025, 11, 5)
DEFAULT_KEYWORD = "手机"


def as_date(value: _dt.date | str | None) -> _dt.date:
    if value is None:
        return DEFAULT_DATE
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def day_start(date: _dt.date) -> Column:
    """Midnight UTC of ``date`` as a timestamp literal."""
    return F.lit(_dt.datetime(date.year, date.month, date.day, tzinfo=_dt.timezone.utc))


def days_after(date: _dt.date, n: int) -> _dt.date:
    return date + _dt.timedelta(days=n)
