"""UTC day and hour arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Two-digit UTC hour ('00' to '23') of a timestamp."""
    hour = F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def parse_utc_datetime(text: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' text as a UTC instant; null when the text is not a valid time."""
    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(well_formed, parsed)


def parse_iso_date(text: Column) -> Column:
    """Read 'yyyy-MM-dd' text as a date; null when invalid."""
    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(well_formed, F.try_to_date(text, "yyyy-MM-dd"))


def hour_labels() -> list[str]:
    """The 24 two-digit hour labels of a day."""
    return [f"{h:02d}" for h in range(24)]
