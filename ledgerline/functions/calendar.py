"""UTC calendar helpers that do not depend on the session time zone.

Reporting periods are UTC calendar days, months and years.  These helpers go
through epoch seconds so a session running in another zone still gets UTC
periods; everything stays a built-in, code-generated expression.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def parse_utc(text: str) -> datetime:
    """``'YYYY-MM-DD HH:MM:SS'`` (or a date) as an aware UTC datetime."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def epoch(text: str) -> int:
    """Epoch seconds of a UTC ``'YYYY-MM-DD HH:MM:SS'``."""
    return int(parse_utc(text).timestamp())


def ts_lit(value: str | int | datetime) -> Column:
    """A timestamp literal for a UTC text, epoch seconds or an aware datetime."""
    if isinstance(value, str):
        value = epoch(value)
    elif isinstance(value, datetime):
        value = int(value.timestamp())
    return F.timestamp_seconds(F.lit(int(value)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def epoch_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def epoch_month(seconds: Column) -> Column:
    """First day of the UTC month of epoch seconds."""
    return month_start(epoch_date(seconds))


def year_start(day: Column) -> Column:
    """First day of the year of a date."""
    return F.trunc(day, "year")


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return month_start(utc_date(ts))


def iso_weekday(day: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(day) + 5) % 7 + 1).cast("int")


def utc_hour_of_epoch(seconds: Column) -> Column:
    """Hour of the UTC day, 0 to 23, of epoch seconds."""
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` truncated toward zero (not midnights)."""
    seconds = F.unix_seconds(end) - F.unix_seconds(start)
    return F.when(seconds >= 0, F.floor(seconds / SECONDS_PER_DAY)).otherwise(
        -F.floor(-seconds / SECONDS_PER_DAY)).cast("bigint")


def period_bounds(day: str, unit: str) -> tuple[int, int]:
    """First and last epoch second of the UTC day, month or year holding ``day``."""
    start = parse_utc(day[:10])
    if unit == "day":
        end = start + timedelta(days=1)
    elif unit == "month":
        start = start.replace(day=1)
        end = start.replace(year=start.year + start.month // 12, month=start.month % 12 + 1)
    elif unit == "year":
        start = start.replace(month=1, day=1)
        end = start.replace(year=start.year + 1)
    else:
        raise ValueError(f"unknown period unit {unit!r}")
    return int(start.timestamp()), int(end.timestamp()) - 1
