"""Date bucketing expressions.

Months and years are represented by their first day as a ``DateType`` value, so
they sort, join and partition like any date. Timestamp bucketing works on epoch
microseconds, which makes it independent of the session time zone: an hour or a
day is always a UTC hour or day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(date: Column | str) -> Column:
    """First day of the date's month (null stays null)."""
    return F.trunc(_col(date), "month")


def year_start(date: Column | str) -> Column:
    """1 January of the date's year (null stays null)."""
    return F.trunc(_col(date), "year")


def years_crossed(start: Column | str, end: Column | str) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end``.

    This is the year of ``end`` minus the year of ``start``: from 2023-12-31 to
    2024-01-01 is one year, and a start after ``end`` gives a negative number.
    """
    return F.year(_col(end)) - F.year(_col(start))


def month_index(date: Column | str, base_year: int) -> Column:
    """Months since January of ``base_year``: 12 * (year - base_year) + month - 1."""
    d = _col(date)
    return (F.year(d) - F.lit(base_year)) * 12 + F.month(d) - 1


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))
