"""Date and time expressions on TIMESTAMP_NTZ wall-clock values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_lit(value: dt.date | str | Column) -> Column:
    """A date literal from a ``datetime.date``, an ISO string or a Column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def midnight(day: dt.date | str | Column) -> Column:
    """00:00 of a date as TIMESTAMP_NTZ."""
    return as_date_lit(day).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(_MICROS_PER_HOUR))


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (-8 h gives -1)."""
    return F.floor(micros_between(start, end) / F.lit(float(_MICROS_PER_DAY))).cast("long")
