"""Time expressions on wall-clock (timestamp_ntz) pickup and dropoff times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_micros(start: Column | str, end: Column | str) -> Column:
    """Exact end minus start in microseconds (null if either is null)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """End minus start in fractional minutes."""
    return duration_micros(start, end) / F.lit(float(MICROS_PER_MINUTE))


def truncate_to_second(ts: Column | str) -> Column:
    """Drop the sub-second digits of a timestamp_ntz, keeping its type.

    Rebuilt from its fields so the session time zone never applies (a
    date_trunc would pass through it and move times inside a DST gap).
    """
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def pickup_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def pickup_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_col(ts))
