"""Month keys, month selections and the month of a delivering file."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month selection entry: four digits, '-', two digits.
MONTH_PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}")

# The month of a monthly trip file: the first 'YYYY-MM' directly before '.parquet'.
SOURCE_MONTH_REGEX = r"([0-9]{4}-[0-9]{2})\.parquet"
CALENDAR_MONTH_REGEX = r"[0-9]{4}-(0[1-9]|1[0-2])"


def validate_months(months: Iterable[str] | None) -> list[str] | None:
    """Check a month selection before any query runs.

    ``None`` means every month.  Otherwise the selection must be a non-empty
    list of 'YYYY-MM' strings; anything else raises ``ValueError``.  Repeats are
    dropped, order is kept.
    """
    if months is None:
        return None
    if isinstance(months, str):
        raise ValueError("months must be a list of 'YYYY-MM' strings, not one string")
    chosen = list(months)
    if not chosen:
        raise ValueError("select at least one month")
    bad = [m for m in chosen if not isinstance(m, str) or not MONTH_PATTERN.fullmatch(m)]
    if bad:
        raise ValueError(f"malformed month selection (expected YYYY-MM): {bad!r}")
    return list(dict.fromkeys(chosen))


def check_month(month: str) -> str:
    """A calendar month 'YYYY-MM'; anything else is an error."""
    if not isinstance(month, str) or not re.fullmatch(CALENDAR_MONTH_REGEX, month):
        raise ValueError(f"month must be a calendar month 'YYYY-MM', not {month!r}")
    return month


def month_key(ts: Column | str) -> Column:
    """'YYYY-MM' of a wall-clock timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(
        F.lpad(F.year(ts).cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(F.month(ts).cast("string"), 2, "0"),
    )


def source_month_or_null(path: Column | str) -> Column:
    """The month a trip file delivers, or null when its name carries none."""
    path = F.col(path) if isinstance(path, str) else path
    found = F.regexp_extract(path, SOURCE_MONTH_REGEX, 1)
    return F.when(found.rlike(f"^{CALENDAR_MONTH_REGEX}$"), found)


def source_month_of(path: Column | str) -> Column:
    """The month a trip file delivers, read from its name.

    The file name must carry 'YYYY-MM.parquet' with a calendar month; otherwise
    the query fails with an error naming the file, as a file of unknown month
    cannot be validated.  The name is searched once per row: the error branch
    only runs when the search found nothing.
    """
    path = F.col(path) if isinstance(path, str) else path
    return F.coalesce(
        source_month_or_null(path),
        F.raise_error(
            F.concat(F.lit("cannot infer the month (YYYY-MM.parquet) of trip file: "), path)
        ),
    )


def month_start(month: str) -> Column:
    """First instant of a calendar month as a timestamp_ntz literal."""
    year, mon = int(month[:4]), int(month[5:7])
    return F.make_timestamp_ntz(
        F.lit(year), F.lit(mon), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def _next_month(year: int, mon: int) -> tuple[int, int]:
    return (year + 1, 1) if mon == 12 else (year, mon + 1)


def month_ranges(months: Iterable[str]) -> list[tuple[str, str]]:
    """Merge selected calendar months into [start, end) runs of consecutive months.

    Entries that are well formed but name no calendar month (such as '2025-13')
    select nothing and are skipped.
    """
    keys = sorted({(int(m[:4]), int(m[5:7])) for m in months if 1 <= int(m[5:7]) <= 12})
    runs: list[tuple[str, str]] = []
    for year, mon in keys:
        nxt = _next_month(year, mon)
        start = f"{year:04d}-{mon:02d}"
        end = f"{nxt[0]:04d}-{nxt[1]:02d}"
        if runs and runs[-1][1] == start:
            runs[-1] = (runs[-1][0], end)
        else:
            runs.append((start, end))
    return runs


def months_predicate(ts: Column | str, months: Iterable[str]) -> Column:
    """True where the timestamp falls in one of the selected months.

    Written as timestamp ranges so that the Parquet reader can skip row groups
    and files by their pickup statistics.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    runs = month_ranges(months)
    if not runs:
        return F.lit(False)
    cond = None
    for start, end in runs:
        part = (ts >= month_start(start)) & (ts < month_start(end))
        cond = part if cond is None else (cond | part)
    return cond
