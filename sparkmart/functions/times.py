"""Date and time arithmetic that is independent of the session time zone.

Timestamps are stored as ``timestamp_ntz`` in UTC. ``date_trunc``, ``date_format`` and ``timestamp_diff`` are
avoided because they convert such values through the session time zone, shifting them near DST transitions.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions.columns import ColumnOrName, as_column, as_constant

EPOCH = datetime(1970, 1, 1)

SECONDS_PER_UNIT = {
    "second": 1,
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}

_LABEL_LENGTHS = {
    "year": len("YYYY"),
    "month": len("YYYY-MM"),
    "day": len("YYYY-MM-DD"),
}


def to_naive_utc(dt: date | datetime) -> datetime:
    """Convert a date or datetime to a naive UTC datetime."""
    if not isinstance(dt, datetime):
        return datetime.combine(dt, time())
    return dt if dt.tzinfo is None else dt.astimezone(timezone.utc).replace(tzinfo=None)


def add_months(dt: datetime, months: int) -> datetime:
    """Shift a datetime forward or back by ``months``, clamping the day to the end of the target month."""
    year, month_index = divmod(dt.year * 12 + dt.month - 1 + months, 12)
    _, last_day = calendar.monthrange(year, month_index + 1)
    return dt.replace(year=year, month=month_index + 1, day=min(dt.day, last_day))


def in_time_range(timestamp: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Check that the timestamp is in ``[start, end)``, in a form that supports predicate pushdown."""
    return (as_column(timestamp) >= as_constant(start)) & (
        as_column(timestamp) < as_constant(end)
    )


def to_utc(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("microsecond", F.unix_micros(timestamp), as_constant(EPOCH))


def instant_key(timestamp: ColumnOrName) -> Column:
    """The text key of an instant, like ``2025-03-04 14:30:07.12+00``; a zero fraction is left out."""
    return F.concat(as_column(timestamp).cast("string"), F.lit("+00"))


def utc_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def dates_in_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the UTC dates from ``start`` through ``end``. Explode them to turn a range join into an equi-join."""
    return F.sequence(utc_date(start), utc_date(end))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(utc_date(timestamp), "month")


def period_label(timestamp: ColumnOrName, datepart: str) -> Column:
    """Format a year, month or day as ``2025``, ``2025-03`` or ``2025-03-04``. Labels sort chronologically."""
    if datepart not in _LABEL_LENGTHS:
        raise ValueError(
            f"datepart must be one of {list(_LABEL_LENGTHS)}, not {datepart!r}"
        )
    return F.substring(utc_date(timestamp).cast("string"), 1, _LABEL_LENGTHS[datepart])


def period_number(
    timestamp: ColumnOrName, datepart: str, origin: datetime = EPOCH
) -> Column:
    """Return the largest ``n`` such that ``origin`` plus ``n`` units is at or before the timestamp."""
    timestamp = as_column(timestamp)
    start = as_constant(origin)
    if datepart in SECONDS_PER_UNIT:
        interval = F.expr(f"INTERVAL {SECONDS_PER_UNIT[datepart]} SECONDS")
        estimate = F.call_function("div", timestamp - start, interval)
    elif datepart in MONTHS_PER_UNIT:
        months = (
            (F.year(timestamp) - origin.year) * 12 + F.month(timestamp) - origin.month
        )
        estimate = F.floor(months / MONTHS_PER_UNIT[datepart])
    else:
        raise ValueError(
            f"datepart must be one of {[*SECONDS_PER_UNIT, *MONTHS_PER_UNIT]}, not {datepart!r}"
        )
    return estimate - (F.timestamp_add(datepart, estimate, start) > timestamp).cast(
        "int"
    )


def period_start(
    timestamp: ColumnOrName, datepart: str, origin: datetime = EPOCH
) -> Column:
    """Truncate a timestamp to the start of its period, with periods aligned to ``origin``."""
    return F.timestamp_add(
        datepart, period_number(timestamp, datepart, origin), as_constant(origin)
    )
