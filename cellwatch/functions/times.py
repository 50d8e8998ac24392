"""Zone-less time helpers.

All ticket and KPI times are wall-clock ``timestamp_ntz`` values.  Day filters are
written as half-open ranges on the timestamp so that they reach the Parquet scan
as pushed filters, instead of formatting every value as text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(day) -> dt.date:
    """Accept a ``date``, a ``datetime`` or ``YYYY-MM-DD`` text."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def on_day(ts: str | Column, day) -> Column:
    """``day <= ts < day + 1 day``; null times never match."""
    d = as_date(day)
    start = ntz_literal(d)
    end = ntz_literal(d + dt.timedelta(days=1))
    c = _col(ts)
    return (c >= start) & (c < end)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional hours, on the wall clock (no time zone involved)."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp.

    Built from the date and the time-of-day fields, which carry no time zone;
    ``timestamp_diff`` would pass through the session zone and move wall-clock
    times that fall into a daylight-saving gap there.
    """
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    seconds_micros = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    return (days * F.lit(86_400_000_000) + F.hour(c).cast("long") * F.lit(MICROS_PER_HOUR)
            + F.minute(c).cast("long") * F.lit(60_000_000) + seconds_micros)


def parse_timestamps(text: str | Column, fmt: str | None = None) -> Column:
    """Text to zone-less timestamp; ISO text by default, else the given pattern.

    Missing text stays null and text that does not match raises an error, so a
    wrong pattern is noticed instead of silently producing nulls.
    """
    c = _col(text)
    return F.to_timestamp_ntz(c) if fmt is None else F.to_timestamp_ntz(c, F.lit(fmt))


def report_day(ts: str | Column) -> Column:
    """``YYYY-MM-DD`` text of a timestamp, for display."""
    return F.date_format(_col(ts), "yyyy-MM-dd")
