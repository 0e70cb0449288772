"""Time helpers that do not depend on the session time zone.

All dates in the reports are UTC calendar dates, so they are computed from
epoch seconds rather than from ``to_date`` (which follows
``spark.sql.session.timeZone``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a timestamp, fractions cut (floored)."""
    return F.unix_timestamp(_col(ts))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole seconds, each end cut to the second; NULL if either is NULL."""
    return epoch_seconds(end) - epoch_seconds(start)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_label(d: str | Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def utc_instant(value: dt.date | dt.datetime | str) -> Column:
    """A timestamp literal for an instant given in UTC (date means midnight)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def utc_day_range(ts: str | Column, day: dt.date | str) -> Column:
    """``ts`` falls on UTC ``day``, written as a half-open range so it reaches the scan."""
    d = as_date(day)
    nxt = d + dt.timedelta(days=1)
    c = _col(ts)
    return (c >= utc_instant(d)) & (c < utc_instant(nxt))


def utc_year_range(ts: str | Column, year: int) -> Column:
    """``ts`` falls in UTC calendar ``year``, as a half-open timestamp range."""
    c = _col(ts)
    return (c >= utc_instant(dt.date(year, 1, 1))) & (c < utc_instant(dt.date(year + 1, 1, 1)))


def date_year_range(d: str | Column, year: int) -> Column:
    """A date column falls in ``year``, as a half-open range (pushes down to Parquet)."""
    c = _col(d)
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def parse_day_or_time(text: str | Column) -> Column:
    """Timestamp from ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` text; NULL if neither fits.

    Impossible calendar dates (``0000-00-00``, ``2023-02-30``) give NULL.
    """
    c = _col(text)
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd")),
    )


def parse_day(text: str | Column) -> Column:
    """Date from ``yyyy-MM-dd`` text only; NULL otherwise."""
    return F.to_date(F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd")))
