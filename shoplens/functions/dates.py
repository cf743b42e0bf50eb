"""Date and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates before this instant are placeholders written by the source system (the smallest date its
# DATETIME type can hold); they are shown as NULL.
SENTINEL_FLOOR = "1753-01-01 00:00:00"

TEXT_SECONDS = "yyyy-MM-dd HH:mm:ss"
TEXT_DAY = "yyyy-MM-dd"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_sentinel(c: Column | str) -> Column:
    """NULL for placeholder timestamps before 1753-01-01; every other value unchanged."""
    c = _c(c)
    return F.when(c >= F.lit(SENTINEL_FLOOR).cast("timestamp_ntz"), c)


def day_boundaries(start: Column | str, end: Column | str) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` of wall-clock times, with fractions (negative when ``end`` is earlier)."""
    took = _c(end) - _c(start)
    parts = {unit: F.extract(F.lit(unit), took) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    seconds = 3600 * (24 * parts["DAY"] + parts["HOUR"]) + 60 * parts["MINUTE"] + parts["SECOND"]
    return seconds.cast("decimal(24,6)").cast("double") / 3600


def as_text(c: Column | str, fmt: str = TEXT_SECONDS) -> Column:
    """Timestamp as text, cut to the length of ``fmt`` (seconds or day); NULL stays NULL.

    A cast keeps wall-clock times as they are; formatting would move those in a daylight-saving gap.
    """
    return F.substring(_c(c).cast("string"), 1, len(fmt))


def months_before(as_of: Column, months: int) -> Column:
    """``as_of`` minus whole calendar months, keeping the time of day and clamping to month end."""
    return as_of - F.make_interval(F.lit(0), F.lit(months))


def day_start_before(as_of: Column, days: int) -> Column:
    """00:00 of the calendar date ``days`` before ``as_of``, as a timestamp without zone."""
    return F.date_sub(F.to_date(as_of), days).cast("timestamp_ntz")


def as_of_literal(as_of: dt.datetime | None) -> Column:
    """A run time parameter as a column; the current time when not given."""
    if as_of is None:
        return F.localtimestamp()
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")  # as text: a datetime would pass through the machine's time zone
