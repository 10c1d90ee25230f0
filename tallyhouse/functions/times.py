"""Date and time helpers. Timestamps are normalized to naive UTC regardless of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"\d\d:\d\d:\d\d(\.\d+)?"
OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def utc(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff][offset]`` into a UTC ``timestamp_ntz``.

    Values without an offset are treated as UTC, and invalid values become null. A plain cast is not enough:
    ``timestamp_ntz`` drops the offset, and ``timestamp`` defaults to the session time zone.
    """
    naive_pattern = f"^{DATE_PATTERN}[ T]{CLOCK_PATTERN}"
    with_offset = F.when(text.rlike(rf"{naive_pattern}{OFFSET_PATTERN}\z"), text)
    with_offset = with_offset.when(
        text.rlike(rf"{naive_pattern}\z"), F.concat(text, F.lit("Z"))
    )
    return to_utc_timestamp_ntz(with_offset.try_cast("timestamp"))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` column to a UTC ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def week_of(date: Column | str) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return F.trunc(date, "week")


def to_naive_utc(timestamp: dt.datetime | None = None) -> dt.datetime:
    """Convert a datetime (default: now) to naive UTC. Naive input is assumed to be UTC."""
    timestamp = timestamp or dt.datetime.now(dt.UTC)
    return (
        timestamp.astimezone(dt.UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return the dates from ``start`` to ``end`` inclusive, or an empty list if ``end`` is before ``start``."""
    return [start + dt.timedelta(offset) for offset in range((end - start).days + 1)]
