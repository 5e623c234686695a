"""Date and timestamp expressions.

Departure and arrival times are airport-local, so they stay ``timestamp_ntz`` throughout and are
never converted through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farewatch.functions import ColumnOrName, column

# A plain cast would also accept padded strings, single-digit months and year 0.
_DATE_REGEX = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_PATTERN = rf"\A{_DATE_REGEX}\z"
_TIMESTAMP_PATTERN = rf"\A{_DATE_REGEX}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd`` as a date, returning null if invalid."""
    text = column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_time(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ss`` as ``timestamp_ntz``, returning null if invalid."""
    text = column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return column(timestamp).cast("date")


def format_fetch_date(timestamp: ColumnOrName | None = None) -> Column:
    """Format the date of ``timestamp`` (by default today) as ``yyyy-MM-dd`` for folder names."""
    return (F.current_date() if timestamp is None else date_of(timestamp)).cast(
        "string"
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    seconds = F.unix_micros(column(timestamp)).cast("decimal(19, 0)") / 1_000_000
    return F.expr(_EPOCH) + seconds.cast("decimal(19, 6)").cast("interval second")


def epoch_days(date: ColumnOrName) -> Column:
    """Return days since the Unix epoch, for window frames that span a range of calendar days."""
    return F.unix_date(column(date))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole wall-clock seconds since the Unix epoch."""
    return (column(timestamp) - F.expr(_EPOCH)).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed wall-clock seconds from ``start`` to ``end``, including fractions."""
    return (column(end) - column(start)).cast("decimal(18, 6)").cast("double")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed wall-clock minutes from ``start`` to ``end``, at one-second precision."""
    return (column(end) - column(start)).cast("bigint") / 60
