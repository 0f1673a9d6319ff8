"""Time-zone-independent timestamp expressions. Meters record local time without a time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert their input through the session
time zone, which shifts timestamps near a daylight-saving transition. These expressions return the
same result in every session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def month_of(timestamp: str | Column) -> Column:
    """Return the first day of the timestamp's month as a date, comparable with ``file_month``."""
    return F.trunc(F.to_date(timestamp), "month")


def month_start(timestamp: str | Column) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return month_of(timestamp).cast("timestamp_ntz")


def month_index(timestamp: str | Column) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def iso_weekday(timestamp: str | Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(timestamp) + 1


def to_epoch_seconds(timestamp: str) -> Column:
    """Return the wall-clock seconds since 1970-01-01 00:00:00."""
    return (F.col(timestamp) - timestamp_ntz_literal(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return timestamp_ntz_literal(_EPOCH) + seconds.cast("interval second")


def trip_seconds() -> Column:
    """Return the trip duration in seconds; negative if the meter's clock was set back."""
    return F.expr("CAST(dropoff_datetime - pickup_datetime AS long)")


def has_plausible_duration() -> Column:
    """Check that a trip lasts one minute to three hours, as expected with a working clock."""
    return trip_seconds().between(MINUTE, 3 * HOUR)


def months_late() -> Column:
    """Return the calendar months from pickup to ``file_month``: 0 if on time, negative if early."""
    return month_index("file_month") - month_index("pickup_datetime")
