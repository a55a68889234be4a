"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def subtract_months(timestamp: Column | str, months: int) -> Column:
    """Subtract calendar months, preserving the time of day and clamping to the end of the month."""
    utc_date = to_utc_date(timestamp)
    days = F.datediff(utc_date, F.add_months(utc_date, -months))
    return F.timestamp_micros(F.unix_micros(timestamp) - days * MICROS_PER_DAY)
