"""UTC time arithmetic on epoch milliseconds, so that results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
MICROS_PER_MS = 1000


def floor_to(value: Column, unit: int) -> Column:
    """Round ``value`` down to a multiple of ``unit``. Negative values round toward negative infinity."""
    return value - F.pmod(value, unit)


def period_start(timestamp: Column | str, unit_ms: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC minute, hour or day."""
    return F.timestamp_millis(floor_to(F.unix_millis(timestamp), unit_ms))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return F.date_from_unix_date(F.floor(F.unix_millis(timestamp) / DAY_MS).cast("int"))


def format_utc_time(epoch_ms: Column) -> Column:
    """Format the UTC time of day as ``HH:MM:SS``. Any 64-bit value is supported."""
    ms_of_day = F.pmod(epoch_ms, DAY_MS)
    parts = (F.floor(ms_of_day / unit) % 60 for unit in (HOUR_MS, MINUTE_MS, SECOND_MS))
    hours, minutes, seconds = (F.lpad(part.cast("string"), 2, "0") for part in parts)
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), seconds)


def plus_ms(timestamp: Column | str, duration_ms: int) -> Column:
    """Add a fixed duration to ``timestamp``, preserving microsecond precision."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration_ms * MICROS_PER_MS)
