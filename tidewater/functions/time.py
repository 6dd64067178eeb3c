"""Time helpers: epoch conversions, day and hour text, window alignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_duration(value) -> int:
    """Seconds of a duration given as a number or text such as ``'5 minutes'``."""
    if isinstance(value, (int, float)):
        return int(value)
    units = {"s": 1, "sec": 1, "second": 1, "seconds": 1, "m": 60, "min": 60, "minute": 60,
             "minutes": 60, "h": 3600, "hour": 3600, "hours": 3600, "d": 86400, "day": 86400,
             "days": 86400}
    number, unit = str(value).split()
    return int(float(number) * units[unit.lower()])


def hour_text(ts: Column) -> Column:
    """Two-digit hour of a timestamp in the session zone."""
    return F.date_format(ts, "HH")


def truncate_to_millis(ts: Column) -> Column:
    """Drop sub-millisecond precision."""
    return F.timestamp_millis(F.unix_millis(ts))


def as_timestamp(ts: Column) -> Column:
    """A timestamp column as ``TIMESTAMP`` (local-time values read as UTC wall time)."""
    return ts.cast("timestamp")
