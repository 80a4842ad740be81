"""Epoch-aligned time bins computed with exact integer arithmetic on microseconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600,
          "day": 86400, "days": 86400}


def duration_seconds(duration: str | int) -> int:
    """Seconds in a duration such as ``"1 minute"``, ``"2 minutes"`` or ``"1 hour"``."""
    if isinstance(duration, int):
        return duration
    amount, unit = duration.strip().split()
    return int(amount) * _UNITS[unit.lower()]


def bin_start(ts: Column | str, width: str | int) -> Column:
    """Start of the epoch-aligned bin of ``width`` holding ``ts``: the same start Spark's tumbling
    ``window`` gives, as a plain column so that grouping and joining on it can share partitioning."""
    micros = duration_seconds(width) * 1_000_000
    u = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def shift(ts: Column | str, width: str | int, times: int = 1) -> Column:
    """``ts`` moved by ``times`` bin widths."""
    micros = duration_seconds(width) * 1_000_000 * times
    return F.timestamp_micros(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) + F.lit(micros))


def utc_time(value) -> Column:
    """A literal timestamp. A Python time without a zone is UTC, whatever the zone of the machine."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session time zone, which the lake pins to UTC."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)
