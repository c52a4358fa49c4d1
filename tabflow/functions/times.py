"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000


def floor_time(timestamp: Column, interval_seconds: int) -> Column:
    """Round `timestamp` down to a multiple of `interval_seconds`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(interval_seconds * MICROS_PER_SECOND))
    )


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add a possibly fractional number of seconds to `timestamp`, rounding to the nearest microsecond."""
    return timestamp_micros(
        unix_micros(timestamp) + floor(seconds.cast("double") * MICROS_PER_SECOND + 0.5)
    )


def ticks_between(start: Column, end: Column, interval_seconds: int) -> Column:
    """Return the timestamps in `[start, end)` that are multiples of `interval_seconds`, or null if there are none."""
    step_micros = interval_seconds * MICROS_PER_SECOND
    first = timestamp_micros(
        unix_micros(start) + pmod(-unix_micros(start), lit(step_micros))
    )
    last = timestamp_micros(unix_micros(end) - 1)
    return when(
        first <= last,
        sequence(first, last, make_dt_interval(secs=lit(interval_seconds))),
    )
