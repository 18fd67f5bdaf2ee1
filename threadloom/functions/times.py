"""Column expressions for epoch seconds, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadloom.functions.numbers import floor_div
from threadloom.settings import EventWindow

SECONDS_PER_DAY = 86_400

# From the first second of year 1 to the last second of year 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def valid_time(seconds: Column) -> Column:
    """Return the epoch seconds, or null if outside years 1 to 9999 (e.g. a timestamp given in microseconds)."""
    return F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds)


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if :func:`valid_time` rejects the value."""
    return F.date_from_unix_date(
        floor_div(valid_time(seconds), SECONDS_PER_DAY).cast("int")
    )


def in_window(seconds: Column, window: EventWindow) -> Column:
    """Check whether a timestamp falls within the window. Both bounds are exclusive."""
    return (seconds > window.after) & (seconds < window.before)
