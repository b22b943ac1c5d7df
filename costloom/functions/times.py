"""Date and time arithmetic on UTC values stored as TIMESTAMP_NTZ.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and shift
hours around DST transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
    window,
)

from costloom.params import Grain, TimeLevel

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def floor_time(time_col: str, step: timedelta) -> Column:
    """Round a timestamp column down to a multiple of ``step``.

    A tumbling window uses integer arithmetic and is several times faster than ``date_trunc``. Spark
    allows only one per ``select`` and drops rows with null timestamps, so nulls are filled with a
    placeholder and restored afterwards.
    """
    non_null_time = expr(f"coalesce({time_col}, TIMESTAMP_NTZ '1970-01-01')")
    start = window(non_null_time, f"{step // MICROSECOND} microseconds")["start"]
    return when(isnotnull(time_col), start)


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp column to the start of the hour."""
    return floor_time(time_col, HOUR)


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the time between two timestamps as a fractional multiple of ``unit``."""
    return call_function("div", end - start, interval(MICROSECOND)) / (
        unit // MICROSECOND
    )


def to_micros(time_col: str) -> Column:
    """Convert a timestamp column to integer microseconds since 0001-01-01."""
    return expr(f"({time_col} - TIMESTAMP_NTZ '0001-01-01') div INTERVAL 1 MICROSECOND")


def truncate_to_period(time_col: str, grain: Grain) -> Column:
    """Truncate a date or timestamp column to the first day of its period.

    Weeks start on Monday. An unknown grain is treated as "Day".
    """
    day = col(time_col).cast("date")
    return trunc(day, grain) if grain in ("Week", "Month", "Quarter", "Year") else day


def month_of(time_col: str) -> Column:
    """Return the first day of the month, aliased as ``month``."""
    return truncate_to_period(time_col, "Month").alias("month")


def explode_periods(time_col: str, grains: Iterable[Grain]) -> Column:
    """Generate a ``(grain, time_key)`` row for each grain."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            truncate_to_period(time_col, grain).alias("time_key"),
        )
        for grain in grains
    ]
    return inline(array(*periods))


def hour_or_day(hour_col: str, level: TimeLevel) -> Column:
    """Return an hour-truncated column unchanged for level "HOUR", otherwise cast it to a date."""
    return col(hour_col) if level == "HOUR" else truncate_to_period(hour_col, "Day")
