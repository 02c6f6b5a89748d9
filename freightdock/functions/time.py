"""Date and time helpers for TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECONDS_PER_HOUR = 3_600_000_000


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(col_name: str) -> Column:
    """Return the first day of the month for a timestamp column."""
    return F.trunc(F.col(col_name).cast("date"), "month")


def hour_start(col_name: str) -> Column:
    """Truncate a timestamp column to the hour."""
    midnight = F.col(col_name).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(col_name))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return _whole_units_between(start, end, "0.000001") / _MICROSECONDS_PER_HOUR


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return _whole_units_between(start, end, "1")


def _whole_units_between(start: Column, end: Column, unit_seconds: str) -> Column:
    return F.call_function(
        "div", end - start, F.expr(f"INTERVAL '{unit_seconds}' SECOND")
    )
