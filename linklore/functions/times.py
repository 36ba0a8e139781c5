"""Timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_micros, unix_seconds


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the ``duration``-long window containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))
