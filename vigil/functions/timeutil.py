"""Calendar fields in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall(ts: Column) -> Column:
    """Shift an instant so that session-zone calendar functions read its UTC wall time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_format(ts: Column, fmt: str) -> Column:
    return F.date_format(utc_wall(ts), fmt)


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall(ts))


def epoch_ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)
