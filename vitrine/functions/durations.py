"""Durations between zone-free timestamps and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.address import ColumnOrName, _col

SECONDS_PER_UNIT = {"seconds": 1, "hours": 3600, "days": 86400}


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed whole seconds from ``start`` to ``end`` (each end truncated to the
    second first); NULL when either is NULL. On ``timestamp_ntz`` input
    ``unix_timestamp`` reads the wall clock as UTC, so the result does not
    depend on the session time zone."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: str = "days") -> Column:
    """Signed elapsed time as a double in ``unit`` ('seconds', 'hours', 'days')."""
    return elapsed_seconds(start, end) / F.lit(float(SECONDS_PER_UNIT[unit]))


def year_month(ts: ColumnOrName) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(_col(ts), "yyyy-MM")
