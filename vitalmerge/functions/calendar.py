"""Calendar buckets of timestamps, as dates (``trunc`` keeps timestamp_ntz zone-free)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("month", "quarter", "year")


def period_start(col: Column, grain: str) -> Column:
    """First day of the month, quarter or year containing ``col``, as a date."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    return F.trunc(col, grain)


def month_start(col: Column) -> Column:
    return period_start(col, "month")


def quarter_start(col: Column) -> Column:
    return period_start(col, "quarter")


def clock_time(value: datetime) -> Column:
    """A given time as the zone-free value it reads as, whatever zones driver and session are in."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds between two zone-free times, as a decimal; daylight saving plays no part."""
    return (later - earlier).cast("interval second").cast("decimal(20,6)")
