"""Day arithmetic on wall-clock (zone-free) timestamps."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_start(day: date, offset_days: int = 0) -> Column:
    """Midnight of ``day + offset_days`` as a TIMESTAMP_NTZ literal."""
    return F.lit(day + timedelta(days=offset_days)).cast("timestamp_ntz")


def next_day_start(day: date) -> Column:
    """Exclusive end of ``day``: midnight of the following day."""
    return day_start(day, 1)


def recency_days(reference: date | Column, ts: Column | str) -> Column:
    """Whole days from ``ts`` to the reference date's midnight, rounded down.

    10:00 on the reference date gives -1, its midnight 0, 15:00 the day before 0
    and midnight the day before 1. ``datediff`` alone would round toward the
    calendar date and give 0 and 1 for the first and third cases.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    ref = F.lit(reference) if isinstance(reference, date) else reference
    calendar_day = F.to_date(ts)
    past_midnight = (ts > calendar_day.cast("timestamp_ntz")).cast("bigint")
    return (F.datediff(ref, calendar_day) - past_midnight).cast("bigint")
