"""Rebuilding and publishing the snapshot series for past run dates from the current
exports.

Dates are scored together in one plan keyed by ``snapshot_date``, which reads the
orders once. A date's rows depend only on its own orders and rates, never on another
date, so a long series can be cut into batches of dates at will.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import ScoringConfig
from tierwise.plans.snapshot import score_runs
from tierwise.sources import storage
from tierwise.sources.exports import Exports

#: Run dates scored in one plan. Each order is repeated for every date that it counts
#: for, so this bounds the size of the shuffles.
BATCH_DATES = 8


def fortnightly_dates(first: date, last: date, step_days: int = 14) -> list[date]:
    """Run dates every ``step_days`` from ``first`` up to ``last`` inclusive."""
    out = []
    day = first
    while day <= last:
        out.append(day)
        day += timedelta(days=step_days)
    return out


def date_batches(dates: Iterable[date]) -> list[list[date]]:
    """The distinct dates, oldest first, in batches of neighbours."""
    days = sorted(set(dates))
    return [days[k : k + BATCH_DATES] for k in range(0, len(days), BATCH_DATES)]


def snapshot_backfill(
    exports: Exports, dates: Iterable[date], config: ScoringConfig | None = None
) -> DataFrame:
    """Snapshot rows for every date in ``dates``, as each run would have stored
    them with today's exports (rates on or before each date)."""
    return reduce(DataFrame.unionByName, [score_runs(exports, days, config).snapshot for days in date_batches(dates)])


def publish_backfill(
    spark: SparkSession,
    exports: Exports,
    dates: Iterable[date],
    database: str,
    location: str,
    config: ScoringConfig | None = None,
) -> None:
    """Replace the stored snapshot of every date in ``dates`` by the rebuilt one.

    Each date is replaced by a write of its own; all others stay as stored, those between
    two run dates included. A date without new rows ends up empty. After a stop, finished
    dates are new and the others untouched; running again, in any order, gives the same
    history as one clean run. To go on where a run stopped, pass the remaining dates.
    """
    storage.init_tables(spark, database, location)
    for days in date_batches(dates):
        rebuilt = storage.materialize(score_runs(exports, days, config).snapshot)
        for day in days:
            storage.write_snapshot(spark, database, rebuilt.where(F.col("snapshot_date") == F.lit(day)), day)
