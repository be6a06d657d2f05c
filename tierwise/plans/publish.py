"""Publishing a run: compute once, replace the run's date in the histories, reload the
order fact table, and record how many rows every stage had."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import ScoringConfig
from tierwise.plans.snapshot import ScoredRun, score_run
from tierwise.sources import storage
from tierwise.sources.exports import Exports
from tierwise.sources.storage import materialize

STAGES = (
    "roster",
    "active_managers",
    "raw_orders",
    "segmented_orders",
    "snapshot_rows",
    "order_rows",
    "threshold_rows",
)


def _funnel(run: ScoredRun, facts: DataFrame, snapshot: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One row per stage. Every table is counted once; a stage without rows counts 0.
    All segmented orders are written, so one count serves both stages."""
    counted = [
        (run.customers, ["roster"]),
        (run.active_managers, ["active_managers"]),
        (run.confirmed, ["raw_orders"]),
        (facts, ["segmented_orders", "order_rows"]),
        (snapshot, ["snapshot_rows"]),
        (thresholds, ["threshold_rows"]),
    ]

    def rows(table: DataFrame, stages: list[str]) -> DataFrame:
        places = F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(STAGES.index(s) + 1).alias("stage_pos")) for s in stages])
        total = table.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        return total.select(F.explode(places).alias("s"), "n").select("s.stage", "s.stage_pos", "n")

    return reduce(DataFrame.unionByName, [rows(*c) for c in counted])


def run_counts(run: ScoredRun) -> DataFrame:
    """Row funnel of an unpublished run: roster, active managers, in-scope
    orders, segmented orders, snapshot rows, order rows and threshold rows."""
    return _funnel(run, run.facts, run.snapshot, run.audit)


def publish_run(
    spark: SparkSession,
    exports: Exports,
    as_of: date,
    database: str,
    location: str,
    config: ScoringConfig | None = None,
) -> ScoredRun:
    """Score ``as_of`` and publish it.

    Creates missing tables, reloads the order fact table, then replaces the run date in
    the snapshot, threshold and quarantine histories, and at last in the funnel log,
    which counts what the tables then hold. Every write replaces a whole date or table,
    so a rerun, or a run after a stop part-way, leaves the tables as one clean run does.
    """
    storage.init_tables(spark, database, location)
    # The writes are separate jobs, so what they share is computed once and kept.
    run = score_run(exports, as_of, config, keep_orders=True)
    storage.replace_order_facts(spark, database, run.facts)
    run.flagged = materialize(run.flagged)
    storage.write_snapshot(spark, database, run.snapshot, as_of)
    storage.write_thresholds(spark, database, run.audit, as_of)
    storage.write_quarantine(spark, database, run.quarantine, as_of)
    own_date = F.col("snapshot_date") == F.lit(as_of)
    funnel = _funnel(
        run,
        storage.load_order_facts(spark, database),
        storage.load_snapshots(spark, database).where(own_date),
        storage.load_thresholds(spark, database).where(own_date),
    )
    storage.write_funnel(spark, database, funnel, as_of)
    return run
