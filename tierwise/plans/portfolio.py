"""The portfolio screen end to end: latest tiers, movement, period metrics and
filters over the stored history and an order fact table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import ScoringConfig
from tierwise.operators import history as hist
from tierwise.operators import portfolio as pf
from tierwise.plans.snapshot import build_order_facts
from tierwise.sources import storage
from tierwise.sources.exports import Exports


@dataclass(frozen=True)
class PortfolioRun:
    compared: DataFrame
    facts: DataFrame
    view: DataFrame


def portfolio_view(
    history: DataFrame,
    facts: DataFrame,
    date_from: date,
    date_to: date,
    today: date,
    manager: str | None = None,
    segments: Sequence[str] = (),
    tiers: Sequence[str] = (),
    config: ScoringConfig | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Latest stored tiers with previous tier, movement and period metrics,
    filtered by manager, segments and tiers."""
    config = config or ScoringConfig()
    compared = hist.compare_snapshots(history)
    attached = pf.attach_period_metrics(compared, facts, date_from, date_to, today, config, first_day)
    return pf.filter_portfolio(attached, manager, segments, tiers)


def portfolio_run(
    history: DataFrame,
    exports: Exports,
    as_of: date,
    date_from: date,
    date_to: date,
    manager: str | None,
    segments: Sequence[str],
    tiers: Sequence[str],
    config: ScoringConfig | None = None,
) -> PortfolioRun:
    """The portfolio view with order facts computed from the exports at
    ``as_of`` (the same rows a published run would hold)."""
    config = config or ScoringConfig()
    facts = build_order_facts(exports, as_of, config)
    view = portfolio_view(history, facts, date_from, date_to, as_of, manager, segments, tiers, config)
    return PortfolioRun(compared=hist.compare_snapshots(history), facts=facts, view=view)


def published_portfolio(
    spark: SparkSession,
    database: str,
    today: date,
    manager: str | None = None,
    segments: Sequence[str] = (),
    tiers: Sequence[str] = (),
    config: ScoringConfig | None = None,
) -> DataFrame:
    """The portfolio view over the published tables alone, for the default period.

    Exports play no part, so the view shows what was published however they change. Of
    the history only the two latest dates' partitions are read, and of the order facts
    only the period; finding the dates first reads nothing but the date columns.
    """
    config = config or ScoringConfig()
    facts = storage.load_order_facts(spark, database)
    days = pf.order_date_bounds(facts, today, config).first()
    return portfolio_view(
        storage.load_snapshots(spark, database), facts, days["default_from"], days["default_to"], today,
        manager, segments, tiers, config, first_day=days["min_date"],
    )
