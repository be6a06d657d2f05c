"""Scoring one run: raw exports in, tiered customers out.

:func:`score_run` builds one lazy plan and exposes its stages, so reports can
reuse them without recomputing anything by hand; Spark reuses the shared
exchanges when several stages end up in one query.
"""

from __future__ import annotations

from functools import cached_property
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import ScoringConfig
from tierwise.functions.formatting import with_default
from tierwise.operators import managers as mgr
from tierwise.operators import orders as ords
from tierwise.operators import scoring as sc
from tierwise.sources.exports import Exports
from tierwise.sources.roster import load_segments
from tierwise.sources.schemas import ORDER_FACT_COLUMNS, SNAPSHOT_COLUMNS
from tierwise.sources.storage import materialize


class OrderStages:
    """The order side of one or several runs, as lazy DataFrames: from the in-scope
    orders to the order facts.

    All run dates share one plan: orders are extracted once over the union of the
    dates' lookbacks and credited to their account and segment in one join; only then
    are they tagged with each run date they fall under and converted at its rates.
    """

    def __init__(self, exports: Exports, dates, config: ScoringConfig, keep_orders: bool = False):
        self.exports, self.config, self.dates = exports, config, sorted(set(dates))
        self.rules = exports.rules
        self.lookback_days = ords.extract_lookback(exports.rules)
        span = self.lookback_days + (self.dates[-1] - self.dates[0]).days
        roster = load_segments(exports.roster)
        self.customers, self.quarantine = roster.customers, roster.quarantine
        self.confirmed = ords.confirmed_orders(exports.orders, self.dates[-1], span, config)
        self.decoded_partners = ords.decode_relations(exports.partners)
        credited = ords.credit_orders(self.confirmed, self.decoded_partners, self.customers)
        if keep_orders:
            # Several jobs read these orders: credit them once.
            credited = self.confirmed = materialize(credited)
        self.latest_rates = ords.latest_rates(exports.rates, self.dates, config)
        self.base_rate = ords.base_rate(exports.currencies, self.latest_rates, self.dates, config)
        self.scoring_orders = self.dated(credited.where(F.col("account_id").isNotNull()))

    def dated(self, orders: DataFrame) -> DataFrame:
        """Orders tagged with their run dates and converted at those dates' rates."""
        tagged = ords.dated_extract(orders, self.dates, self.lookback_days)
        return ords.convert_currency(tagged, self.latest_rates, self.base_rate)

    @cached_property
    def facts(self) -> DataFrame:
        return self.scoring_orders.select(
            "snapshot_date",
            "order_id",
            F.col("account_id").alias("partner_id"),
            F.col("date_order").alias("order_date"),
            "amount_gtq",
            "segment",
        )

    @cached_property
    def window_orders(self) -> DataFrame:
        """Order facts inside their own segment's lookback; the cutoff midnight is in."""
        windows = self.rules.select("segment", "window_days")
        cutoff = F.date_sub(F.col("snapshot_date"), F.col("window_days")).cast("timestamp_ntz")
        return self.facts.join(F.broadcast(windows), "segment").where(F.col("order_date") >= cutoff)

    @cached_property
    def converted(self) -> DataFrame:
        """Every in-scope order with a partner, credited to its account whether that is
        on the roster or not, and converted."""
        return self.dated(ords.roll_up_accounts(self.confirmed, self.decoded_partners))


class ScoredRun(OrderStages):
    """Every stage of one scoring plan, as DataFrames.

    Stages are built on first use and stay lazy, but for the per-customer base: it is
    materialized once, which cuts the long lineage that its many consumers would
    otherwise re-plan and re-run.
    """

    _keys = ("snapshot_date", "segment")
    _manager_keys = ("snapshot_date", "segment", "am_name")

    @cached_property
    def activity(self) -> DataFrame:
        return sc.account_activity(sc.account_orders(self.scoring_orders, self.rules), self.config)

    @cached_property
    def rfm(self) -> DataFrame:
        """Recency, frequency and spend of every customer with a window order."""
        customers = self.customers.select(F.col("partner_id").alias("account_id"), "segment")
        return (
            self.activity.where(F.col("F") > 0)
            .join(customers, "account_id")
            .select("snapshot_date", F.col("account_id").alias("partner_id"), "segment", "last_order", "R_days", "F", "M_gtq")
        )

    @cached_property
    def active_managers(self) -> DataFrame:
        return mgr.active_managers(self.exports.employees, self.exports.contracts, self.config)

    @cached_property
    def assigned(self) -> DataFrame:
        return mgr.assigned_managers(self.customers, self.decoded_partners)

    @cached_property
    def with_managers(self) -> DataFrame:
        per_date = self.customers.withColumn("snapshot_date", F.explode(ords.run_dates_column(self.dates)))
        return materialize(sc.customer_base(per_date, self.rules, self.activity, self.assigned))

    @cached_property
    def filled(self) -> DataFrame:
        return self.with_managers.drop("am_name")

    @cached_property
    def ranked(self) -> DataFrame:
        return sc.percentile_ranks(self.with_managers, self._keys)

    @cached_property
    def thresholds(self) -> DataFrame:
        return sc.manager_thresholds(self.with_managers, self.config, self._manager_keys)

    @cached_property
    def flagged(self) -> DataFrame:
        return sc.flag_high_value(self.ranked, self.thresholds, self._manager_keys)

    @cached_property
    def scored(self) -> DataFrame:
        return mgr.flag_active_manager(sc.tier_customers(self.flagged), self.active_managers)

    @cached_property
    def audit(self) -> DataFrame:
        return sc.threshold_audit(self.flagged, self.thresholds, keys=self._manager_keys)

    @cached_property
    def snapshot(self) -> DataFrame:
        return snapshot_rows(self.scored)


def snapshot_rows(scored: DataFrame, as_of: date | None = None) -> DataFrame:
    """The 15 stored snapshot columns in order and type; missing counts, days
    and scores are stored as 0. The date is ``as_of`` or the rows' own
    ``snapshot_date``."""
    day = F.lit(as_of) if as_of is not None else F.col("snapshot_date")
    return scored.select(
        day.cast("date").alias("snapshot_date"),
        F.col("partner_id").cast("bigint"),
        F.col("partner_name").cast("string"),
        F.col("am_name").cast("string"),
        F.col("is_active_am").cast("boolean"),
        F.col("segment").cast("string"),
        F.col("window_days").cast("bigint"),
        F.col("active_in_window").cast("boolean"),
        with_default("R_days", 0, "bigint").alias("R_days"),
        with_default("F", 0, "bigint").alias("F"),
        with_default("M_gtq", 0.0, "double").alias("M_gtq"),
        with_default("R_score", 0, "bigint").alias("R_score"),
        with_default("F_score", 0, "bigint").alias("F_score"),
        with_default("M_score", 0, "bigint").alias("M_score"),
        F.col("tier").cast("string"),
    ).select(*SNAPSHOT_COLUMNS)


def score_runs(exports: Exports, dates, config: ScoringConfig | None = None, keep_orders: bool = False) -> ScoredRun:
    """Score and tier every configured roster customer at each run date, all in one plan
    keyed by ``snapshot_date``. ``keep_orders`` credits the orders to their accounts once
    and keeps the result, for callers that run several jobs over them."""
    return ScoredRun(exports, dates, config or ScoringConfig(), keep_orders)


def score_run(exports: Exports, as_of: date, config: ScoringConfig | None = None, keep_orders: bool = False) -> ScoredRun:
    """Score and tier every configured roster customer at ``as_of``."""
    return score_runs(exports, [as_of], config, keep_orders)


def build_order_facts(
    exports: Exports, as_of: date, config: ScoringConfig | None = None
) -> DataFrame:
    """The order fact table of a run, without scoring anything."""
    return OrderStages(exports, [as_of], config or ScoringConfig()).facts.select(*ORDER_FACT_COLUMNS)


def rfm_snapshot(exports: Exports, as_of: date, config: ScoringConfig | None = None) -> DataFrame:
    """Scored, tiered customers at ``as_of`` in the stored snapshot form."""
    return score_run(exports, as_of, config).snapshot
