"""Runnable jobs over a folder of exports.

Each function takes a SparkSession and the folder holding the exports
(``<folder>/<table>.parquet``) and returns a lazy DataFrame. Run parameters
default to :class:`tierwise.config.RunParameters`; pass another instance to
score a different date, period or manager.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import RunParameters
from tierwise.functions.formatting import format_amount as format_amount_expr
from tierwise.functions.formatting import share_pct as share_pct_expr
from tierwise.functions.formatting import with_default as with_default_expr
from tierwise.functions.scoring import assign_tier as assign_tier_expr
from tierwise.functions.scoring import score_bucket as score_bucket_expr
from tierwise.operators import follow_up as follow
from tierwise.operators import history as hist
from tierwise.operators import managers as mgr
from tierwise.operators import orders as ords
from tierwise.operators import portfolio as pf
from tierwise.operators import reports as rep
from tierwise.operators import scoring as sc
from tierwise.plans.backfill import snapshot_backfill as backfill_plan
from tierwise.plans.backfill import fortnightly_dates
from tierwise.plans.portfolio import PortfolioRun, portfolio_run
from tierwise.plans.publish import run_counts as run_counts_plan
from tierwise.plans.snapshot import OrderStages, ScoredRun, score_run
from tierwise.sources.exports import (
    Exports,
    export_path,
    load_exports,
    load_history,
    load_threshold_history,
    scan_source,
)
from tierwise.sources.roster import load_segments as load_segments_op
from tierwise.sources.schemas import ERP_RATES, ORDER_FACT_COLUMNS

DEFAULT = RunParameters()


def _exports(spark: SparkSession, source_dir: str, *tables: str) -> Exports:
    """The exports; only the named ones are checked, or all."""
    return load_exports(spark, source_dir, tables or None)


def _run(spark: SparkSession, source_dir: str, params: RunParameters) -> ScoredRun:
    return score_run(_exports(spark, source_dir), params.as_of, params.config)


def _facts(run: ScoredRun) -> DataFrame:
    return run.facts.select(*ORDER_FACT_COLUMNS)


def _portfolio(
    spark: SparkSession, source_dir: str, params: RunParameters, filtered: bool = True
) -> PortfolioRun:
    exports = _exports(spark, source_dir)
    return portfolio_run(
        load_history(spark, source_dir),
        exports,
        params.as_of,
        params.period_from,
        params.period_to,
        params.manager if filtered else None,
        params.segments if filtered else (),
        params.tiers if filtered else (),
        params.config,
    )


# ---------------------------------------------------------------- sources


def scan_rates(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The rate export scoped to the order companies and to rates dated on or
    before the run date, read with its declared schema."""
    return scan_source(
        spark,
        export_path(source_dir, "erp_rates"),
        ERP_RATES,
        predicate=F.col("rate_date") <= F.lit(params.as_of),
        columns=["rate_id", "currency_id", "rate_date", "rate", "company_id"],
        companies=params.config.order_companies,
    )


def load_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The validated roster: one row per accepted customer."""
    return load_segments_op(_exports(spark, source_dir, "roster").roster).customers


def roster_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster ids rejected for conflicting rows, with their row counts."""
    return load_segments_op(_exports(spark, source_dir, "roster").roster).quarantine


def decode_relations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each partner's account and salesperson relations split into ids and names."""
    return ords.decode_relations(_exports(spark, source_dir, "partners").partners)


# ---------------------------------------------------------------- orders


def confirmed_orders(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """In-scope orders of the run: confirmed, in the order companies, within the
    longest lookback."""
    ex = _exports(spark, source_dir, "orders", "rules")
    return ords.confirmed_orders(
        ex.orders, params.as_of, ords.extract_lookback(ex.rules), params.config
    )


def roll_up_accounts(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """In-scope orders credited to their account, one hop up."""
    return _run(spark, source_dir, params).converted.select("order_id", "partner_id", "account_id")


def latest_rates(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The latest usable rate per currency at the run date."""
    rates = _exports(spark, source_dir, "rates").rates
    return ords.latest_rates(rates, [params.as_of], params.config).drop("snapshot_date")


def base_rate(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The reporting currency's latest rate (1.0 when missing)."""
    ex = _exports(spark, source_dir, "currencies", "rates")
    latest = ords.latest_rates(ex.rates, [params.as_of], params.config)
    return ords.base_rate(ex.currencies, latest, [params.as_of], params.config).drop("snapshot_date")


def convert_currency(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """In-scope orders with their amount converted to the reporting currency."""
    return _run(spark, source_dir, params).converted.select(
        "order_id", "currency_id", "amount_untaxed", "amount_gtq"
    )


def attach_segment(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Rolled-up orders tagged with their account's roster segment."""
    run = _run(spark, source_dir, params)
    tagged = ords.attach_segment(run.confirmed, run.decoded_partners, run.customers)
    return tagged.select("order_id", "account_id", "segment")


def order_facts(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The order fact table of the run."""
    return _facts(_run(spark, source_dir, params))


def segment_window_orders(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Order facts inside their own segment's lookback."""
    return _run(spark, source_dir, params).window_orders.select(
        "order_id", "partner_id", "order_date", "amount_gtq", "segment", "window_days"
    )


def recency_days(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Whole days from every distinct order to the run date's midnight."""
    return ords.order_recency(_exports(spark, source_dir, "orders").orders, params.as_of)


def window_bounds(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Each segment's lookback bounds for the run date."""
    return ords.window_bounds(_exports(spark, source_dir, "rules").rules, params.as_of)


def distinct_keys(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Distinct employees with open contracts and distinct ordering partners."""
    ex = _exports(spark, source_dir, "contracts", "orders", "rules")
    confirmed = ords.confirmed_orders(
        ex.orders, params.as_of, ords.extract_lookback(ex.rules), params.config
    )
    return ords.distinct_keys(ex.contracts, confirmed, params.config)


# ---------------------------------------------------------------- managers


def active_managers(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Names of managers with an open contract."""
    ex = _exports(spark, source_dir, "employees", "contracts")
    return mgr.active_managers(ex.employees, ex.contracts, params.config)


def assigned_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each roster customer's own assigned manager."""
    ex = _exports(spark, source_dir, "roster", "partners")
    customers = load_segments_op(ex.roster).customers
    return mgr.assigned_managers(customers, ords.decode_relations(ex.partners))


def last_order_seller(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The seller on each account's latest in-scope order."""
    return mgr.last_order_seller(_run(spark, source_dir, params).converted)


def resolve_managers(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The manager of every roster customer, with fallbacks."""
    run = _run(spark, source_dir, params)
    return mgr.resolve_managers(run.customers, run.assigned, mgr.last_order_seller(run.converted))


def flag_active_manager(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Whether each scored customer's manager is active."""
    return _run(spark, source_dir, params).snapshot.select("partner_id", "am_name", "is_active_am")


def manager_coverage(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Distinct managers and customers with a manager against roster size."""
    run = _run(spark, source_dir, params)
    managers = mgr.resolve_managers(run.customers, run.assigned, mgr.last_order_seller(run.converted))
    return rep.manager_coverage(managers)


# ---------------------------------------------------------------- scoring


def customer_rfm(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Recency, frequency and spend of every customer with a window order."""
    return _run(spark, source_dir, params).rfm.drop("snapshot_date")


def fill_inactive(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Metrics of every configured roster customer, inactive ones filled."""
    return _run(spark, source_dir, params).filled.select(
        "partner_id", "segment", "window_days", "last_order", "R_days", "F", "M_gtq", "active_in_window"
    )


def customer_universe(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Active and inactive customers of the run, each once."""
    run = _run(spark, source_dir, params)
    active = run.rfm.select(
        "partner_id", "segment", F.lit(True).alias("active_in_window")
    )
    inactive = (
        run.customers.join(F.broadcast(run.rules.select("segment")), "segment")
        .join(active.select("partner_id"), "partner_id", "left_anti")
        .select("partner_id", "segment", F.lit(False).alias("active_in_window"))
    )
    return active.unionByName(inactive)


def percentile_ranks(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Tie-averaged ranks of recency, frequency and spend within each segment."""
    return _run(spark, source_dir, params).ranked.select(
        "partner_id", "segment", "R_pct", "F_pct", "M_pct"
    )


def score_bucket(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The 1-5 scores of every scored customer."""
    ranked = _run(spark, source_dir, params).ranked
    return ranked.select(
        "partner_id",
        score_bucket_expr("R_pct").alias("R_score"),
        score_bucket_expr("F_pct").alias("F_score"),
        score_bucket_expr("M_pct").alias("M_score"),
    )


def is_recent(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The recency flag of every scored customer."""
    return _run(spark, source_dir, params).scored.select("partner_id", "R_days", "recent_days", "high_R")


def is_frequent(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The frequency flag of every scored customer."""
    return _run(spark, source_dir, params).scored.select("partner_id", "F_pct", "high_F")


def assign_tier(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The three flags and the tier of every scored customer."""
    scored = _run(spark, source_dir, params).scored
    return scored.select(
        "partner_id",
        "high_R",
        "high_F",
        "high_M",
        assign_tier_expr("active_in_window", "high_R", "high_F", "high_M").alias("tier"),
    )


def manager_thresholds(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Spend threshold per segment and manager."""
    return _run(spark, source_dir, params).thresholds.select("segment", "am_name", "m_threshold_gtq")


def flag_high_value(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The high-value flag of every scored customer with its threshold."""
    return _run(spark, source_dir, params).flagged.select(
        "partner_id", "segment", "am_name", "M_gtq", "m_threshold", "high_M"
    )


def threshold_audit(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Each threshold with its active and above-threshold customer counts."""
    return _run(spark, source_dir, params).audit


def rfm_snapshot(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Scored, tiered customers of the run in stored snapshot form."""
    return _run(spark, source_dir, params).snapshot


def snapshot_rows(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The run's snapshot rows exactly as the sink stores them."""
    return _run(spark, source_dir, params).snapshot


def with_default(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Roster customers with missing metrics filled as the sink fills them."""
    run = _run(spark, source_dir, params)
    rfm = run.rfm.select(
        F.col("partner_id").alias("_rfm_partner_id"), "F", "M_gtq", "R_days"
    )
    joined = run.customers.join(rfm, F.col("partner_id") == F.col("_rfm_partner_id"), "left")
    return joined.select(
        "partner_id",
        with_default_expr("F", 0, "bigint").alias("F"),
        with_default_expr("M_gtq", 0.0, "double").alias("M_gtq"),
        with_default_expr("R_days", 0, "bigint").alias("R_days"),
    )


def share_pct(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Share of top-tier customers per configured segment."""
    run = _run(spark, source_dir, params)
    counts = run.snapshot.groupBy("segment").agg(
        F.count_if(F.col("tier") == F.lit("RFM")).alias("part"), F.count(F.lit(1)).alias("total")
    )
    joined = run.rules.select("segment").join(counts, "segment", "left")
    part = F.coalesce(F.col("part"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    return joined.select("segment", part.alias("part"), total.alias("total"), share_pct_expr(part, total).alias("pct"))


# ---------------------------------------------------------------- reports


def segment_activity(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Active and inactive customers per segment."""
    return rep.segment_activity(_run(spark, source_dir, params).snapshot)


def segment_quantiles(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Quartiles, median and 90th percentile per segment."""
    return rep.segment_quantiles(_run(spark, source_dir, params).filled, params.config)


def segment_flag_shares(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Recent and high-value customer shares per segment."""
    return rep.segment_flag_shares(_run(spark, source_dir, params).scored)


def segment_tier_mix(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Tier mix within each segment."""
    return rep.segment_tier_mix(_run(spark, source_dir, params).snapshot)


def global_summary(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Total, active and inactive scored customers."""
    return rep.global_summary(_run(spark, source_dir, params).snapshot)


def global_tier_mix(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Tier mix over all scored customers."""
    return rep.global_tier_mix(_run(spark, source_dir, params).snapshot)


def all_segments(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Roster, scored and order counts of every segment value."""
    run = _run(spark, source_dir, params)
    return rep.all_segments(run.customers, run.rules, run.snapshot, _facts(run))


def purchase_cycle(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT, q: float = 0.9) -> DataFrame:
    """The q quantile of days between consecutive orders per segment."""
    run = _run(spark, source_dir, params)
    return rep.purchase_cycle(_facts(run), run.rules, q)


def run_counts(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Row funnel of the run, stage by stage."""
    return run_counts_plan(_run(spark, source_dir, params))


def snapshot_backfill(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Snapshots recomputed for every fortnightly run date up to the run date."""
    dates = fortnightly_dates(date(2026, 9, 8), params.as_of)
    return backfill_plan(_exports(spark, source_dir), dates, params.config)


def stored_tier_audit(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Customers whose stored tier no longer follows from today's exports: every stored
    date is scored again and compared. Late orders and corrections show up here; the
    stored history stays as it is."""
    history = load_history(spark, source_dir)
    dates = [row[0] for row in history.select("snapshot_date").distinct().collect()]
    if not dates:
        return hist.tier_differences(history, history)
    return hist.tier_differences(history, backfill_plan(_exports(spark, source_dir), dates, params.config))


def unscored_buyers(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Accounts that buy but are not scored, with the reason and their spend, so that the
    roster can be completed."""
    ex = _exports(spark, source_dir, "orders", "partners", "roster", "rules", "currencies", "rates")
    run = OrderStages(ex, [params.as_of], params.config)
    return follow.unscored_buyers(run.converted, ex.partners, run.customers, run.quarantine, run.rules, params.config)


def recalibrate_recency(
    spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT, q: float = 0.9
) -> DataFrame:
    """Every scored customer's tier under recency limits taken from the segments' own
    purchase cycles, beside the present one. The rules stay as configured."""
    run = score_run(_exports(spark, source_dir), params.as_of, params.config, keep_orders=True)
    return follow.recalibrated_tiers(run.scored, rep.purchase_cycle(_facts(run), run.rules, q), run.rules)


# ---------------------------------------------------------------- history


def tier_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """From when to when each customer held each tier."""
    return hist.tier_spells(load_history(spark, source_dir))


def threshold_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored spend threshold and its change since the previous stored date."""
    return hist.threshold_trend(load_threshold_history(spark, source_dir))


def tier_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordinal rank of every stored tier label."""
    return hist.tier_ranks(load_history(spark, source_dir))


def snapshot_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest stored snapshot date and the one before it."""
    return hist.snapshot_dates(load_history(spark, source_dir))


def snapshot_at(spark: SparkSession, source_dir: str, day: date = date(2026, 11, 3)) -> DataFrame:
    """The stored snapshot of one date."""
    return hist.snapshot_at(load_history(spark, source_dir), day)


def compare_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest snapshot with previous tiers and movement."""
    return hist.compare_snapshots(load_history(spark, source_dir))


def movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each latest customer's movement label."""
    compared = hist.compare_snapshots(load_history(spark, source_dir))
    return compared.select("partner_id", "tier", "tier_prev", "movimiento")


def tier_transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per (previous tier, current tier)."""
    return hist.tier_transition_matrix(hist.compare_snapshots(load_history(spark, source_dir)))


def manager_tier_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per manager: customers moving up, down, staying or new between the two
    latest stored dates."""
    return hist.manager_tier_movement(hist.compare_snapshots(load_history(spark, source_dir)))


def snapshot_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and share per tier on every stored date."""
    return hist.snapshot_trend(load_history(spark, source_dir))


def _latest_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    history = load_history(spark, source_dir)
    return history.where(F.col("snapshot_date") == hist.latest_date(history)).dropDuplicates(
        ["partner_id"]
    )


def format_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest stored spend of each customer as display text."""
    latest = _latest_rows(spark, source_dir)
    return latest.select("partner_id", "M_gtq", format_amount_expr("M_gtq").alias("m_text"))


def quintile_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """1-5 score of the latest stored spend within each segment."""
    latest = _latest_rows(spark, source_dir).select("partner_id", "segment", "M_gtq")
    return sc.quintile_score(latest, "M_gtq", ["segment"]).select("partner_id", "segment", "p", "score")


def order_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per tier on the latest stored date in display order."""
    counts = _latest_rows(spark, source_dir).groupBy("tier").agg(F.count(F.lit(1)).alias("n"))
    return hist.order_tiers(counts).select("tier", "n", "position")


def order_by_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster rows per segment value, largest first."""
    roster = _exports(spark, source_dir, "roster").roster
    counts = roster.groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
    return hist.order_by_count(counts, "segment").select("segment", "n", "position")


# ---------------------------------------------------------------- portfolio


def period_orders(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Order facts within the chosen period."""
    facts = _facts(_run(spark, source_dir, params))
    return pf.period_orders(facts, params.period_from, params.period_to)


def period_metrics(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Spend, orders and recency per customer over the chosen period."""
    facts = _facts(_run(spark, source_dir, params))
    return pf.period_metrics(pf.period_orders(facts, params.period_from, params.period_to), params.period_to)


def order_date_bounds(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Order date range and default analysis period."""
    facts = _facts(_run(spark, source_dir, params))
    return pf.order_date_bounds(facts, params.as_of, params.config)


def attach_period_metrics(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The compared snapshot with period metrics, unfiltered."""
    return _portfolio(spark, source_dir, params, filtered=False).view


def portfolio_view(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The filtered portfolio view."""
    return _portfolio(spark, source_dir, params).view


def filter_portfolio(
    spark: SparkSession,
    source_dir: str,
    params: RunParameters = DEFAULT,
    segments: tuple[str, ...] = ("MAYORISTAS", "INDUSTRIA"),
) -> DataFrame:
    """The unfiltered view narrowed by manager, segments and tiers."""
    view = _portfolio(spark, source_dir, params, filtered=False).view
    return pf.filter_portfolio(view, params.manager, segments, params.tiers)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter choices of the portfolio screen."""
    return pf.filter_options(hist.compare_snapshots(load_history(spark, source_dir)))


def portfolio_kpis(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Headline numbers of the filtered view."""
    return pf.portfolio_kpis(_portfolio(spark, source_dir, params).view)


def tier_distribution(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Customers per tier in the filtered view."""
    return pf.tier_distribution(_portfolio(spark, source_dir, params).view)


def movement_distribution(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Customers per movement label in the filtered view."""
    return pf.movement_distribution(_portfolio(spark, source_dir, params).view)


def segment_tier_counts(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Segment x tier counts of the selected manager."""
    return pf.segment_tier_counts(_portfolio(spark, source_dir, params).view, params.manager)


def portfolio_table(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """The ranked customer list of the filtered view."""
    return pf.portfolio_table(_portfolio(spark, source_dir, params).view, params.manager)


def manager_period_summary(spark: SparkSession, source_dir: str, params: RunParameters = DEFAULT) -> DataFrame:
    """Per-manager totals of the unfiltered view."""
    return pf.manager_period_summary(_portfolio(spark, source_dir, params, filtered=False).view)
