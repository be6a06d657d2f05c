"""The portfolio screen: period metrics on top of the latest tiers, filters,
headline numbers, distributions and the ranked customer list.

The chosen period only changes the period metrics; tiers come from the stored
snapshot. Filters apply after the metrics are attached, so they never change
the values of kept rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import MOVE_UP, ScoringConfig
from tierwise.functions.formatting import format_amount, share_pct
from tierwise.functions.temporal import day_start, next_day_start, recency_days
from tierwise.operators.history import order_by_count, order_tiers
from tierwise.operators.ranking import ordered_positions
from tierwise.sources.storage import materialize

# Exact sums of double amounts, independent of the order of addition.
_EXACT_SUM_TYPE = "decimal(38,18)"


def exact_sum(column: str) -> F.Column:
    """Sum of a double column, accumulated exactly and returned as a double."""
    return F.sum(F.col(column).cast(_EXACT_SUM_TYPE)).cast("double")


def period_orders(facts: DataFrame, date_from: date, date_to: date) -> DataFrame:
    """Order facts whose calendar date lies in ``[date_from, date_to]``."""
    return facts.where(
        (F.col("order_date") >= day_start(date_from)) & (F.col("order_date") < next_day_start(date_to))
    )


def _period_totals(inside: F.Column | None = None) -> list[F.Column]:
    """Aggregates of period orders; ``inside`` picks them where others are grouped too.
    Order facts hold each order once, so counting rows counts orders."""
    own = (lambda c: c) if inside is None else (lambda c: F.when(inside, c))
    return [
        F.sum(own(F.col("amount_gtq").cast(_EXACT_SUM_TYPE))).cast("double").alias("M_periodo"),
        F.count(own(F.lit(1))).cast("bigint").alias("F_periodo"),
        F.max(own(F.col("order_date"))).alias("last_order"),
    ]


def period_metrics(period: DataFrame, date_to: date) -> DataFrame:
    """Per account with a period order: spend, distinct orders and whole days
    from the last one to ``date_to`` midnight (floored)."""
    return period.groupBy("partner_id").agg(*_period_totals()).select(
        "partner_id", "M_periodo", "F_periodo", recency_days(date_to, "last_order").alias("R_periodo")
    )


def attach_period_metrics(
    compared: DataFrame,
    facts: DataFrame,
    date_from: date,
    date_to: date,
    today: date,
    config: ScoringConfig,
    first_day: date | None = None,
) -> DataFrame:
    """Add M_periodo, F_periodo and R_periodo to the compared snapshot.

    Customers without a period order get 0, 0 and the days from the earliest
    order date of the whole fact table to ``date_to``. A caller who knows that date
    passes it as ``first_day``; then only the period's orders are read. Otherwise one
    pass over all orders gives both: it leaves one row per account, which is kept for
    the join and for the minimum.
    """
    account = F.col("partner_id").alias("_period_partner_id")
    if first_day is not None:
        accounts = period_orders(facts, date_from, date_to).groupBy(account).agg(*_period_totals())
        start = F.lit(first_day)
    else:
        inside = (F.col("order_date") >= day_start(date_from)) & (F.col("order_date") < next_day_start(date_to))
        accounts = materialize(facts.groupBy(account).agg(F.min("order_date").alias("first_order"), *_period_totals(inside)))
        start = F.coalesce(
            accounts.agg(F.to_date(F.min("first_order"))).scalar(),
            F.lit(today - timedelta(days=config.empty_lookback_days)),
        )
    joined = compared.join(accounts, F.col("partner_id") == F.col("_period_partner_id"), "left")
    return joined.select(
        *compared.columns,
        F.coalesce(F.col("M_periodo"), F.lit(0.0)).alias("M_periodo"),
        F.coalesce(F.col("F_periodo"), F.lit(0).cast("bigint")).alias("F_periodo"),
        F.coalesce(
            recency_days(date_to, "last_order"), F.datediff(F.lit(date_to), start).cast("bigint")
        ).alias("R_periodo"),
    )


def filter_portfolio(
    view: DataFrame,
    manager: str | None = None,
    segments: Sequence[str] = (),
    tiers: Sequence[str] = (),
) -> DataFrame:
    """AND of an optional manager and segment and tier lists; an empty
    selection filters nothing. Matches are exact."""
    if manager is not None:
        view = view.where(F.col("am_name") == F.lit(manager))
    if segments:
        view = view.where(F.col("segment").isin(list(segments)))
    if tiers:
        view = view.where(F.col("tier").isin(list(tiers)))
    return view


def order_date_bounds(facts: DataFrame, today: date, config: ScoringConfig) -> DataFrame:
    """First and last order dates and the default analysis period.

    Without orders the range is ``today - empty_lookback_days`` to ``today``.
    The default start is the later of the first date and ``today`` minus the
    default period, but never after the last date.
    """
    bounds = facts.agg(
        F.to_date(F.min("order_date")).alias("_min"), F.to_date(F.max("order_date")).alias("_max")
    )
    min_date = F.coalesce(F.col("_min"), F.lit(today - timedelta(days=config.empty_lookback_days)))
    max_date = F.coalesce(F.col("_max"), F.lit(today))
    default_from = F.least(
        F.greatest(min_date, F.lit(today - timedelta(days=config.default_period_days))), max_date
    )
    return bounds.select(
        min_date.alias("min_date"),
        max_date.alias("max_date"),
        default_from.alias("default_from"),
        max_date.alias("default_to"),
    )


def filter_options(compared: DataFrame) -> DataFrame:
    """Choices for the screen's filters as (facet, value, position).

    Managers: distinct active managers; segments: distinct segments; both in
    code-point order. Tiers: those present, in display order. Each facet has at
    most a few dozen values, so numbering them as a whole is cheap.
    """
    by_value = Window.partitionBy("facet").orderBy("value")
    managers = (
        compared.where(F.col("is_active_am") & F.col("am_name").isNotNull())
        .select(F.lit("manager").alias("facet"), F.col("am_name").alias("value"))
        .distinct()
    )
    segments = compared.select(F.lit("segment").alias("facet"), F.col("segment").alias("value")).distinct()
    listed = managers.unionByName(segments).withColumn(
        "position", F.row_number().over(by_value).cast("int")
    )
    tiers = order_tiers(compared.select("tier").distinct()).select(
        F.lit("tier").alias("facet"), F.col("tier").alias("value"), "position"
    )
    return listed.unionByName(tiers)


def portfolio_kpis(view: DataFrame) -> DataFrame:
    """Customers, period buyers and share, top-tier customers and share,
    upgrades and period volume; shares are NULL for an empty view."""
    agg = view.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("F_periodo") > 0).alias("n_buyers"),
        F.count_if(F.col("tier") == F.lit("RFM")).alias("n_rfm"),
        F.count_if(F.col("movimiento") == F.lit(MOVE_UP)).alias("n_up"),
        exact_sum("M_periodo").alias("_volume"),
    )
    return agg.select(
        F.col("n_customers").cast("bigint"),
        F.col("n_buyers").cast("bigint"),
        share_pct("n_buyers", "n_customers").alias("buyers_pct"),
        F.col("n_rfm").cast("bigint"),
        share_pct("n_rfm", "n_customers").alias("rfm_pct"),
        F.col("n_up").cast("bigint"),
        F.coalesce(F.col("_volume"), F.lit(0.0)).alias("volume_gtq"),
    )


def tier_distribution(view: DataFrame) -> DataFrame:
    """Customers per tier present, numbered in display order."""
    counts = view.groupBy("tier").agg(F.count(F.lit(1)).alias("n"))
    return order_tiers(counts).select("tier", "position", "n")


def movement_distribution(view: DataFrame) -> DataFrame:
    """Customers per movement label, largest first; empty when no customer in
    the view has a previous tier."""
    has_previous = view.agg(F.bool_or(F.col("tier_prev").isNotNull())).scalar()
    counts = (
        view.groupBy("movimiento")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.coalesce(has_previous, F.lit(False)))
    )
    return order_by_count(counts, "movimiento").select("movimiento", "n", "position")


def segment_tier_counts(view: DataFrame, manager: str | None) -> DataFrame:
    """Segment x tier counts of one manager's portfolio; empty without one."""
    counts = view.groupBy("segment", "tier").agg(F.count(F.lit(1)).alias("n"))
    return counts if manager is not None else counts.where(F.lit(False))


def portfolio_table(view: DataFrame, manager: str | None) -> DataFrame:
    """The ranked customer list: by tier rank, then period spend (both
    descending), then id; period spend formatted after ordering. The manager
    column is shown only when no manager is selected.

    Positions come from :func:`ordered_positions`, so the list is numbered
    without pulling every row, or every customer with equal spend, into one
    task.
    """
    positioned = ordered_positions(
        view, [("tier_rank", False), ("M_periodo", False), ("partner_id", True)]
    )
    columns = ["position", "partner_id", "partner_name"]
    if manager is None:
        columns.append("am_name")
    columns += ["segment", "tier", "tier_prev", "movimiento", "F_periodo", "R_periodo", "M_periodo"]
    return positioned.select(*columns, format_amount("M_periodo").alias("spend_text"))


def manager_period_summary(view: DataFrame) -> DataFrame:
    """Per manager of the unfiltered view: customers, period buyers, top-tier
    customers, upgrades and period spend."""
    return view.groupBy("am_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
        F.count_if(F.col("F_periodo") > 0).cast("bigint").alias("n_buyers"),
        F.count_if(F.col("tier") == F.lit("RFM")).cast("bigint").alias("n_rfm"),
        F.count_if(F.col("movimiento") == F.lit(MOVE_UP)).cast("bigint").alias("n_up"),
        F.coalesce(exact_sum("M_periodo"), F.lit(0.0)).alias("volume_gtq"),
    )
