"""Summaries of one scoring run: activity, quantiles, shares, tier mixes,
manager coverage, segment accounting and the purchase cycle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import UNASSIGNED_MANAGER, ScoringConfig
from tierwise.functions.formatting import share_pct
from tierwise.functions.scoring import tier_position
from tierwise.operators.history import order_by_count
from tierwise.operators.ranking import exact_quantiles

QUARTILE_LEVELS = (0.25, 0.5, 0.75, 0.9)


def segment_activity(snapshot: DataFrame) -> DataFrame:
    """Active and inactive customers per segment with scored customers."""
    return snapshot.groupBy("segment").agg(
        F.count_if(F.col("active_in_window")).cast("bigint").alias("n_active"),
        F.count_if(~F.col("active_in_window")).cast("bigint").alias("n_inactive"),
    )


def segment_quantiles(
    customers: DataFrame, config: ScoringConfig, levels: Sequence[float] = QUARTILE_LEVELS
) -> DataFrame:
    """Interpolated quantiles of recency, frequency and spend over each
    segment's active customers, one row per segment and level.

    The three metrics are stacked (spend in whole 1/money_scale units) so one
    histogram serves all of them; the result is pivoted back per level.
    """
    metrics = (("r_days", "R_days", 1), ("f", "F", 1), ("m_gtq", "M_units", config.money_scale))
    stacked = customers.where(F.col("active_in_window")).select(
        "segment",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("metric"),
                        F.col(column).cast("bigint").alias("units"),
                        F.lit(float(scale)).alias("scale"),
                    )
                    for name, column, scale in metrics
                ]
            )
        ).alias("_m"),
    ).select("segment", "_m.metric", "_m.units", "_m.scale")
    q = exact_quantiles(stacked, ["segment", "metric"], "units", levels, scale="scale")
    pivoted = q.groupBy("segment", "level").agg(
        *[F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name) for name, _, _ in metrics]
    )
    return pivoted.select("segment", "level", "r_days", "f", "m_gtq")


def segment_flag_shares(scored: DataFrame) -> DataFrame:
    """Count and share of recent and of high-value customers per segment; the
    denominator includes inactive customers."""
    agg = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("high_R")).alias("n_recent"),
        F.count_if(F.col("high_M")).alias("n_high_value"),
    )
    return agg.select(
        "segment",
        F.col("n_customers").cast("bigint"),
        F.col("n_recent").cast("bigint"),
        share_pct("n_recent", "n_customers").alias("pct_recent"),
        F.col("n_high_value").cast("bigint"),
        share_pct("n_high_value", "n_customers").alias("pct_high_value"),
    )


def segment_tier_mix(snapshot: DataFrame) -> DataFrame:
    """Customers per tier within each segment and their share of it."""
    counts = snapshot.groupBy("segment", "tier").agg(F.count(F.lit(1)).alias("n"))
    segment_total = F.sum("n").over(Window.partitionBy("segment"))
    return counts.select(
        "segment",
        "tier",
        tier_position("tier").alias("tier_pos"),
        F.col("n").cast("bigint"),
        share_pct(F.col("n"), segment_total).alias("share_pct"),
    )


def global_summary(snapshot: DataFrame) -> DataFrame:
    """Total, active and inactive scored customers."""
    return snapshot.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_total"),
        F.count_if(F.col("active_in_window")).cast("bigint").alias("n_active"),
        F.count_if(~F.col("active_in_window")).cast("bigint").alias("n_inactive"),
    )


def global_tier_mix(snapshot: DataFrame) -> DataFrame:
    """Count and share per tier, largest first (ties by tier label)."""
    counts = snapshot.groupBy("tier").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    shares = counts.select("tier", "n", share_pct(F.col("n"), total).alias("share_pct"))
    return order_by_count(shares, "tier").select("tier", "n", "share_pct", "position")


def manager_coverage(managers: DataFrame) -> DataFrame:
    """Distinct named managers, customers with one, and all roster customers."""
    named = F.col("am_name") != F.lit(UNASSIGNED_MANAGER)
    return managers.agg(
        F.count_distinct(F.when(named, F.col("am_name"))).cast("bigint").alias("n_managers"),
        F.count_if(named).cast("bigint").alias("n_with_manager"),
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
    )


def all_segments(
    customers: DataFrame, rules: DataFrame, snapshot: DataFrame, facts: DataFrame
) -> DataFrame:
    """Every segment value of the roster or the rules: whether it is
    configured, its roster customers, scored customers and order facts."""
    values = (
        customers.select("segment")
        .unionByName(rules.select("segment"))
        .where(F.col("segment").isNotNull())
        .distinct()
    )
    configured = rules.select("segment", F.lit(True).alias("configured"))
    roster_n = customers.groupBy("segment").agg(F.count(F.lit(1)).alias("n_roster"))
    scored_n = snapshot.groupBy("segment").agg(F.count(F.lit(1)).alias("n_scored"))
    orders_n = facts.groupBy("segment").agg(F.count(F.lit(1)).alias("n_orders"))
    joined = (
        values.join(configured, "segment", "left")
        .join(roster_n, "segment", "left")
        .join(scored_n, "segment", "left")
        .join(orders_n, "segment", "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "segment",
        F.coalesce(F.col("configured"), F.lit(False)).alias("configured"),
        F.coalesce(F.col("n_roster").cast("bigint"), zero).alias("n_roster"),
        F.coalesce(F.col("n_scored").cast("bigint"), zero).alias("n_scored"),
        F.coalesce(F.col("n_orders").cast("bigint"), zero).alias("n_orders"),
    )


MICROS_PER_DAY = 86_400_000_000


def consecutive_gaps(
    facts: DataFrame, key: str, ts: str, tiebreak: str, bucket_seconds: int = 60
) -> DataFrame:
    """Gaps between each account's consecutive orders, in microseconds.

    Orders are ordered by ``ts`` then ``tiebreak``; each consecutive pair gives
    one gap (equal times give 0). A plain ``lag`` over the account would put a
    distributor's whole order book into one task, so the work is split by time:
    ``lag`` runs inside (account, minute) slices. The gaps between slices, from the
    last order of one to the first of the account's next, come from one summary row
    per slice (at most one per minute of the extract for any account). An account has
    one segment.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col(ts))
    rows = facts.select(
        F.col(key).alias("_k"),
        micros.alias("_t"),
        F.col(tiebreak).alias("_tb"),
        F.col("segment"),
    ).withColumn("_slice", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)))
    inside = Window.partitionBy("_k", "_slice").orderBy("_t", "_tb")
    within = rows.select("_k", "segment", (F.col("_t") - F.lag("_t").over(inside)).alias("gap_us"))
    slices = rows.groupBy("_k", "_slice").agg(
        F.min("_t").alias("_first_t"), F.max("_t").alias("_last_t"), F.first("segment").alias("segment")
    )
    previous_slice = Window.partitionBy("_k").orderBy("_slice")
    between = slices.select(
        "_k", "segment", (F.col("_first_t") - F.lag("_last_t").over(previous_slice)).alias("gap_us")
    )
    gaps = within.unionByName(between).where(F.col("gap_us").isNotNull())
    return gaps.select(F.col("_k").alias(key), "segment", "gap_us")


def purchase_cycle(facts: DataFrame, rules: DataFrame, q: float = 0.9) -> DataFrame:
    """Per configured segment: the q quantile of the days between an account's
    consecutive orders. It only reports; it never changes the recency limits."""
    configured = facts.join(F.broadcast(rules.select("segment")), "segment")
    gaps = consecutive_gaps(configured, "partner_id", "order_date", "order_id")
    quantiles = exact_quantiles(gaps, ["segment"], "gap_us", [q], scale=MICROS_PER_DAY)
    return quantiles.select(
        "segment",
        F.col("level").alias("q"),
        F.col("n").cast("bigint").alias("n_gaps"),
        F.col("value").alias("gap_days"),
    )
