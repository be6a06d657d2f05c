"""Lists to act on: buyers that are not scored, tiers under other rules, customers to
hand over or to call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import ScoringConfig
from tierwise.functions.scoring import assign_tier, is_recent
from tierwise.operators.scoring import money_units

UNLISTED = "unlisted"
CONFLICT = "conflict"
NO_SEGMENT = "no segment"
UNCONFIGURED = "unconfigured"


def account_spend(converted: DataFrame, config: ScoringConfig) -> DataFrame:
    """Per account: its orders, the latest one's time, and their total."""
    return converted.groupBy(F.col("account_id").alias("partner_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.max("date_order").alias("last_order"),
        (F.sum(money_units("amount_gtq", config.money_scale)) / F.lit(float(config.money_scale))).alias("amount_gtq"),
    )


def unscored_buyers(
    converted: DataFrame, partners: DataFrame, customers: DataFrame, quarantine: DataFrame, rules: DataFrame, config: ScoringConfig
) -> DataFrame:
    """Accounts with in-scope orders that are left out of scoring, each with one reason:

    - ``unlisted``: the roster has no such id
    - ``conflict``: its roster rows disagree, so it was rejected
    - ``no segment``: the roster names no segment
    - ``unconfigured``: no rules exist for its segment, which is shown as the roster has it
    """
    roster = customers.select("partner_id", "segment", F.lit(True).alias("listed"))
    rejected = quarantine.select("partner_id", F.lit(True).alias("rejected"))
    configured = F.broadcast(rules.select("segment", F.lit(True).alias("configured")))
    names = partners.select("partner_id", F.col("display_name").alias("partner_name"))
    known = (
        account_spend(converted, config)
        .join(roster, "partner_id", "left")
        .join(rejected, "partner_id", "left")
        .join(configured, "segment", "left")
        .where(F.col("configured").isNull())
    )
    reason = (
        F.when(F.col("rejected"), F.lit(CONFLICT))
        .when(F.col("listed").isNull(), F.lit(UNLISTED))
        .when(F.col("segment").isNull(), F.lit(NO_SEGMENT))
        .otherwise(F.lit(UNCONFIGURED))
    )
    return known.join(names, "partner_id", "left").select(
        "partner_id", "partner_name", reason.alias("reason"), "segment", "n_orders", "last_order", "amount_gtq"
    )


def recalibrated_tiers(scored: DataFrame, cycles: DataFrame, rules: DataFrame) -> DataFrame:
    """Every scored customer's tier if its segment's recency limit were the segment's
    purchase cycle. ``cycles`` has ``gap_days`` per segment; a segment without one keeps
    its present limit. Frequent and high-value flags stay, and nothing is stored."""
    limits = rules.select("segment", "recent_days").join(cycles.select("segment", "gap_days"), "segment", "left")
    limits = limits.select("segment", F.coalesce("gap_days", F.col("recent_days").cast("double")).alias("new_limit"))
    recent = is_recent("active_in_window", "R_days", "new_limit")
    return scored.join(F.broadcast(limits), "segment").select(
        "partner_id", "segment", "R_days", "recent_days", "new_limit", "tier",
        assign_tier("active_in_window", recent, "high_F", "high_M").alias("new_tier"),
    )
