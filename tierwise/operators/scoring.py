"""Per-customer recency, frequency and spend; ranks, thresholds and tiers.

All segments go through one plan keyed by ``segment``; the rules table supplies
each segment's lookback, recency limit and frequency cut.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import ScoringConfig
from tierwise.functions.scoring import assign_tier, is_frequent, is_recent, score_bucket
from tierwise.functions.temporal import recency_days
from tierwise.operators.managers import latest_order, resolved_manager
from tierwise.operators.ranking import exact_quantiles, join_rank, rank_table, tie_averaged_pct


def money_units(amount: str, scale: int) -> F.Column:
    """An amount in whole 1/scale units, halves rounded up. Each order is rounded before
    summing, so totals are exact and equal spends tie whatever the order of addition."""
    return F.floor(F.col(amount) * F.lit(float(scale)) + F.lit(0.5)).cast("bigint")


def account_orders(roster_orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Orders of roster accounts (carrying the account's segment) with the
    segment's lookback, NULL for unconfigured or missing segments. The rules
    table has one row per configured segment, so it is broadcast."""
    windows = rules.select("segment", "window_days")
    return roster_orders.join(F.broadcast(windows), "segment", "left")


def account_activity(orders: DataFrame, config: ScoringConfig) -> DataFrame:
    """One pass over an account's orders for everything scoring needs from them.

    Per run date and account: the seller on the latest order of the whole
    extract, and within the segment's own lookback before the run date the last order time,
    order count and spend in whole 1/money_scale units. A single partially
    aggregated ``groupBy`` serves both, so an account holding a third of all
    orders is reduced map-side.
    """
    run_day = F.col("snapshot_date")
    cutoff = F.date_sub(run_day, F.col("window_days")).cast("timestamp_ntz")
    in_window = F.col("window_days").isNotNull() & (F.col("date_order") >= cutoff)
    grouped = orders.groupBy("snapshot_date", "account_id").agg(
        latest_order().alias("last"),
        F.max(F.when(in_window, F.col("date_order"))).alias("last_order"),
        F.count_if(in_window).alias("F"),
        F.sum(F.when(in_window, money_units("amount_gtq", config.money_scale))).alias("M_units"),
    )
    scale = float(config.money_scale)
    return grouped.select(
        "snapshot_date",
        "account_id",
        F.col("last.order_id").alias("last_order_id"),
        F.col("last.date_order").alias("last_order_time"),
        F.col("last.seller_name").alias("seller_name"),
        "last_order",
        F.when(F.col("F") > 0, recency_days(run_day, "last_order")).alias("R_days"),
        F.col("F").cast("bigint").alias("F"),
        (F.col("M_units").cast("double") / F.lit(scale)).alias("M_gtq"),
        F.col("M_units").cast("bigint").alias("M_units"),
    )


_RULE_COLUMNS = ("segment", "segment_pos", "window_days", "recent_days", "frequency_cut")


def _filled_columns(active: F.Column) -> list[F.Column]:
    return [
        "partner_id",
        "partner_name",
        "segment",
        "segment_pos",
        "window_days",
        "recent_days",
        "frequency_cut",
        F.col("_last_order").alias("last_order"),
        F.coalesce(F.col("_r_days"), F.col("window_days").cast("bigint")).alias("R_days"),
        F.coalesce(F.col("_f"), F.lit(0).cast("bigint")).alias("F"),
        F.coalesce(F.col("_m_gtq"), F.lit(0.0)).alias("M_gtq"),
        F.coalesce(F.col("_m_units"), F.lit(0).cast("bigint")).alias("M_units"),
        active.alias("active_in_window"),
    ]


def _metric_columns(rfm: DataFrame, key: str) -> DataFrame:
    return rfm.select(
        F.col(key).alias("_metric_partner_id"),
        F.col("last_order").alias("_last_order"),
        F.col("R_days").alias("_r_days"),
        F.col("F").alias("_f"),
        F.col("M_gtq").alias("_m_gtq"),
        F.col("M_units").alias("_m_units"),
    )


def fill_inactive(customers: DataFrame, rules: DataFrame, rfm: DataFrame) -> DataFrame:
    """One row per roster customer of a configured segment.

    Customers without a window order get F 0, spend 0, no last order, and the
    lookback length as R_days. The segment's rules ride along for later stages.
    ``rfm`` has one row per active customer (``partner_id``); an account has one
    roster segment, so the id alone matches it.
    """
    metrics = _metric_columns(rfm, "partner_id")
    joined = customers.join(F.broadcast(rules.select(*_RULE_COLUMNS)), "segment").join(
        metrics, F.col("partner_id") == F.col("_metric_partner_id"), "left"
    )
    active = F.coalesce(F.col("_f"), F.lit(0)) > 0
    return joined.select(*_filled_columns(active))


def customer_base(
    customers: DataFrame, rules: DataFrame, activity: DataFrame, assigned: DataFrame
) -> DataFrame:
    """:func:`fill_inactive` per run date plus the resolved manager, from one
    read of the per-account activity: assigned manager, else the seller of the
    account's latest order, else ``Sin asignar`` (empty names count as missing).

    ``customers`` carries one row per run date and roster customer.
    """
    metrics = activity.select(
        F.col("snapshot_date").alias("_metric_date"),
        F.col("account_id").alias("_metric_partner_id"),
        F.col("last_order").alias("_last_order"),
        F.col("R_days").alias("_r_days"),
        F.col("F").alias("_f"),
        F.col("M_gtq").alias("_m_gtq"),
        F.col("M_units").alias("_m_units"),
        F.col("seller_name").alias("_seller"),
    )
    own = assigned.select(
        F.col("partner_id").alias("_assigned_partner_id"), F.col("am_name").alias("_assigned")
    )
    joined = (
        customers.join(F.broadcast(rules.select(*_RULE_COLUMNS)), "segment")
        .join(
            metrics,
            (F.col("snapshot_date") == F.col("_metric_date"))
            & (F.col("partner_id") == F.col("_metric_partner_id")),
            "left",
        )
        .join(own, F.col("partner_id") == F.col("_assigned_partner_id"), "left")
    )
    active = F.coalesce(F.col("_f"), F.lit(0)) > 0
    am_name = resolved_manager(F.col("_assigned"), F.col("_seller"))
    return joined.select("snapshot_date", *_filled_columns(active), am_name.alias("am_name"))


_RANKED_METRICS = (("R", "R_days"), ("F", "F"), ("M", "M_units"))


def percentile_ranks(filled: DataFrame, keys: tuple[str, ...] = ("segment",)) -> DataFrame:
    """Add R_pct, F_pct and M_pct: tie-averaged ranks among the segment's active
    customers (R inverted as 1 - rank). Inactive customers, and everyone in a
    segment with fewer than two active customers, get 0. ``keys`` name the
    group (the segment, led by the run date when several dates are scored).

    The three metrics are stacked into one column with a ``metric`` key, so a
    single histogram, one join and one pivot serve all three ranks.
    """
    keys = list(keys)
    row_keys = [k for k in keys if k != "segment"] + ["partner_id"]
    stacked = filled.where(F.col("active_in_window")).select(
        *keys,
        "partner_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(column).cast("bigint").alias("value"))
                    for name, column in _RANKED_METRICS
                ]
            )
        ).alias("_m"),
    ).select(*keys, "partner_id", "_m.metric", "_m.value")
    groups = [*keys, "metric"]
    ranks = rank_table(stacked, groups, "value", "pct", min_group=2)
    ranked = join_rank(stacked, ranks, groups, "value", "pct")
    wide = ranked.groupBy(*row_keys).agg(
        *[F.max(F.when(F.col("metric") == name, F.col("pct"))).alias(f"_{name}_pct") for name, _ in _RANKED_METRICS]
    )
    wide = wide.select(*[F.col(k).alias(f"_w_{k}") for k in row_keys], "_R_pct", "_F_pct", "_M_pct")
    cond = None
    for k in row_keys:
        c = F.col(k) == F.col(f"_w_{k}")
        cond = c if cond is None else cond & c
    joined = filled.join(wide, cond, "left")
    return joined.select(
        *filled.columns,
        F.coalesce(F.lit(1.0) - F.col("_R_pct"), F.lit(0.0)).alias("R_pct"),
        F.coalesce(F.col("_F_pct"), F.lit(0.0)).alias("F_pct"),
        F.coalesce(F.col("_M_pct"), F.lit(0.0)).alias("M_pct"),
    )


def quintile_score(
    df: DataFrame, value: str, by: list[str], ascending: bool = True
) -> DataFrame:
    """Add ``p`` (tie-averaged rank / group size, or 1 - that when descending)
    and ``score`` (its 1-5 bucket) for every row, with no small-group rule."""
    ranked = tie_averaged_pct(df, by, value, "_p")
    p = F.col("_p") if ascending else F.lit(1.0) - F.col("_p")
    return ranked.withColumn("p", p).withColumn("score", score_bucket("p")).drop("_p")


def manager_thresholds(
    with_managers: DataFrame, config: ScoringConfig, keys: tuple[str, ...] = ("segment", "am_name")
) -> DataFrame:
    """Per segment and manager with an active customer: the interpolated
    high-value quantile of active customers' spend (``Sin asignar`` included)."""
    active = with_managers.where(F.col("active_in_window"))
    q = exact_quantiles(
        active, list(keys), "M_units", [config.high_value_quantile], scale=config.money_scale
    )
    return q.select(*keys, F.col("value").alias("m_threshold_gtq"))


def flag_high_value(
    with_managers: DataFrame, thresholds: DataFrame, keys: tuple[str, ...] = ("segment", "am_name")
) -> DataFrame:
    """Add ``m_threshold`` and ``high_M``: active with spend at or above the
    threshold of the customer's segment and manager; no threshold means false."""
    t = thresholds.select(
        *[F.col(k).alias(f"_t_{k}") for k in keys],
        F.col("m_threshold_gtq").alias("m_threshold"),
    )
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_t_{k}")
        cond = c if cond is None else cond & c
    joined = with_managers.join(t, cond, "left").drop(*[f"_t_{k}" for k in keys])
    high = F.col("active_in_window") & (F.col("M_gtq") >= F.col("m_threshold"))
    return joined.withColumn("high_M", F.coalesce(high, F.lit(False)))


def threshold_audit(
    flagged: DataFrame,
    thresholds: DataFrame,
    as_of: date | None = None,
    keys: tuple[str, ...] = ("segment", "am_name"),
) -> DataFrame:
    """Per threshold: its value, active customers and those at or above it.
    The run date comes from ``as_of`` or, when scoring several dates, from the
    ``snapshot_date`` key."""
    keys = list(keys)
    counts = (
        flagged.where(F.col("active_in_window"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_active_clients"),
            F.count_if(F.col("high_M")).alias("n_above_threshold"),
        )
    )
    day = F.col("snapshot_date") if "snapshot_date" in keys else F.lit(as_of)
    return thresholds.join(counts, keys, "left").select(
        day.alias("snapshot_date"),
        "am_name",
        "segment",
        F.col("m_threshold_gtq").cast("double").alias("m_threshold_gtq"),
        F.coalesce(F.col("n_active_clients"), F.lit(0)).cast("bigint").alias("n_active_clients"),
        F.coalesce(F.col("n_above_threshold"), F.lit(0)).cast("bigint").alias("n_above_threshold"),
    )


def tier_customers(flagged: DataFrame) -> DataFrame:
    """Add the recent and frequent flags, the 1-5 scores and the tier. The
    scores play no part in the tier."""
    high_r = is_recent("active_in_window", "R_days", "recent_days")
    high_f = is_frequent("F_pct", "frequency_cut")
    return flagged.select(
        "*",
        high_r.alias("high_R"),
        high_f.alias("high_F"),
        score_bucket("R_pct").alias("R_score"),
        score_bucket("F_pct").alias("F_score"),
        score_bucket("M_pct").alias("M_score"),
        assign_tier("active_in_window", high_r, high_f, "high_M").alias("tier"),
    )
