"""Reading the stored snapshot history: dates, one snapshot, run-to-run movement.

"Previous" always means the second-latest date stored in the whole table, not
each customer's own last appearance, so a customer missing from that run shows
as new. The two dates are scalar subqueries; with the history partitioned by
``snapshot_date`` they prune the scan to two partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import MOVE_DOWN, MOVE_NEW, MOVE_STABLE, MOVE_UP, TIER_ORDER
from tierwise.functions.formatting import share_pct
from tierwise.functions.scoring import movement, tier_position, tier_rank
from tierwise.sources.schemas import SNAPSHOT_COLUMNS


def latest_date(history: DataFrame) -> Column:
    """The greatest stored snapshot date, as a scalar subquery."""
    return history.agg(F.max("snapshot_date")).scalar()


def previous_date(history: DataFrame) -> Column:
    """The greatest stored date below the latest one, as a scalar subquery."""
    return history.where(F.col("snapshot_date") < latest_date(history)).agg(
        F.max("snapshot_date")
    ).scalar()


def snapshot_dates(history: DataFrame) -> DataFrame:
    """One row: ``latest`` and ``previous`` (NULL when fewer dates exist)."""
    return history.agg(F.max("snapshot_date").alias("latest")).select(
        "latest", previous_date(history).alias("previous")
    )


def snapshot_at(history: DataFrame, day: date) -> DataFrame:
    """All stored rows of one date, exactly as stored (repeats included)."""
    return history.where(F.col("snapshot_date") == F.lit(day))


def compare_snapshots(history: DataFrame) -> DataFrame:
    """The latest snapshot with each customer's tier on the previous date.

    One row per customer of the latest date (identical repeats once), the 15
    stored columns plus ``tier_prev``, ``tier_rank``, ``tier_rank_prev`` and
    ``movimiento``.
    """
    current = history.where(F.col("snapshot_date") == latest_date(history)).dropDuplicates(
        ["partner_id"]
    )
    previous = (
        history.where(F.col("snapshot_date") == previous_date(history))
        .select(F.col("partner_id").alias("_prev_partner_id"), F.col("tier").alias("tier_prev"))
        .dropDuplicates(["_prev_partner_id"])
    )
    joined = current.join(
        previous, F.col("partner_id") == F.col("_prev_partner_id"), "left"
    )
    return joined.select(
        *SNAPSHOT_COLUMNS,
        "tier_prev",
        tier_rank("tier").alias("tier_rank"),
        tier_rank("tier_prev").alias("tier_rank_prev"),
        movement("tier", "tier_prev").alias("movimiento"),
    )


def manager_tier_movement(compared: DataFrame) -> DataFrame:
    """Per manager of the latest snapshot: customers, and how many moved up,
    down, stayed or are new since the previous stored date."""
    label = F.col("movimiento")
    return compared.groupBy("am_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
        F.count_if(label == F.lit(MOVE_UP)).cast("bigint").alias("n_up"),
        F.count_if(label == F.lit(MOVE_DOWN)).cast("bigint").alias("n_down"),
        F.count_if(label == F.lit(MOVE_STABLE)).cast("bigint").alias("n_stable"),
        F.count_if(label == F.lit(MOVE_NEW)).cast("bigint").alias("n_new"),
    )


def tier_ranks(history: DataFrame) -> DataFrame:
    """Each distinct stored tier label with its ordinal rank."""
    return history.select("tier").distinct().select("tier", tier_rank("tier").alias("tier_rank"))


def tier_transition_matrix(compared: DataFrame) -> DataFrame:
    """Customers per (previous tier, current tier) pair."""
    return compared.groupBy("tier_prev", "tier").agg(F.count(F.lit(1)).alias("n"))


def snapshot_trend(history: DataFrame) -> DataFrame:
    """Customers per tier on every stored date, with their share of that date.

    Repeated copies of a customer's row count once. The window runs over the
    aggregated (date, tier) table, at most nine rows per date.
    """
    unique = history.select("snapshot_date", "partner_id", "tier").dropDuplicates(
        ["snapshot_date", "partner_id"]
    )
    counts = unique.groupBy("snapshot_date", "tier").agg(F.count(F.lit(1)).alias("n"))
    per_date = F.sum("n").over(Window.partitionBy("snapshot_date"))
    return counts.select(
        "snapshot_date", "tier", "n", share_pct(F.col("n"), per_date).alias("share_pct")
    )


def order_tiers(counts: DataFrame, tier: str = "tier") -> DataFrame:
    """Number rows of a per-tier table in the fixed display order.

    Unknown labels follow all known ones, by code point. The table has one row
    per tier, so ordering it as a whole is cheap.
    """
    known = F.coalesce(tier_position(tier), F.lit(len(TIER_ORDER) + 1))
    order = Window.orderBy(known, F.col(tier))
    return counts.withColumn("position", F.row_number().over(order).cast("int"))


def order_by_count(counts: DataFrame, label: str, n: str = "n") -> DataFrame:
    """Number rows of a frequency table: largest count first, equal counts by
    label in code-point order, NULL label last. The table holds one row per
    label value."""
    order = Window.orderBy(F.col(n).desc(), F.col(label).asc_nulls_last())
    return counts.withColumn("position", F.row_number().over(order).cast("int"))


def published_dates(stored: DataFrame) -> DataFrame:
    """Every stored date with its place in the sequence (``date_no``) and the one before
    it (``previous_date``, NULL for the first). One row per run, so ordering them as a
    whole is cheap."""
    order = Window.orderBy("snapshot_date")
    return stored.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.row_number().over(order).alias("date_no"),
        F.lag("snapshot_date").over(order).alias("previous_date"),
    )


def tier_spells(history: DataFrame) -> DataFrame:
    """From when to when each customer held a tier, one row per spell.

    A spell is a longest run of successive stored dates with the same tier; another tier,
    or a date on which the customer is not stored, ends it. Identical repeats count once.
    Along a spell the place in the sequence of all dates and the place among the
    customer's own dates with that tier rise together, so their difference names it.
    """
    rows = history.select("snapshot_date", "partner_id", "tier").distinct()
    numbered = rows.join(F.broadcast(published_dates(history)), "snapshot_date")
    own_place = F.row_number().over(Window.partitionBy("partner_id", "tier").orderBy("date_no"))
    spells = numbered.withColumn("spell", F.col("date_no") - own_place).groupBy("partner_id", "tier", "spell").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        F.count(F.lit(1)).cast("bigint").alias("n_dates"),
    )
    return spells.select(
        "partner_id", "tier", "valid_from", "valid_to", "n_dates",
        (F.col("valid_to") == latest_date(history)).alias("is_current"),
    )


def tier_differences(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Customers whose tier differs between two snapshot series, date by date, or who are
    in only one of them (the other side's tier is then NULL)."""
    keys = ["snapshot_date", "partner_id"]
    left = stored.select(*keys, F.col("tier").alias("tier_stored")).distinct()
    right = rebuilt.select(*keys, F.col("tier").alias("tier_rebuilt"))
    return left.join(right, keys, "full").where(~F.col("tier_stored").eqNullSafe(F.col("tier_rebuilt")))


def threshold_trend(thresholds: DataFrame) -> DataFrame:
    """Every stored threshold with that of the same segment and manager on the previous
    stored date, and the change since.

    The previous date is that of the whole table, so a manager who is missing there has
    no previous threshold, whatever older dates hold. Identical repeats count once.
    """
    rows = thresholds.distinct()
    before = rows.select(
        F.col("snapshot_date").alias("previous_date"), "segment", "am_name", F.col("m_threshold_gtq").alias("m_threshold_prev")
    )
    dates = published_dates(thresholds).drop("date_no")
    joined = rows.join(F.broadcast(dates), "snapshot_date").join(before, ["previous_date", "segment", "am_name"], "left")
    return joined.select(
        "snapshot_date", "segment", "am_name", "m_threshold_gtq", "n_active_clients", "n_above_threshold", "m_threshold_prev",
        (F.col("m_threshold_gtq") - F.col("m_threshold_prev")).alias("change_gtq"),
    )
