"""Scores, flags, tiers and tier movement as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.config import (
    MOVE_DOWN,
    MOVE_NEW,
    MOVE_STABLE,
    MOVE_UP,
    TIER_INACTIVE,
    TIER_ORDER,
    TIER_OTHER,
    TIER_RANK,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_bucket(pct: Column | str) -> Column:
    """1-5 score of a percentile rank with right-closed bins:
    [0, .2] -> 1, (.2, .4] -> 2, (.4, .6] -> 3, (.6, .8] -> 4, above -> 5."""
    p = _col(pct)
    return (
        F.when(p <= 0.2, 1)
        .when(p <= 0.4, 2)
        .when(p <= 0.6, 3)
        .when(p <= 0.8, 4)
        .otherwise(5)
        .cast("bigint")
    )


def is_recent(active: Column | str, r_days: Column | str, limit: Column | str) -> Column:
    """Active and bought within the segment's recency limit (negative days count)."""
    return _col(active) & (_col(r_days) <= _col(limit))


def is_frequent(f_pct: Column | str, cut: Column | str) -> Column:
    """Frequency rank at or above the segment's cut."""
    return _col(f_pct) >= _col(cut)


def assign_tier(
    active: Column | str, high_r: Column | str, high_f: Column | str, high_m: Column | str
) -> Column:
    """One of nine tiers: the letters of the true flags in R, F, M order,
    ``otros`` when none is true and ``inactivo`` without window orders."""
    letters = F.concat_ws(
        "",
        F.when(_col(high_r), F.lit("R")),
        F.when(_col(high_f), F.lit("F")),
        F.when(_col(high_m), F.lit("M")),
    )
    return (
        F.when(~_col(active), F.lit(TIER_INACTIVE))
        .when(letters == F.lit(""), F.lit(TIER_OTHER))
        .otherwise(letters)
    )


def _lookup(mapping: dict[str, int], key: Column) -> Column:
    pairs = []
    for label, value in mapping.items():
        pairs += [F.lit(label), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), key)


def tier_rank(tier: Column | str) -> Column:
    """Ordinal rank of a tier label; unknown labels and NULL rank 0."""
    t = _col(tier)
    return F.coalesce(F.when(t.isNotNull(), _lookup(TIER_RANK, t)), F.lit(0)).cast("bigint")


def tier_position(tier: Column | str) -> Column:
    """1-based place of a tier in the display order; NULL for unknown labels."""
    t = _col(tier)
    positions = {label: i + 1 for i, label in enumerate(TIER_ORDER)}
    return F.when(t.isNotNull(), _lookup(positions, t)).cast("int")


def movement(tier: Column | str, tier_prev: Column | str) -> Column:
    """New, up, down or stable, by the difference of tier ranks."""
    prev = _col(tier_prev)
    delta = tier_rank(tier) - tier_rank(prev)
    return (
        F.when(prev.isNull(), F.lit(MOVE_NEW))
        .when(delta > 0, F.lit(MOVE_UP))
        .when(delta < 0, F.lit(MOVE_DOWN))
        .otherwise(F.lit(MOVE_STABLE))
    )
