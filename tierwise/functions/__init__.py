"""Column expressions built only from Spark's built-in functions, so they stay
inside whole-stage code generation and never leave the JVM."""

from tierwise.functions.formatting import format_amount, share_pct, with_default
from tierwise.functions.relations import relation_id, relation_name
from tierwise.functions.scoring import (
    assign_tier,
    is_frequent,
    is_recent,
    movement,
    score_bucket,
    tier_position,
    tier_rank,
)
from tierwise.functions.temporal import day_start, next_day_start, recency_days

__all__ = [
    "assign_tier",
    "day_start",
    "format_amount",
    "is_frequent",
    "is_recent",
    "movement",
    "next_day_start",
    "recency_days",
    "relation_id",
    "relation_name",
    "score_bucket",
    "share_pct",
    "tier_position",
    "tier_rank",
    "with_default",
]
