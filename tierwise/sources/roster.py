"""The hand-maintained segment roster, validated to one row per customer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Roster:
    """``customers``: one row per accepted partner_id (partner_id, partner_name,
    segment). ``quarantine``: ids whose rows disagree (partner_id, n_rows)."""

    customers: DataFrame
    quarantine: DataFrame


def load_segments(roster: DataFrame) -> Roster:
    """Collapse exactly repeated roster rows and reject conflicting ids.

    An id is accepted when all of its rows carry the same name and segment
    (two NULLs count as equal). Values stay as given: no trimming, case folding
    or Unicode normalisation. The check is a single partial aggregation (min and
    max of the row's payload), so a heavily repeated id costs nothing extra.
    """
    payload = F.struct(F.col("partner_name"), F.col("segment"))
    grouped = roster.groupBy("partner_id").agg(
        F.min(payload).alias("lo"),
        F.max(payload).alias("hi"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    agree = F.col("lo").eqNullSafe(F.col("hi"))
    customers = grouped.where(agree).select(
        "partner_id",
        F.col("lo.partner_name").alias("partner_name"),
        F.col("lo.segment").alias("segment"),
    )
    quarantine = grouped.where(~agree).select("partner_id", "n_rows")
    return Roster(customers=customers, quarantine=quarantine)
