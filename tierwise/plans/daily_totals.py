"""Daily order totals per account in a stored table, from which any period's metrics
follow without reading orders again.

Totals are kept in the orders' own currencies, so that later exchange rates still apply.
The table is partitioned by day. Orders that arrive late change only their own days, and
those are rebuilt from all their orders, so that running an update twice changes nothing.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import ScoringConfig
from tierwise.functions.temporal import recency_days
from tierwise.operators import orders as ords
from tierwise.operators.scoring import money_units
from tierwise.sources import storage
from tierwise.sources.exports import Exports
from tierwise.sources.roster import load_segments


def daily_totals(confirmed: DataFrame, decoded_partners: DataFrame, config: ScoringConfig) -> DataFrame:
    """One row per account, calendar day and currency (NULL is one of its own): orders,
    their total in that currency, each order rounded first, and the latest one's time."""
    rolled = ords.roll_up_accounts(confirmed, decoded_partners)
    keys = [F.col("account_id").alias("partner_id"), F.to_date("date_order").alias("order_day"), F.col("currency_id")]
    return rolled.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        (F.sum(money_units("amount_untaxed", config.money_scale)) / F.lit(float(config.money_scale))).alias("amount_untaxed"),
        F.max("date_order").alias("last_order"),
    )


def update_daily_totals(
    spark: SparkSession,
    exports: Exports,
    as_of: date,
    database: str,
    location: str,
    entered_since: datetime | None = None,
    config: ScoringConfig | None = None,
) -> list[date]:
    """Bring the stored totals up to date and return the days that were revised.

    ``entered_since`` is the time up to which the table already knows the orders: only days
    with an order entered since are rebuilt. None builds every day. The list of days is
    bounded by the longest lookback.
    """
    config = config or ScoringConfig()
    storage.init_tables(spark, database, location)
    lookback = ords.extract_lookback(exports.rules)
    entered = exports.orders
    if entered_since is not None:
        entered = entered.where(F.col("create_date") >= F.lit(entered_since).cast("timestamp_ntz"))
    new = ords.confirmed_orders(entered, as_of, lookback, config).where(F.col("partner_id").isNotNull())
    days = sorted(row[0] for row in new.select(F.to_date("date_order")).distinct().collect())
    if days:
        # The span of days reaches the scan; the list of days then picks among them.
        span = ords.confirmed_orders(exports.orders, days[-1], (days[-1] - days[0]).days, config)
        touched = span.where(F.to_date("date_order").isin(days))
        storage.replace_days(spark, database, daily_totals(touched, ords.decode_relations(exports.partners), config))
    return days


def period_metrics_from_totals(
    totals: DataFrame, exports: Exports, as_of: date, date_from: date, date_to: date, config: ScoringConfig | None = None
) -> DataFrame:
    """Spend, orders and recency of every rostered account over a period, as
    ``operators.portfolio.period_metrics`` gives them, from the stored totals alone. They
    are converted at the rates of ``as_of``; each day's total is rounded, not each order."""
    config = config or ScoringConfig()
    latest = ords.latest_rates(exports.rates, [as_of], config)
    base = ords.base_rate(exports.currencies, latest, [as_of], config)
    rostered = load_segments(exports.roster).customers.where(F.col("segment").isNotNull()).select("partner_id")
    period = totals.where(F.col("order_day").between(F.lit(date_from), F.lit(date_to))).join(rostered, "partner_id", "left_semi")
    converted = ords.convert_currency(period.withColumn("snapshot_date", F.lit(as_of)), latest, base)
    sums = converted.groupBy("partner_id").agg(
        F.sum(F.col("amount_gtq").cast("decimal(38,18)")).cast("double").alias("M_periodo"),
        F.sum("n_orders").cast("bigint").alias("F_periodo"),
        F.max("last_order").alias("last_order"),
    )
    return sums.select("partner_id", "M_periodo", "F_periodo", recency_days(date_to, "last_order").alias("R_periodo"))
