"""From raw sales orders to converted, segmented order facts.

Plan shape at scale: the scope filter and the column list reach the Parquet scan;
repeated export rows are removed with one shuffle on ``order_id`` (a uniform
key); partners, the roster and the rate table join as dimensions (broadcast when
Spark's size estimate allows, otherwise a shuffle join whose hot distributor
keys AQE splits).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import ScoringConfig
from tierwise.functions.relations import relation_id, relation_name
from tierwise.functions.temporal import day_start, next_day_start, recency_days

ORDER_COLUMNS = (
    "order_id",
    "date_order",
    "partner_id",
    "currency_id",
    "amount_untaxed",
    "seller_name",
)


def extract_lookback(rules: DataFrame) -> int:
    """The longest configured lookback in days (0 without rules).

    Collected as one number so the order extract's lower bound is a literal that
    Parquet can prune row groups with; a bound from a join could not be pushed.
    """
    row = rules.agg(F.max("window_days").alias("d")).first()
    return int(row["d"]) if row and row["d"] is not None else 0


def confirmed_orders(
    orders: DataFrame, as_of: date, lookback_days: int, config: ScoringConfig
) -> DataFrame:
    """Confirmed orders of the chosen companies from ``as_of - lookback_days``
    (midnight) to the end of ``as_of``, one row per order.

    Export pages overlap, so the same order can arrive several times with equal
    values; one copy is kept. Copies are equal in every column, so a plain distinct
    finds them by hashing, and later filters on any column still reach the scan.
    Orders without a partner stay.
    """
    in_scope = (
        F.col("state").isin(list(config.confirmed_states))
        & F.col("company_id").isin(list(config.order_companies))
        & (F.col("date_order") >= day_start(as_of, -lookback_days))
        & (F.col("date_order") < next_day_start(as_of))
    )
    return orders.where(in_scope).select(*ORDER_COLUMNS).distinct()


def decode_relations(partners: DataFrame) -> DataFrame:
    """Each partner's account and assigned salesperson as ids and names."""
    return partners.select(
        "partner_id",
        relation_id("commercial_partner_ref").alias("account_id"),
        relation_name("commercial_partner_ref").alias("account_name"),
        relation_id("salesperson_ref").alias("manager_user_id"),
        relation_name("salesperson_ref").alias("manager_name"),
    )


def roll_up_accounts(orders: DataFrame, decoded_partners: DataFrame) -> DataFrame:
    """Credit each order with a partner to its account, one hop up.

    ``account_id`` is the ordering partner's commercial partner, or the partner
    itself when that is unknown. Orders without a partner are dropped.
    """
    accounts = decoded_partners.select(
        "partner_id", F.col("account_id").alias("_parent_id")
    )
    return (
        orders.where(F.col("partner_id").isNotNull())
        .join(accounts, "partner_id", "left")
        .withColumn("account_id", F.coalesce(F.col("_parent_id"), F.col("partner_id")))
        .drop("_parent_id")
    )


def roster_accounts(decoded_partners: DataFrame, customers: DataFrame) -> DataFrame:
    """Per ordering partner the account that its orders count for, and the account's
    segment; only accounts with a segment. Roster ids that are no known partner
    stand for themselves.

    Orders join this small table once, on their own partner. Both sides of that join
    are shuffled for it, so AQE can split a partner with very many orders.
    """
    known = decoded_partners.select("partner_id", F.coalesce("account_id", "partner_id").alias("account_id"))
    unknown = customers.join(known, "partner_id", "left_anti")
    accounts = known.unionByName(unknown.select("partner_id", F.col("partner_id").alias("account_id")))
    segments = customers.where(F.col("segment").isNotNull())
    return accounts.join(segments.select(F.col("partner_id").alias("account_id"), "segment"), "account_id")


def credit_orders(confirmed: DataFrame, decoded_partners: DataFrame, customers: DataFrame) -> DataFrame:
    """Every in-scope order with the roster account it counts for (``account_id``) and
    that account's segment; both NULL where no account with a segment gets it."""
    return confirmed.join(roster_accounts(decoded_partners, customers), "partner_id", "left")


def attach_segment(confirmed: DataFrame, decoded_partners: DataFrame, customers: DataFrame) -> DataFrame:
    """In-scope orders tagged with their account and its roster segment; orders whose
    account has no roster row or a NULL segment are dropped. Unconfigured segments stay."""
    return credit_orders(confirmed, decoded_partners, customers).where(F.col("account_id").isNotNull())


def segment_window_orders(facts: DataFrame, rules: DataFrame, as_of: date) -> DataFrame:
    """Order facts inside their own segment's lookback; the cutoff midnight is in.

    Only configured segments match. The rules table has one row per configured
    segment, so it is broadcast.
    """
    windows = rules.select("segment", "window_days")
    cutoff = F.date_sub(F.lit(as_of), F.col("window_days")).cast("timestamp_ntz")
    return facts.join(F.broadcast(windows), "segment").where(F.col("order_date") >= cutoff)


def order_recency(orders: DataFrame, as_of: date) -> DataFrame:
    """Whole days from each distinct order's time to ``as_of`` midnight."""
    return (
        orders.select("order_id", "date_order")
        .dropDuplicates(["order_id"])
        .select("order_id", "date_order", recency_days(as_of, "date_order").alias("r_days"))
    )


def window_bounds(rules: DataFrame, as_of: date) -> DataFrame:
    """Start and end instants of each segment's lookback, plus the shared
    extract start (the longest lookback) and the run date as text."""
    longest = rules.agg(F.max("window_days")).scalar()
    run_day = F.lit(as_of)
    return rules.select(
        "segment",
        F.date_sub(run_day, F.col("window_days")).cast("timestamp_ntz").alias("window_start"),
        F.date_add(run_day, 1).cast("timestamp_ntz").alias("window_end"),
        F.date_sub(run_day, longest).cast("timestamp_ntz").alias("extract_start"),
        F.date_format(run_day, "yyyy-MM-dd").alias("as_of_text"),
    )


def distinct_keys(
    contracts: DataFrame, confirmed: DataFrame, config: ScoringConfig
) -> DataFrame:
    """Distinct non-NULL employees with an open contract in the contract
    companies, and distinct ordering partners of the in-scope orders."""
    employees = (
        contracts.where(
            (F.col("state") == F.lit(config.open_contract_state))
            & F.col("company_id").isin(list(config.contract_companies))
            & F.col("employee_id").isNotNull()
        )
        .select(F.lit("employee").alias("kind"), F.col("employee_id").alias("key_id"))
        .distinct()
    )
    partners = (
        confirmed.where(F.col("partner_id").isNotNull())
        .select(F.lit("partner").alias("kind"), F.col("partner_id").alias("key_id"))
        .distinct()
    )
    return employees.unionByName(partners)


def run_dates_column(dates) -> F.Column:
    """The run dates as an array literal, oldest first."""
    return F.array(*[F.lit(d) for d in sorted(set(dates))])


def dated_extract(confirmed: DataFrame, dates, lookback_days: int) -> DataFrame:
    """Tag each extracted order with every run date whose extract covers it
    (``run - lookback_days`` midnight to the end of the run date).

    Each order is repeated at most once per run date, a bounded list, so several
    run dates share one scan and one set of shuffles.
    """
    order_time = F.col("date_order")

    def covers(day):
        start = F.date_sub(day, lookback_days).cast("timestamp_ntz")
        end = F.date_add(day, 1).cast("timestamp_ntz")
        return (order_time >= start) & (order_time < end)

    return confirmed.withColumn(
        "snapshot_date", F.explode(F.filter(run_dates_column(dates), covers))
    )


def latest_rates(rates: DataFrame, dates, config: ScoringConfig) -> DataFrame:
    """Per run date (``snapshot_date``) the last rate of each currency dated on or before
    it, across the order companies; same-date ties go to the highest ``rate_id``. A NULL
    or zero rate becomes 1.0 with no fallback to an older one."""
    scoped = rates.where(F.col("company_id").isin(list(config.order_companies))).withColumn(
        "snapshot_date",
        F.explode(F.filter(run_dates_column(dates), lambda d: F.col("rate_date") <= d)),
    )
    top = scoped.groupBy("snapshot_date", "currency_id").agg(
        F.max_by(
            F.struct("rate_id", "rate_date", "rate"), F.struct("rate_date", "rate_id")
        ).alias("top")
    )
    return top.select(
        "snapshot_date",
        "currency_id",
        F.col("top.rate_id").alias("rate_id"),
        F.col("top.rate_date").alias("rate_date"),
        F.coalesce(F.nullif(F.col("top.rate"), F.lit(0.0)), F.lit(1.0)).alias("rate"),
    )


def base_rate(currencies: DataFrame, latest: DataFrame, dates, config: ScoringConfig) -> DataFrame:
    """One row per run date: the reporting currency's latest rate (lowest id if the code
    repeats), 1.0 when the currency or its rate is missing."""
    spark = currencies.sparkSession
    days = spark.range(1).select(F.explode(run_dates_column(dates)).alias("snapshot_date"))
    reporting_id = (
        currencies.where(F.col("code") == F.lit(config.reporting_currency))
        .agg(F.min("currency_id"))
        .scalar()
    )
    rate = latest.where(F.col("currency_id") == reporting_id).select(
        F.col("snapshot_date").alias("_rate_date"), "rate"
    )
    return days.join(rate, F.col("snapshot_date") == F.col("_rate_date"), "left").select(
        "snapshot_date", F.coalesce(F.col("rate"), F.lit(1.0)).alias("base_rate")
    )


def convert_currency(orders: DataFrame, latest: DataFrame, base: DataFrame) -> DataFrame:
    """Add ``amount_gtq = amount_untaxed * base_rate / source_rate`` to date-tagged orders.

    The rates of the order's run date price all history; the order's own date and company
    play no part. A currency that is NULL or has no rate counts as 1.0. Both rate tables
    hold one row per run date and currency at most, so they are broadcast."""
    source = latest.select(
        F.col("snapshot_date").alias("_src_date"),
        F.col("currency_id").alias("_src_currency"),
        F.col("rate").alias("_source_rate"),
    )
    bases = base.select(F.col("snapshot_date").alias("_base_date"), "base_rate")
    joined = orders.join(
        F.broadcast(source),
        (F.col("snapshot_date") == F.col("_src_date")) & (F.col("currency_id") == F.col("_src_currency")),
        "left",
    ).join(F.broadcast(bases), F.col("snapshot_date") == F.col("_base_date"), "left")
    amount = F.col("amount_untaxed") * F.col("base_rate") / F.coalesce(F.col("_source_rate"), F.lit(1.0))
    return joined.withColumn("amount_gtq", amount).drop(
        "_src_date", "_src_currency", "_source_rate", "_base_date", "base_rate"
    )
