"""Who manages each customer, and which managers are active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.config import UNASSIGNED_MANAGER, ScoringConfig
from tierwise.functions.relations import relation_name


def active_managers(
    employees: DataFrame, contracts: DataFrame, config: ScoringConfig
) -> DataFrame:
    """Distinct non-NULL user names of employees holding an open contract in the
    contract companies. Names compare exactly; namesakes give one row."""
    open_contracts = contracts.where(
        (F.col("state") == F.lit(config.open_contract_state))
        & F.col("company_id").isin(list(config.contract_companies))
    ).select("employee_id")
    return (
        employees.join(open_contracts, "employee_id", "left_semi")
        .select(relation_name("user_ref").alias("am_name"))
        .where(F.col("am_name").isNotNull())
        .distinct()
    )


def assigned_managers(customers: DataFrame, decoded_partners: DataFrame) -> DataFrame:
    """The manager named on each roster customer's own partner record, or NULL."""
    own = decoded_partners.select("partner_id", F.col("manager_name").alias("am_name"))
    return customers.select("partner_id").join(own, "partner_id", "left")


def latest_order() -> Column:
    """Aggregate: id, time and seller of a group's latest order, a NULL seller included.

    Equal times go to the lowest order id. ``max_by`` aggregates partially, so
    an account holding a third of all orders still reduces map-side.
    """
    return F.max_by(
        F.struct("order_id", "date_order", "seller_name"),
        F.struct(F.col("date_order"), -F.col("order_id")),
    )


def last_order_seller(rolled: DataFrame) -> DataFrame:
    """The seller on each account's latest order, NULL included."""
    latest = rolled.groupBy("account_id").agg(latest_order().alias("last"))
    return latest.select(
        "account_id",
        F.col("last.order_id").alias("order_id"),
        F.col("last.date_order").alias("date_order"),
        F.col("last.seller_name").alias("seller_name"),
    )


def resolved_manager(assigned: Column, last_seller: Column) -> Column:
    """Assigned manager, else the seller of the account's latest order, else
    ``Sin asignar``. Empty names count as missing; others stay exactly as stored."""
    return F.coalesce(
        F.nullif(assigned, F.lit("")), F.nullif(last_seller, F.lit("")), F.lit(UNASSIGNED_MANAGER)
    )


def resolve_managers(
    customers: DataFrame, assigned: DataFrame, last_seller: DataFrame
) -> DataFrame:
    """The :func:`resolved_manager` of every roster customer."""
    sellers = last_seller.select(
        F.col("account_id").alias("partner_id"), F.col("seller_name").alias("_seller")
    )
    return (
        customers.select("partner_id")
        .join(assigned, "partner_id", "left")
        .join(sellers, "partner_id", "left")
        .select("partner_id", resolved_manager(F.col("am_name"), F.col("_seller")).alias("am_name"))
    )


def flag_active_manager(scored: DataFrame, active: DataFrame) -> DataFrame:
    """Add ``is_active_am``: the manager's name is an active manager's name.

    The active list is bounded by the staff register, so it is broadcast.
    """
    names = active.select(F.col("am_name").alias("_active_name")).distinct()
    return (
        scored.join(F.broadcast(names), F.col("am_name") == F.col("_active_name"), "left")
        .withColumn("is_active_am", F.col("_active_name").isNotNull())
        .drop("_active_name")
    )
