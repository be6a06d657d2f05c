"""Declared schemas of the ERP exports and of the published tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema(ddl: str) -> StructType:
    """A flat, nullable schema from ``"name type, name type"`` text."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

ERP_ORDERS = schema(
    "order_id bigint, order_ref string, date_order timestamp_ntz, partner_id bigint, "
    "currency_id bigint, amount_untaxed double, seller_name string, state string, "
    "company_id bigint, create_date timestamp_ntz, client_order_ref string"
)
ERP_PARTNERS = schema(
    "partner_id bigint, display_name string, is_company boolean, "
    "commercial_partner_ref string, salesperson_ref string, country_code string, "
    "write_date timestamp_ntz"
)
SEGMENT_ROSTER = schema("partner_id bigint, partner_name string, segment string")
SEGMENT_CONFIG = schema(
    "segment string, segment_pos int, window_days int, recent_days int, frequency_cut double"
)
ERP_EMPLOYEES = schema(
    "employee_id bigint, employee_name string, user_ref string, active boolean"
)
ERP_CONTRACTS = schema(
    "contract_id bigint, employee_id bigint, state string, company_id bigint, "
    "date_start date, date_end date"
)
ERP_CURRENCIES = schema("currency_id bigint, code string, active boolean")
ERP_RATES = schema(
    "rate_id bigint, currency_id bigint, rate_date date, rate double, company_id bigint"
)

RFM_SNAPSHOTS = schema(
    "snapshot_date date, partner_id bigint, partner_name string, am_name string, "
    "is_active_am boolean, segment string, window_days bigint, active_in_window boolean, "
    "R_days bigint, F bigint, M_gtq double, R_score bigint, F_score bigint, M_score bigint, "
    "tier string"
)
ORDER_FACTS = schema(
    "order_id bigint, partner_id bigint, order_date timestamp_ntz, amount_gtq double, "
    "segment string"
)
AM_THRESHOLDS = schema(
    "snapshot_date date, am_name string, segment string, m_threshold_gtq double, "
    "n_active_clients bigint, n_above_threshold bigint"
)

# Export name -> declared schema.
EXPORTS = {
    "erp_orders": ERP_ORDERS,
    "erp_partners": ERP_PARTNERS,
    "segment_roster": SEGMENT_ROSTER,
    "segment_config": SEGMENT_CONFIG,
    "erp_employees": ERP_EMPLOYEES,
    "erp_contracts": ERP_CONTRACTS,
    "erp_currencies": ERP_CURRENCIES,
    "erp_rates": ERP_RATES,
    "score_history": RFM_SNAPSHOTS,
    "threshold_history": AM_THRESHOLDS,
}

SNAPSHOT_COLUMNS = tuple(RFM_SNAPSHOTS.fieldNames())
ORDER_FACT_COLUMNS = tuple(ORDER_FACTS.fieldNames())
THRESHOLD_COLUMNS = tuple(AM_THRESHOLDS.fieldNames())
