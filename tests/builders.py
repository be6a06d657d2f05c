"""Small made-up ERP exports for tests (names and ids are invented)."""

from __future__ import annotations

from datetime import date, datetime

from tierwise.sources import schemas
from tierwise.sources.exports import Exports

RULES = [("S", 1, 180, 31, 0.6)]


def exports(spark, orders, partners=None, roster=None, rules=RULES, employees=None,
            contracts=None, currencies=None, rates=None) -> Exports:
    def frame(rows, schema):
        return spark.createDataFrame(rows or [], schema)

    order_rows = []
    for o in orders:
        order_id, ts, partner, amount = o[:4]
        seller = o[4] if len(o) > 4 else "Ana"
        currency = o[5] if len(o) > 5 else 1
        state = o[6] if len(o) > 6 else "sale"
        company = o[7] if len(o) > 7 else 1
        order_rows.append((order_id, f"S{order_id}", ts, partner, currency, float(amount), seller,
                           state, company, ts, None))
    return Exports(
        orders=frame(order_rows, schemas.ERP_ORDERS),
        partners=frame(partners, schemas.ERP_PARTNERS),
        roster=frame(roster, schemas.SEGMENT_ROSTER),
        rules=frame(rules, schemas.SEGMENT_CONFIG),
        employees=frame(employees or [(1, "Ana", '[700, "Ana"]', True)], schemas.ERP_EMPLOYEES),
        contracts=frame(contracts or [(1, 1, "open", 1, date(2020, 1, 1), None)], schemas.ERP_CONTRACTS),
        currencies=frame(currencies or [(1, "GTQ", True)], schemas.ERP_CURRENCIES),
        rates=frame(rates, schemas.ERP_RATES),
    )


def company(pid: int, manager: str | None = "Ana"):
    sales = f'[700, "{manager}"]' if manager else "false"
    return (pid, f"Company {pid}", True, f'[{pid}, "Company {pid}"]', sales, "GT", datetime(2024, 1, 1))


def at(y, m, d, h=0):
    return datetime(y, m, d, h)
