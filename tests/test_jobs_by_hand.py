"""Every report job over one small made-up shop, with results worked out by hand."""

import tempfile
from datetime import date, datetime

import pytest

from builders import at, company, exports
from tierwise import runs
from tierwise.config import RunParameters
from tierwise.sources.exports import EXPORT_NAMES
from tierwise.sources.schemas import RFM_SNAPSHOTS

NONE = "Sin asignar"
ALL = RunParameters(manager=None)
BEFORE, LATEST = date(2026, 11, 3), date(2026, 11, 17)


@pytest.fixture(scope="module")
def shop(spark):
    """Account 1 has a contact (10). Two orders of account 2 share a time. Order 7 lies on
    the first midnight of the longest lookback; 5, 6, 8 and 10 are out of scope."""
    contact = (10, "Contact", False, '[1, "Company 1"]', "false", "GT", datetime(2024, 1, 1))
    orders = [
        (1, at(2026, 11, 1), 1, 100), (1, at(2026, 11, 1), 1, 100),
        (2, at(2026, 11, 20, 10), 10, 50, "Carla", 2),
        (3, at(2026, 11, 25), 2, 30, None), (4, at(2026, 11, 25), 2, 20, "Dora"),
        (5, at(2026, 11, 26), 2, 1000, "Dora", 1, "draft"), (6, at(2026, 11, 26), 2, 1000, "Dora", 1, "sale", 7),
        (7, at(2024, 12, 11), 3, 10, "Beto"), (8, at(2024, 12, 10, 23), 3, 1000, "Beto"),
        (9, at(2026, 12, 1, 23), 4, 70, "Eva"), (10, at(2026, 12, 2), 4, 1000, "Eva"),
        (11, at(2026, 11, 2), None, 5), (12, at(2026, 11, 3), 5, 5, "Fay"),
    ]
    made = exports(
        spark, orders,
        [company(1), company(2, None), company(3, "Beto"), company(4, None), company(5, None), company(7), contact],
        [(1, "A", "S"), (2, "B", "S"), (3, "C", "T"), (4, "D", "T"), (5, "E", "X"), (6, "F", None), (7, "G", "S")],
        rules=[("S", 1, 180, 31, 0.6), ("T", 2, 720, 181, 0.6)],
        employees=[(1, "a", '[700, "Ana"]', True), (2, "b", '[701, "Beto"]', True), (3, "c", "false", True), (4, "d", '[702, "Ana"]', True)],
        contracts=[(n, e, state, c, date(2020, 1, 1), None) for n, (e, state, c) in enumerate(
            [(1, "open", 1), (2, "close", 1), (3, "open", 1), (4, "open", 7), (2, "open", 9)])],
        currencies=[(1, "GTQ", True), (2, "USD", True)],
        rates=[(1, 1, date(2026, 11, 24), 7.0, 1), (2, 1, date(2026, 11, 24), 8.0, 5), (3, 2, date(2026, 11, 20), 2.0, 1),
               (4, 2, date(2026, 11, 27), None, 1), (5, 2, date(2026, 12, 5), 9.0, 1), (6, 1, date(2026, 11, 30), 99.0, 7)],
    )
    folder = tempfile.mkdtemp(prefix="tierwise-shop-")
    for field, name in EXPORT_NAMES.items():
        getattr(made, field).write.parquet(f"{folder}/{name}.parquet")

    def row(day, partner, tier, manager, segment):
        return (day, partner, f"C{partner}", manager, manager == "Ana", segment, 180, True, 5, 1, 1234.5, 1, 1, 1, tier)

    history = [row(BEFORE, 1, "RF", "Ana", "S"), row(BEFORE, 2, "R", "Ana", "T"), row(BEFORE, 2, "R", "Ana", "T"),
               row(LATEST, 1, "RFM", "Ana", "S"), row(LATEST, 2, "F", "Ana", "T"), row(LATEST, 3, "otros", "Beto", "S"), row(LATEST, 3, "otros", "Beto", "S")]
    spark.createDataFrame(history, RFM_SNAPSHOTS).write.parquet(f"{folder}/score_history.parquet")
    return folder


THIRD = pytest.approx(100 / 3)
EXPECTED = {
    "confirmed_orders": (["order_id"], [(1,), (2,), (3,), (4,), (7,), (9,), (11,), (12,)]),
    "roll_up_accounts": (["order_id", "account_id"], [(1, 1), (2, 1), (3, 2), (4, 2), (7, 3), (9, 4), (12, 5)]),
    "latest_rates": (["currency_id", "rate_id", "rate"], [(1, 2, 8.0), (2, 4, 1.0)]),
    "base_rate": (["base_rate"], [(8.0,)]),
    "convert_currency": (["order_id", "amount_gtq"], [(1, 100.0), (2, 400.0), (3, 30.0), (4, 20.0), (7, 10.0), (9, 70.0), (12, 5.0)]),
    "attach_segment": (["order_id", "account_id", "segment"], [(1, 1, "S"), (2, 1, "S"), (3, 2, "S"), (4, 2, "S"), (7, 3, "T"), (9, 4, "T"), (12, 5, "X")]),
    "window_bounds": (["segment", "window_start", "window_end", "extract_start", "as_of_text"], [
        ("S", at(2026, 6, 4), at(2026, 12, 2), at(2024, 12, 11), "2026-12-01"), ("T", at(2024, 12, 11), at(2026, 12, 2), at(2024, 12, 11), "2026-12-01")]),
    "distinct_keys": (["kind", "key_id"], [("employee", 1), ("employee", 3), ("employee", 4), *(("partner", n) for n in (1, 2, 3, 4, 5, 10))]),
    "active_managers": (["am_name"], [("Ana",)]),
    "assigned_managers": (["partner_id", "am_name"], [(1, "Ana"), (2, None), (3, "Beto"), (4, None), (5, None), (6, None), (7, "Ana")]),
    "last_order_seller": (["account_id", "order_id", "seller_name"], [(1, 2, "Carla"), (2, 3, None), (3, 7, "Beto"), (4, 9, "Eva"), (5, 12, "Fay")]),
    "resolve_managers": (["partner_id", "am_name"], [(1, "Ana"), (2, NONE), (3, "Beto"), (4, "Eva"), (5, "Fay"), (6, NONE), (7, "Ana")]),
    "manager_coverage": (["n_managers", "n_with_manager", "n_customers"], [(4, 5, 7)]),
    "customer_rfm": (["partner_id", "segment", "R_days", "F", "M_gtq"], [(1, "S", 10, 2, 500.0), (2, "S", 6, 2, 50.0), (3, "T", 720, 1, 10.0), (4, "T", -1, 1, 70.0)]),
    "customer_universe": (["partner_id", "active_in_window"], [(1, True), (2, True), (3, True), (4, True), (7, False)]),
    "flag_active_manager": (["partner_id", "am_name", "is_active_am"], [(1, "Ana", True), (2, NONE, False), (3, "Beto", False), (4, "Eva", False), (7, "Ana", True)]),
    "assign_tier": (["partner_id", "tier"], [(1, "RFM"), (2, "RFM"), (3, "FM"), (4, "RFM"), (7, "inactivo")]),
    "segment_activity": (["segment", "n_active", "n_inactive"], [("S", 2, 1), ("T", 2, 0)]),
    "segment_flag_shares": (["segment", "n_customers", "n_recent", "pct_recent", "n_high_value"], [("S", 3, 2, pytest.approx(200 / 3), 2), ("T", 2, 1, 50.0, 2)]),
    "segment_tier_mix": (["segment", "tier", "tier_pos", "n", "share_pct"], [
        ("S", "RFM", 1, 2, pytest.approx(200 / 3)), ("S", "inactivo", 9, 1, THIRD), ("T", "FM", 4, 1, 50.0), ("T", "RFM", 1, 1, 50.0)]),
    "global_summary": (["n_total", "n_active", "n_inactive"], [(5, 4, 1)]),
    "global_tier_mix": (["tier", "n", "share_pct", "position"], [("FM", 1, 20.0, 2), ("RFM", 3, 60.0, 1), ("inactivo", 1, 20.0, 3)]),
    "all_segments": (["segment", "configured", "n_roster", "n_scored", "n_orders"], [("S", True, 3, 3, 4), ("T", True, 2, 2, 2), ("X", False, 1, 0, 1)]),
    "run_counts": (["stage_pos", "n"], [(1, 7), (2, 1), (3, 8), (4, 7), (5, 5), (6, 7), (7, 4)]),
    "order_by_count": (["segment", "n", "position"], [("S", 3, 1), ("T", 2, 2), ("X", 1, 3), (None, 1, 4)]),
    "snapshot_at": (["snapshot_date", "partner_id", "tier"], [(BEFORE, 1, "RF"), (BEFORE, 2, "R"), (BEFORE, 2, "R")]),
    "order_tiers": (["tier", "n", "position"], [("F", 1, 2), ("RFM", 1, 1), ("otros", 1, 3)]),
    "filter_options": (["facet", "value", "position"], [("manager", "Ana", 1), ("segment", "S", 1), ("segment", "T", 2), ("tier", "F", 2), ("tier", "RFM", 1), ("tier", "otros", 3)]),
    "tier_transition_matrix": (["tier_prev", "tier", "n"], [("R", "F", 1), ("RF", "RFM", 1), (None, "otros", 1)]),
    "snapshot_trend": (["snapshot_date", "tier", "n", "share_pct"], [
        (BEFORE, "R", 1, 50.0), (BEFORE, "RF", 1, 50.0), (LATEST, "F", 1, THIRD), (LATEST, "RFM", 1, THIRD), (LATEST, "otros", 1, THIRD)]),
    "manager_tier_movement": (["am_name", "n_customers", "n_up", "n_down", "n_stable", "n_new"], [("Ana", 2, 1, 1, 0, 0), ("Beto", 1, 0, 0, 0, 1)]),
    "portfolio_kpis": (["n_customers", "n_buyers", "buyers_pct", "n_rfm", "rfm_pct", "n_up", "volume_gtq"], [(3, 2, pytest.approx(200 / 3), 1, THIRD, 1, 550.0)]),
    "tier_distribution": (["tier", "position", "n"], [("F", 2, 1), ("RFM", 1, 1), ("otros", 3, 1)]),
    "movement_distribution": (["movimiento", "n", "position"], [("nuevo", 1, 1), ("↑ subió", 1, 2), ("↓ bajó", 1, 3)]),
    "manager_period_summary": (["am_name", "n_customers", "n_buyers", "n_rfm", "n_up", "volume_gtq"], [("Ana", 2, 2, 1, 1, 550.0), ("Beto", 1, 0, 0, 0, 0.0)]),
}
FILTERED = ("portfolio_kpis", "tier_distribution", "movement_distribution")


@pytest.mark.parametrize("job", EXPECTED)
def test_job(spark, shop, job):
    columns, rows = EXPECTED[job]
    found = getattr(runs, job)(spark, shop, *([ALL] if job in FILTERED else [])).select(*columns).collect()
    assert sorted(map(tuple, found), key=lambda r: [(v is None, v) for v in r if not isinstance(v, float)]) == rows


def test_one_managers_portfolio(spark, shop):
    counts = runs.segment_tier_counts(spark, shop, RunParameters(manager="Ana"))
    assert sorted(map(tuple, counts.collect())) == [("S", "RFM", 1), ("T", "F", 1)]
