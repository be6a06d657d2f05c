"""History and portfolio rules on small made-up snapshots and orders."""

from datetime import date, datetime

from tierwise.config import ScoringConfig
from tierwise.operators import history as hist
from tierwise.operators import portfolio as pf
from tierwise.sources.schemas import ORDER_FACTS, RFM_SNAPSHOTS


def _row(day, pid, tier, am="Ana", segment="S"):
    return (day, pid, f"C{pid}", am, True, segment, 180, tier != "inactivo", 5, 1, 10.0, 1, 1, 1, tier)


def test_single_stored_date_makes_everyone_new(spark):
    history = spark.createDataFrame([_row(date(2026, 11, 3), 1, "RF"), _row(date(2026, 11, 3), 2, "M")], RFM_SNAPSHOTS)
    compared = hist.compare_snapshots(history)
    assert {r["movimiento"] for r in compared.collect()} == {"nuevo"}
    assert [tuple(r) for r in hist.snapshot_dates(history).collect()] == [(date(2026, 11, 3), None)]
    facts = spark.createDataFrame([], ORDER_FACTS)
    view = pf.attach_period_metrics(compared, facts, date(2026, 1, 1), date(2026, 1, 31), date(2026, 2, 1), ScoringConfig())
    assert pf.movement_distribution(view).count() == 0


def test_previous_is_the_second_latest_date_for_everyone(spark):
    d1, d2, d3 = date(2026, 10, 1), date(2026, 10, 15), date(2026, 11, 1)
    rows = [
        _row(d1, 1, "R"), _row(d3, 1, "F"),
        _row(d2, 2, "RF"), _row(d3, 2, "FM"), _row(d3, 2, "FM"),
        _row(d2, 3, "F"), _row(d3, 3, "R"),
        _row(d2, 4, "R"), _row(d3, 4, "M"),
        _row(d2, 5, "RFM"),
    ]
    compared = hist.compare_snapshots(spark.createDataFrame(rows, RFM_SNAPSHOTS))
    got = {r["partner_id"]: (r["tier_prev"], r["movimiento"]) for r in compared.collect()}
    assert got == {1: (None, "nuevo"), 2: ("RF", "= estable"), 3: ("F", "↑ subió"), 4: ("R", "↓ bajó")}


def test_period_metrics_and_non_buyer_recency(spark):
    history = spark.createDataFrame([_row(date(2026, 11, 3), 1, "RF"), _row(date(2026, 11, 3), 2, "M")], RFM_SNAPSHOTS)
    facts = spark.createDataFrame(
        [(10, 1, datetime(2026, 1, 1, 9), 100.0, "S"), (11, 1, datetime(2026, 1, 31, 10), 50.5, "S"),
         (12, 1, datetime(2026, 2, 1, 0), 7.0, "S")],
        ORDER_FACTS,
    )
    view = pf.attach_period_metrics(
        hist.compare_snapshots(history), facts, date(2026, 1, 1), date(2026, 1, 31), date(2026, 2, 1), ScoringConfig()
    )
    got = {r["partner_id"]: (r["M_periodo"], r["F_periodo"], r["R_periodo"]) for r in view.collect()}
    assert got == {1: (150.5, 2, -1), 2: (0.0, 0, 30)}


def test_filters_matching_nobody(spark):
    history = spark.createDataFrame([_row(date(2026, 11, 3), 1, "RF")], RFM_SNAPSHOTS)
    facts = spark.createDataFrame([], ORDER_FACTS)
    view = pf.attach_period_metrics(
        hist.compare_snapshots(history), facts, date(2026, 1, 1), date(2026, 1, 31), date(2026, 2, 1), ScoringConfig()
    )
    empty = pf.filter_portfolio(view, manager="Nobody")
    assert [tuple(r) for r in pf.portfolio_kpis(empty).collect()] == [(0, 0, None, 0, None, 0, 0.0)]
    assert pf.filter_portfolio(view, tiers=[]).count() == 1
    assert pf.segment_tier_counts(view, None).count() == 0


def test_order_date_bounds_without_orders(spark):
    facts = spark.createDataFrame([], ORDER_FACTS)
    row = pf.order_date_bounds(facts, date(2026, 12, 1), ScoringConfig()).collect()[0]
    assert tuple(row) == (date(2024, 12, 11), date(2026, 12, 1), date(2025, 12, 1), date(2026, 12, 1))
