"""Scoring rules on hand-built customers."""

from datetime import date

import pytest

from builders import at, company, exports
from tierwise.plans.snapshot import score_run

AS_OF = date(2026, 12, 1)


def six_customers(spark):
    orders = [
        (1, at(2026, 12, 1, 10), 1, 200), (2, at(2026, 11, 1), 1, 200), (3, at(2026, 10, 1), 1, 100),
        (4, at(2026, 11, 21), 2, 40), (5, at(2026, 11, 1), 2, 30), (6, at(2026, 10, 1), 2, 30),
        (7, at(2026, 10, 31), 3, 400),
        (8, at(2026, 10, 30), 4, 150), (9, at(2026, 9, 1), 4, 150),
        (10, at(2026, 8, 23), 5, 200),
    ]
    partners = [company(i) for i in range(1, 7)]
    roster = [(i, f"Customer {i}", "S") for i in range(1, 7)]
    return exports(spark, orders, partners, roster)


def test_six_customer_case(spark):
    run = score_run(six_customers(spark), AS_OF)
    got = {r["partner_id"]: r for r in run.scored.collect()}
    expected = {
        1: (-1, 3, 500.0, 0.8, 0.9, 1.0, 4, 5, 5, "RFM"),
        2: (10, 3, 100.0, 0.6, 0.9, 0.2, 3, 5, 1, "RF"),
        3: (31, 1, 400.0, 0.4, 0.3, 0.8, 2, 2, 4, "RM"),
        4: (32, 2, 300.0, 0.2, 0.6, 0.6, 1, 3, 3, "F"),
        5: (100, 1, 200.0, 0.0, 0.3, 0.4, 1, 2, 2, "otros"),
        6: (180, 0, 0.0, 0.0, 0.0, 0.0, 1, 1, 1, "inactivo"),
    }
    for pid, exp in expected.items():
        r = got[pid]
        actual = (r["R_days"], r["F"], r["M_gtq"], r["R_pct"], r["F_pct"], r["M_pct"],
                  r["R_score"], r["F_score"], r["M_score"], r["tier"])
        assert actual[:3] == exp[:3]
        assert actual[3:6] == pytest.approx(exp[3:6])
        assert actual[6:] == exp[6:], pid
    audit = run.audit.collect()
    assert len(audit) == 1
    assert audit[0]["m_threshold_gtq"] == 340.0
    assert (audit[0]["n_active_clients"], audit[0]["n_above_threshold"]) == (5, 2)


def test_lone_buyer_scores_one_and_is_recent_high_value(spark):
    ex = exports(spark, [(1, at(2026, 11, 30), 1, 10)], [company(1), company(2)],
                 [(1, "A", "S"), (2, "B", "S")])
    r = {x["partner_id"]: x for x in score_run(ex, AS_OF).scored.collect()}[1]
    assert (r["R_score"], r["F_score"], r["M_score"], r["tier"]) == (1, 1, 1, "RM")


def test_four_single_order_buyers_are_frequent(spark):
    orders = [(i, at(2026, 11, i), i, 10 * i) for i in range(1, 5)]
    ex = exports(spark, orders, [company(i) for i in range(1, 5)], [(i, "C", "S") for i in range(1, 5)])
    rows = score_run(ex, AS_OF).scored.collect()
    assert {r["F_pct"] for r in rows} == {0.625}
    assert all(r["high_F"] for r in rows)


def test_window_cutoff_midnight_is_inside(spark):
    # 180-day lookback from 2026-12-01 starts at 2026-06-04 00:00.
    orders = [(1, at(2026, 6, 4), 1, 10), (2, at(2026, 6, 3, 23), 2, 10)]
    ex = exports(spark, orders, [company(1), company(2)], [(1, "A", "S"), (2, "B", "S")])
    got = {r["partner_id"]: r["active_in_window"] for r in score_run(ex, AS_OF).snapshot.collect()}
    assert got == {1: True, 2: False}


def test_currency_conversion_edges(spark):
    # Base rate 7.75; source rates 0.5, zero and missing.
    rates = [(1, 1, date(2026, 1, 1), 7.75, 1), (2, 2, date(2026, 1, 1), 0.5, 1), (3, 3, date(2026, 1, 1), 0.0, 5)]
    orders = [(1, at(2026, 11, 1), 1, 100, "Ana", 2), (2, at(2026, 11, 1), 1, 100, "Ana", 3),
              (3, at(2026, 11, 1), 1, 100, "Ana", 4), (4, at(2026, 11, 1), 1, 100, "Ana", None)]
    currencies = [(1, "GTQ", True), (2, "USD", True), (3, "EUR", True), (4, "CAD", False)]
    ex = exports(spark, orders, [company(1)], [(1, "A", "S")], currencies=currencies, rates=rates)
    got = {r["order_id"]: r["amount_gtq"] for r in score_run(ex, AS_OF).converted.collect()}
    assert got == {1: 1550.0, 2: 775.0, 3: 775.0, 4: 775.0}


def test_manager_fallback_uses_latest_order_only(spark):
    orders = [(1, at(2026, 11, 1), 1, 10, None), (2, at(2026, 10, 1), 1, 10, "Luis"),
              (3, at(2026, 11, 5), 2, 10, "Zoe"), (4, at(2026, 11, 5), 2, 10, "Yan"),
              (5, at(2026, 11, 5), 3, 10, "")]
    partners = [company(1, None), company(2, None), company(3, None)]
    ex = exports(spark, orders, partners, [(1, "A", "S"), (2, "B", "S"), (3, "C", "S"), (4, "D", "S")])
    got = {r["partner_id"]: r["am_name"] for r in score_run(ex, AS_OF).snapshot.collect()}
    assert got == {1: "Sin asignar", 2: "Zoe", 3: "Sin asignar", 4: "Sin asignar"}


def test_contacts_roll_up_one_hop_and_repeats_count_once(spark):
    partners = [company(1), (11, "Contact", False, '[1, "Company 1"]', "false", None, at(2024, 1, 1)),
                (12, "Sub", False, '[11, "Contact"]', "false", None, at(2024, 1, 1))]
    orders = [(1, at(2026, 11, 1), 11, 10), (1, at(2026, 11, 1), 11, 10), (2, at(2026, 11, 2), 12, 5)]
    ex = exports(spark, orders, partners, [(1, "A", "S"), (11, "Contact", "S")])
    got = {r["partner_id"]: (r["F"], r["M_gtq"]) for r in score_run(ex, AS_OF).snapshot.collect()}
    assert got == {1: (1, 10.0), 11: (1, 5.0)}


def test_roster_conflicts_are_quarantined(spark):
    roster = [(1, "A", "S"), (1, "A", "S"), (2, "B", "S"), (2, "B", "T"), (3, None, "S"), (3, None, "S")]
    ex = exports(spark, [], [company(1)], roster)
    run = score_run(ex, AS_OF)
    assert sorted(r["partner_id"] for r in run.snapshot.collect()) == [1, 3]
    assert [tuple(r) for r in run.quarantine.collect()] == [(2, 2)]


def test_unconfigured_segments_keep_orders_but_get_no_rows(spark):
    orders = [(1, at(2026, 11, 1), 1, 10), (2, at(2026, 11, 1), 2, 10)]
    ex = exports(spark, orders, [company(1), company(2)], [(1, "A", "S"), (2, "B", "s ")])
    run = score_run(ex, AS_OF)
    assert [r["partner_id"] for r in run.snapshot.collect()] == [1]
    assert sorted(r["segment"] for r in run.facts.collect()) == ["S", "s "]


def test_empty_orders_make_everyone_inactive(spark):
    ex = exports(spark, [], [company(1)], [(1, "A", "S")])
    rows = score_run(ex, AS_OF).snapshot.collect()
    assert [(r["tier"], r["R_days"], r["F"], r["M_gtq"]) for r in rows] == [("inactivo", 180, 0, 0.0)]


def test_several_dates_in_one_plan_equal_separate_runs(spark):
    from tierwise.plans.snapshot import score_runs

    ex = six_customers(spark)
    days = [date(2026, 10, 15), date(2026, 11, 1), AS_OF]
    together = sorted(tuple(r) for r in score_runs(ex, days).snapshot.collect())
    separate = sorted(tuple(r) for d in days for r in score_run(ex, d).snapshot.collect())
    assert together == separate
    assert {r[0] for r in together} == set(days)
