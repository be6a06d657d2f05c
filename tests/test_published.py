"""Published runs on small made-up exports: the portfolio from stored tables, backfills
that stop part-way, the funnel log and the daily totals."""

import uuid
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from builders import at, company, exports
from plans import plan_text
from tierwise.config import ScoringConfig
from tierwise.operators import portfolio as pf
from tierwise.plans import daily_totals
from tierwise.plans.backfill import publish_backfill, snapshot_backfill
from tierwise.plans.portfolio import published_portfolio
from tierwise.plans.publish import STAGES, publish_run
from tierwise.plans.snapshot import build_order_facts
from tierwise.sources import storage

FIRST, AS_OF = date(2026, 11, 17), date(2026, 12, 1)
#: Order 4 is entered on 2026-12-10, the others when they are placed.
ENTERED = "CASE WHEN order_id = 4 THEN TIMESTAMP_NTZ'2026-12-10' ELSE create_date END"


def shop(spark, *more):
    orders = [(1, at(2026, 6, 10), 1, 10), (2, at(2026, 11, 10, 9), 1, 30), (3, at(2026, 11, 20), 2, 20), *more]
    return exports(spark, orders, [company(1), company(2), company(3)], [(1, "A", "S"), (2, "B", "S"), (3, "C", "S")])


@pytest.fixture()
def database():
    return f"t_{uuid.uuid4().hex[:8]}"


def test_portfolio_comes_from_the_published_tables(spark, scratch, database):
    publish_run(spark, shop(spark), FIRST, database, scratch)
    publish_run(spark, shop(spark), AS_OF, database, scratch)
    view = published_portfolio(spark, database, AS_OF)
    found = {r.partner_id: (r.tier_prev, r.tier, r.movimiento, r.M_periodo, r.F_periodo, r.R_periodo) for r in view.collect()}
    # The default period ends with the last order, on 2026-11-20. Of two buyers, one with
    # two orders is frequent; on the first date there was only one.
    assert found == {
        1: ("RM", "RFM", "↑ subió", 40.0, 2, 9),
        2: ("inactivo", "R", "↑ subió", 20.0, 1, 0),
        3: ("inactivo", "inactivo", "= estable", 0.0, 0, 163),
    }
    plan = plan_text(view)
    assert "snapshot_date" in plan.split("PartitionFilters:")[1].split("\n")[0]
    assert "GreaterThanOrEqual(order_date" in plan and "erp_orders" not in plan


def test_a_stopped_backfill_leaves_finished_dates_new(spark, scratch, database, monkeypatch):
    ex, days, write = shop(spark), [date(2026, 11, 3), FIRST, AS_OF], storage.write_snapshot
    storage.init_tables(spark, database, scratch)
    between = date(2026, 11, 10)
    for day in [*days, between]:
        stale = spark.createDataFrame([(day, 9, "old", "Ana", True, "S", 180, True, 1, 1, 1.0, 1, 1, 1, "F")] * 2, storage.RFM_SNAPSHOTS)
        write(spark, database, stale, day)

    def stop_at_last(session, name, rows, day):
        if day == AS_OF:
            raise InterruptedError
        write(session, name, rows, day)

    def stored():
        rows = storage.load_snapshots(spark, database).collect()
        return {day: sorted(tuple(r) for r in rows if r.snapshot_date == day) for day in {r.snapshot_date for r in rows}}

    monkeypatch.setattr(storage, "write_snapshot", stop_at_last)
    with pytest.raises(InterruptedError):
        publish_backfill(spark, ex, days, database, scratch)
    half = stored()
    assert [r[2] for r in half[AS_OF]] == ["old", "old"] and [r[1] for r in half[FIRST]] == [1, 2, 3]
    monkeypatch.setattr(storage, "write_snapshot", write)
    publish_backfill(spark, ex, reversed(days), database, scratch)
    whole = stored()
    clean = [tuple(r) for r in snapshot_backfill(ex, days).collect()]
    assert {d: whole[d] for d in days} == {d: sorted(r for r in clean if r[0] == d) for d in days}
    assert len(whole[between]) == 2 and whole[FIRST] == half[FIRST]


def test_funnel_log_keeps_every_run(spark, scratch, database):
    publish_run(spark, shop(spark), FIRST, database, scratch)
    # An export that arrives without orders.
    broken = replace(shop(spark), orders=shop(spark).orders.where("false"))
    for _ in range(2):
        publish_run(spark, broken, AS_OF, database, scratch)
    rows = [(r.snapshot_date, r.stage_pos, r.stage, r.n) for r in storage.load_funnel(spark, database).collect()]
    counts = {FIRST: [3, 1, 2, 2, 3, 2, 1], AS_OF: [3, 1, 0, 0, 3, 0, 0]}
    assert sorted(rows) == [(d, k + 1, s, counts[d][k]) for d in (FIRST, AS_OF) for k, s in enumerate(STAGES)]


def test_late_orders_change_their_own_days(spark, scratch, database):
    late = (4, at(2026, 11, 10, 7), 1, 5)
    early, whole = shop(spark), shop(spark, late)
    # Only the late order was entered after the first load.
    whole = replace(whole, orders=whole.orders.withColumn("create_date", F.expr(ENTERED)))
    assert len(daily_totals.update_daily_totals(spark, early, AS_OF, database, scratch)) == 3
    for _ in range(2):
        days = daily_totals.update_daily_totals(spark, whole, AS_OF, database, scratch, datetime(2026, 12, 5))
        assert days == [date(2026, 11, 10)]
    totals = storage.load_daily_totals(spark, database)
    rows = sorted((r.partner_id, r.order_day, r.n_orders, r.amount_untaxed, r.last_order) for r in totals.collect())
    assert rows == [
        (1, date(2026, 6, 10), 1, 10.0, at(2026, 6, 10)),
        (1, date(2026, 11, 10), 2, 35.0, at(2026, 11, 10, 9)),
        (2, date(2026, 11, 20), 1, 20.0, at(2026, 11, 20)),
    ]
    for period in ((date(2026, 6, 1), date(2026, 11, 10)), (date(2026, 11, 10), date(2026, 11, 30)), (date(2020, 1, 1), date(2020, 2, 1))):
        facts = build_order_facts(whole, AS_OF, ScoringConfig())
        wanted = pf.period_metrics(pf.period_orders(facts, *period), period[1])
        found = daily_totals.period_metrics_from_totals(totals, whole, AS_OF, *period)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))
