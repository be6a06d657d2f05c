"""Spells, trends, audits and follow-up lists on small made-up tables."""

from datetime import date, datetime

import pytest

from builders import at, company, exports
from tierwise.config import ScoringConfig
from tierwise.operators import follow_up
from tierwise.operators import history as hist
from tierwise.operators.reports import purchase_cycle
from tierwise.plans.snapshot import OrderStages, score_run
from tierwise.sources.schemas import AM_THRESHOLDS, ERP_ORDERS
from tierwise.sources.text_exports import TIME_FORMAT, load_text_export

D = [date(2026, 9, 1), date(2026, 9, 15), date(2026, 10, 1), date(2026, 11, 20)]
AS_OF = date(2026, 12, 1)


def stored(spark, *rows):
    return spark.createDataFrame([(D[day], partner, tier) for day, partner, tier in rows], "snapshot_date date, partner_id long, tier string")


def test_absence_or_another_tier_ends_a_spell(spark):
    history = stored(
        spark, *((day, 1, "R") for day in range(4)), (1, 1, "R"),
        (0, 2, "F"), (1, 2, "F"), (3, 2, "F"),
        (0, 3, "M"), (1, 3, "RM"), (2, 3, "M"),
    )
    assert sorted(tuple(r) for r in hist.tier_spells(history).collect()) == [
        (1, "R", D[0], D[3], 4, True),
        (2, "F", D[0], D[1], 2, False), (2, "F", D[3], D[3], 1, True),
        (3, "M", D[0], D[0], 1, False), (3, "M", D[2], D[2], 1, False), (3, "RM", D[1], D[1], 1, False),
    ]
    assert hist.tier_spells(history.where("false")).count() == 0


def test_differences_list_customers_of_either_side(spark):
    old = stored(spark, (0, 1, "R"), (0, 1, "R"), (0, 2, "F"), (0, 3, "M"), (1, 1, "R"))
    new = stored(spark, (0, 1, "R"), (0, 2, "FM"), (0, 4, "otros"), (1, 1, "R"))
    assert sorted(map(tuple, hist.tier_differences(old, new).collect())) == [
        (D[0], 2, "F", "FM"), (D[0], 3, "M", None), (D[0], 4, None, "otros"),
    ]


def test_thresholds_compare_with_the_tables_previous_date(spark):
    rows = [(D[0], "Ana", "S", 10.0, 5, 2), (D[1], "Ana", "S", 12.5, 5, 2), (D[1], "Ana", "S", 12.5, 5, 2), (D[3], "Ana", "S", 11.0, 4, 2),
            (D[0], "Ana ", "S", 1.0, 1, 1), (D[2], "Ana ", "S", 3.0, 1, 1), (D[3], "Ana ", "S", 2.0, 1, 1), (D[1], "Ana", "T", 7.0, 1, 1)]
    trend = hist.threshold_trend(spark.createDataFrame(rows, AM_THRESHOLDS)).collect()
    assert {(r.snapshot_date, r.am_name, r.segment): (r.m_threshold_prev, r.change_gtq) for r in trend} == {
        (D[0], "Ana", "S"): (None, None), (D[1], "Ana", "S"): (10.0, 2.5), (D[3], "Ana", "S"): (None, None),
        (D[0], "Ana ", "S"): (None, None), (D[2], "Ana ", "S"): (None, None), (D[3], "Ana ", "S"): (3.0, -1.0),
        (D[1], "Ana", "T"): (None, None),
    }
    assert len(trend) == 7


def test_every_unscored_buyer_has_one_reason(spark):
    contact = (70, "Contact", False, '[7, "Company 7"]', "false", "GT", datetime(2024, 1, 1))
    orders = [(n, at(2026, 11, n), n, 10 * n) for n in range(1, 7)] + [(7, at(2026, 11, 8), 70, -5), (7, at(2026, 11, 8), 70, -5), (8, at(2026, 11, 9), None, 1)]
    roster = [(1, "A", "S"), (2, "B", "S"), (2, "B", "T"), (3, "C", None), (4, "D", "s"), (5, "E", "S "), (5, "E", "S "), (9, "no orders", "X")]
    ex = exports(spark, orders, [*(company(n) for n in (1, 2, 3, 4, 5, 7)), contact], roster)
    run = OrderStages(ex, [AS_OF], ScoringConfig())
    found = follow_up.unscored_buyers(run.converted, ex.partners, run.customers, run.quarantine, run.rules, run.config)
    assert sorted(tuple(r) for r in found.collect()) == [
        (2, "Company 2", "conflict", None, 1, at(2026, 11, 2), 20.0),
        (3, "Company 3", "no segment", None, 1, at(2026, 11, 3), 30.0),
        (4, "Company 4", "unconfigured", "s", 1, at(2026, 11, 4), 40.0),
        (5, "Company 5", "unconfigured", "S ", 1, at(2026, 11, 5), 50.0),
        (6, None, "unlisted", None, 1, at(2026, 11, 6), 60.0),
        (7, "Company 7", "unlisted", None, 1, at(2026, 11, 8), -5.0),
    ]


def test_recency_limit_from_the_purchase_cycle(spark):
    """Gaps of 4 and 14 days: the limit becomes 13 days. Segment T has no gap."""
    orders = [(1, at(2026, 11, 7), 1, 10), (2, at(2026, 11, 11), 1, 10), (3, at(2026, 11, 5), 2, 10), (4, at(2026, 11, 19), 2, 10), (5, at(2026, 11, 9), 3, 5)]
    rules = [("S", 1, 180, 31, 0.6), ("T", 2, 180, 22, 0.6)]
    ex = exports(spark, orders, [company(n) for n in range(1, 5)], [(1, "A", "S"), (2, "B", "S"), (3, "C", "T"), (4, "D", "S")], rules)
    run = score_run(ex, AS_OF)
    found = follow_up.recalibrated_tiers(run.scored, purchase_cycle(run.facts, run.rules), run.rules).collect()
    assert {r.partner_id: (r.segment, r.R_days, r.recent_days, r.new_limit, r.tier, r.new_tier) for r in found} == {
        1: ("S", 20, 31, 13.0, "RFM", "FM"), 2: ("S", 12, 31, 13.0, "RFM", "RFM"),
        3: ("T", 22, 22, 22.0, "RM", "RM"), 4: ("S", 180, 31, 13.0, "inactivo", "inactivo"),
    }


# Made-up notes with all that text formats treat as special.
NOTES = ["", " padded ", 'say "hi", twice', "two\nlines", "carriage\r\nreturn", "tab\tand \\ back\\slash", "é ✓", '"', ",", "null", "\\N", None]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_exports_keep_every_value(spark, scratch, file_format):
    when = datetime(2026, 11, 3, 4, 5, 6, 7)
    rows = [(n, f"S{n}", when, None if n % 2 else n, 1, 0.1 + n / 3, note, "sale", 1, when, note) for n, note in enumerate(NOTES)]
    orders = spark.createDataFrame(rows, ERP_ORDERS).coalesce(1)
    broken = orders.where("order_id in (2, 3)").selectExpr("* except (amount_untaxed)", "'n/a' amount_untaxed").select(orders.columns)
    for part in (orders, broken, orders):
        writer = part.write.mode("append").option("timestampNTZFormat", TIME_FORMAT)
        if file_format == "csv":
            writer = writer.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        writer.format(file_format).save(f"{scratch}/orders")
    loaded = load_text_export(spark, f"{scratch}/orders", ERP_ORDERS, file_format)
    good = [tuple(r)[1:-1] for r in loaded.where("not rejected").collect()]
    assert sorted(good, key=repr) == sorted([r for r in rows for _ in range(2)], key=repr)
    bad = loaded.where("rejected").collect()
    assert len(bad) == 2 and all(set(tuple(r)[1:-1]) == {None} for r in bad)
    assert all("n/a" in r.raw_record and "S" in r.raw_record for r in bad)
    # Few columns asked for, and still nothing malformed passes.
    assert loaded.where("not rejected").select("order_ref").count() == len(good)


def test_loaded_exports_are_kept_as_columns(spark, scratch):
    orders = spark.createDataFrame([(n, *[None] * (len(ERP_ORDERS) - 1)) for n in range(9)], ERP_ORDERS)
    orders.write.json(f"{scratch}/orders", compression="gzip")
    loaded = load_text_export(spark, f"{scratch}/orders", ERP_ORDERS, "json")
    assert loaded.where("not rejected").count() == 9
    assert loaded.inputFiles() and all(file.endswith(".parquet") for file in loaded.inputFiles())
