"""Hand-worked cases for the column expressions."""

from datetime import date, datetime

from pyspark.sql import functions as F

from plans import has_python_udf, plan_text

from tierwise.functions import (
    assign_tier,
    format_amount,
    movement,
    recency_days,
    relation_id,
    relation_name,
    score_bucket,
    share_pct,
    tier_rank,
    with_default,
)


def test_recency_is_floored_from_midnight(spark):
    times = [
        datetime(2026, 12, 1, 10, 0),
        datetime(2026, 12, 1, 0, 0),
        datetime(2026, 11, 30, 15, 0),
        datetime(2026, 11, 30, 0, 0),
        datetime(2026, 12, 5, 0, 0),
    ]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = [r[0] for r in df.select(recency_days(date(2026, 12, 1), "ts")).collect()]
    assert got == [-1, 0, 0, 1, -4]


def test_score_bins_are_right_closed(spark):
    df = spark.createDataFrame([(p,) for p in [0.0, 0.2, 0.4, 0.6, 0.8, 1.0, 0.21]], "p double")
    assert [r[0] for r in df.select(score_bucket("p")).collect()] == [1, 1, 2, 3, 4, 5, 2]


def test_relation_forms(spark):
    # Made-up relation values in every shape the ERP exports, plus malformed ones.
    values = ['[7, "Ana"]', "[7]", "7", "false", "[]", None, '[7, ""]', '[7.5, "x"]',
              '["7", "y"]', '[701, "Tom\\u00e1s"]', "not json", '[7, 8]']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(relation_id("v"), relation_name("v")).collect()
    assert [tuple(r) for r in got] == [
        (7, "Ana"), (7, None), (7, None), (None, None), (None, None), (None, None),
        (7, None), (None, "x"), (None, "y"), (701, "Tomás"), (None, None), (7, None),
    ]


def test_tiers_from_flags(spark):
    rows = [
        (True, True, True, True), (True, True, True, False), (True, True, False, True),
        (True, False, True, True), (True, True, False, False), (True, False, True, False),
        (True, False, False, True), (True, False, False, False), (False, True, True, True),
    ]
    df = spark.createDataFrame(rows, "a boolean, r boolean, f boolean, m boolean")
    got = [x[0] for x in df.select(assign_tier("a", "r", "f", "m")).collect()]
    assert got == ["RFM", "RF", "RM", "FM", "R", "F", "M", "otros", "inactivo"]


def test_tier_rank_and_movement(spark):
    rows = [("FM", "RF"), ("R", "F"), ("M", "R"), ("inactivo", None), ("rfm", "RFM"), (None, "otros")]
    df = spark.createDataFrame(rows, "t string, p string")
    got = df.select(tier_rank("t"), movement("t", "p")).collect()
    assert [tuple(r) for r in got] == [
        (6, "= estable"), (4, "↑ subió"), (3, "↓ bajó"), (1, "nuevo"), (0, "↓ bajó"), (0, "↓ bajó"),
    ]


def test_format_amount_rounds_half_to_even(spark):
    values = [1234.5, 1235.5, 0.0, 1234567.49, -1500.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(format_amount("x")).collect()]
    assert got == ["Q1,234", "Q1,236", "Q0", "Q1,234,567", "Q-1,500"]


def test_share_pct_blank_on_zero_total(spark):
    df = spark.createDataFrame([(1, 4), (0, 0), (3, 3)], "part bigint, total bigint")
    got = [r[0] for r in df.select(share_pct("part", "total")).collect()]
    assert got == [25.0, None, 100.0]


def test_with_default_fills_then_casts(spark):
    df = spark.createDataFrame([(None,), (3.0,)], "x double")
    got = df.select(with_default("x", 0, "bigint").alias("y"))
    assert got.schema["y"].dataType.simpleString() == "bigint"
    assert [r[0] for r in got.collect()] == [0, 3]


def test_no_python_udf_in_expressions(spark):
    df = spark.createDataFrame([('[1, "a"]',)], "v string")
    plan = plan_text(df.select(relation_id("v"), relation_name("v"), F.lit(1)))
    assert not has_python_udf(plan)
