"""Plan shape: no Python in the hot path, filters reach the scan, and no
window runs over a whole segment of customers."""

import re
from datetime import date

from plans import has_python_udf, plan_text
from tierwise import runs
from tierwise.operators.reports import consecutive_gaps
from tierwise.plans.snapshot import build_order_facts, score_run
from tierwise.sources.exports import load_exports


def test_order_filters_reach_the_scan(spark, sf001):
    run = score_run(load_exports(spark, sf001), date(2026, 12, 1))
    plan = plan_text(run.activity)
    pushed = re.findall(r"PushedFilters: \[(.*)\]$", plan, flags=re.M)
    orders = [p for p in pushed if "date_order" in p]
    assert orders, "order filters are not pushed into the scan"
    assert any(
        "GreaterThanOrEqual(date_order" in p and "LessThan(date_order" in p
        and "In(state" in p and "In(company_id" in p
        for p in orders
    )
    assert not has_python_udf(plan)


def test_no_window_over_a_whole_segment(spark, sf001):
    plan = plan_text(runs.rfm_snapshot(spark, sf001))
    assert not has_python_udf(plan)
    specs = re.findall(r"\) Window\n(?:Input.*\n)?Arguments: .*\], \[([^\]]*)\], \[[^\]]*\]$", plan, flags=re.M)
    assert specs, "no window found in the plan"
    for spec in specs:
        keys = [k.strip() for k in spec.split(",") if k.strip()]
        if keys and all(re.match(r"(segment|snapshot_date)#", k) for k in keys):
            raise AssertionError(f"window partitioned by segment alone: {spec}")


def test_portfolio_plan_has_no_python(spark, sf001):
    plan = plan_text(runs.portfolio_table(spark, sf001))
    assert not has_python_udf(plan)


def order_scans(plan):
    """The pushed filters of every scan of the orders in an initial plan."""
    scans = re.findall(r"\) Scan parquet.*?\n\n", plan, flags=re.S)
    return [s for s in scans if "erp_orders" in s]


def test_the_period_reaches_the_scan(spark, sf001):
    (scan,) = order_scans(plan_text(runs.period_metrics(spark, sf001)))
    assert "GreaterThanOrEqual(date_order,2026-06-01" in scan and "LessThan(date_order,2026-12-01" in scan


def test_gaps_need_no_join_back(spark, sf001):
    facts = build_order_facts(load_exports(spark, sf001), date(2026, 12, 1))
    plan = plan_text(consecutive_gaps(facts, "partner_id", "order_date", "order_id"))
    joins = plan_text(facts).count("Join")
    assert plan.count("Join") <= 2 * joins


def test_a_partner_with_very_many_orders_is_split(spark, data_root):
    """With broadcasts off and low limits for skew, the join that credits orders to
    accounts must be dealt over several tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.shuffle.partitions": "40",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        facts = build_order_facts(load_exports(spark, f"{data_root}/sf0.1"), date(2026, 12, 1))
        facts.collect()
        assert "skew=true" in plan_text(facts, "simple")
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
