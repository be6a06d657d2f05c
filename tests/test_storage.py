"""Sinks: reruns are idempotent, other dates survive, an empty rerun clears
its date, and exports with drifted types are rejected."""

import os
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import at, company, exports
from tierwise.plans.publish import publish_run
from tierwise.sources import storage
from tierwise.sources.exports import SchemaMismatch, check_schema
from tierwise.sources.schemas import ERP_RATES, RFM_SNAPSHOTS


def _snapshot_rows(spark, day, ids):
    rows = [(day, i, f"C{i}", "Ana", True, "S", 180, True, 1, 1, 10.0, 1, 1, 1, "R") for i in ids]
    return spark.createDataFrame(rows, RFM_SNAPSHOTS)


def test_snapshot_date_replacement(spark, scratch):
    db = "t_snap"
    storage.init_tables(spark, db, scratch)
    d1, d2 = date(2026, 11, 17), date(2026, 12, 1)
    storage.write_snapshot(spark, db, _snapshot_rows(spark, d1, [1, 2]), d1)
    storage.write_snapshot(spark, db, _snapshot_rows(spark, d2, [1, 2, 3]), d2)
    storage.write_snapshot(spark, db, _snapshot_rows(spark, d2, [1, 2, 3]), d2)
    counts = {r[0]: r[1] for r in storage.load_snapshots(spark, db).groupBy("snapshot_date").count().collect()}
    assert counts == {d1: 2, d2: 3}
    storage.write_snapshot(spark, db, _snapshot_rows(spark, d2, []), d2)
    counts = {r[0]: r[1] for r in storage.load_snapshots(spark, db).groupBy("snapshot_date").count().collect()}
    assert counts == {d1: 2}


def test_order_facts_are_replaced_whole(spark, scratch):
    db = "t_facts"
    storage.init_tables(spark, db, scratch)
    schema = "order_id long, partner_id long, order_date timestamp_ntz, amount_gtq double, segment string"
    first = spark.createDataFrame([(1, 1, datetime(2026, 1, 1, 10), 5.0, "S")], schema)
    second = spark.createDataFrame([(2, 1, datetime(2026, 2, 1, 23, 30), 7.0, "S")], schema)
    storage.replace_order_facts(spark, db, first)
    storage.replace_order_facts(spark, db, second)
    spark.conf.set("spark.sql.session.timeZone", "America/Guatemala")
    try:
        got = [tuple(r) for r in storage.load_order_facts(spark, db).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(2, 1, datetime(2026, 2, 1, 23, 30), 7.0, "S")]


def test_publish_twice_equals_once(spark, scratch):
    orders = [(1, at(2026, 11, 1), 1, 10), (2, at(2026, 11, 2), 2, 20)]
    ex = exports(spark, orders, [company(1), company(2)], [(1, "A", "S"), (2, "B", "S")])
    as_of = date(2026, 12, 1)
    publish_run(spark, ex, as_of, "t_pub", scratch)
    snap1 = sorted(tuple(r) for r in storage.load_snapshots(spark, "t_pub").collect())
    publish_run(spark, ex, as_of, "t_pub", scratch)
    snap2 = sorted(tuple(r) for r in storage.load_snapshots(spark, "t_pub").collect())
    assert snap1 == snap2 and len(snap1) == 2
    assert storage.load_order_facts(spark, "t_pub").count() == 2
    assert storage.load_thresholds(spark, "t_pub").count() == 1
    funnel = {r["stage"]: r["n"] for r in storage.load_funnel(spark, "t_pub").collect()}
    assert funnel == {"roster": 2, "active_managers": 1, "raw_orders": 2, "segmented_orders": 2,
                      "snapshot_rows": 2, "order_rows": 2, "threshold_rows": 1}


def test_drifted_export_types_are_rejected(spark, scratch):
    # A made-up rate export whose ids were written as 32-bit integers.
    table = pa.table({
        "rate_id": pa.array([1], pa.int32()), "currency_id": pa.array([1], pa.int64()),
        "rate_date": pa.array([date(2026, 1, 1)]), "rate": pa.array([1.0]), "company_id": pa.array([1], pa.int64()),
    })
    path = f"{scratch}/erp_rates.parquet"
    pq.write_table(table, path)
    with pytest.raises(SchemaMismatch):
        check_schema(spark, path, ERP_RATES)
    good = table.set_column(0, "rate_id", pa.array([1], pa.int64()))
    pq.write_table(good, path)
    check_schema(spark, path, ERP_RATES)
    assert spark.read.schema(ERP_RATES).parquet(path).where(F.col("rate_id") == 1).count() == 1

    # One good file and one drifted file in the same export folder.
    folder = f"{scratch}/mixed"
    os.makedirs(folder)
    pq.write_table(good, f"{folder}/part-0.parquet")
    pq.write_table(table, f"{folder}/part-1.parquet")
    with pytest.raises(SchemaMismatch):
        check_schema(spark, folder, ERP_RATES)
