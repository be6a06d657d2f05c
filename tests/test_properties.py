"""Properties of a scoring run over the sf0.01 exports, and the same results
when Spark is forced onto the paths a large cluster takes (no broadcasts,
skewed partitions split)."""

from datetime import date

from pyspark.sql import functions as F

from compare import duck, rows_match
from tierwise.plans.snapshot import score_run
from tierwise.plans.snapshot_sql import RFM_SNAPSHOT_SQL
from tierwise.sources.exports import load_exports
from tierwise.sources.roster import load_segments

AS_OF = date(2026, 12, 1)


def test_run_properties(spark, sf001):
    exports = load_exports(spark, sf001)
    run = score_run(exports, AS_OF)
    snapshot = run.snapshot
    configured = load_segments(exports.roster).customers.join(exports.rules.select("segment"), "segment")
    assert snapshot.count() == configured.count()
    assert snapshot.select("partner_id").distinct().count() == snapshot.count()

    tiers = {r["tier"]: r["count"] for r in snapshot.groupBy("tier").count().collect()}
    assert sum(tiers.values()) == snapshot.count()

    spend = snapshot.agg(F.sum(F.round(F.col("M_gtq") * 10000).cast("bigint"))).first()[0]
    orders = run.window_orders.agg(
        F.sum(F.floor(F.col("amount_gtq") * 10000 + 0.5).cast("bigint"))
    ).first()[0]
    assert spend == orders

    for row in run.audit.collect():
        assert 1 <= row["n_above_threshold"] <= row["n_active_clients"]

    inactive = snapshot.where(~F.col("active_in_window"))
    assert inactive.where(F.col("tier") != "inactivo").count() == 0
    assert inactive.where((F.col("R_score") != 1) | (F.col("F_score") != 1) | (F.col("M_score") != 1)).count() == 0


def test_input_partitioning_changes_nothing(spark, sf001):
    exports = load_exports(spark, sf001)
    base = sorted(tuple(r) for r in score_run(exports, AS_OF).snapshot.collect())
    shuffled = exports.__class__(
        orders=exports.orders.repartition(13),
        partners=exports.partners.repartition(5),
        roster=exports.roster.repartition(7),
        rules=exports.rules,
        employees=exports.employees,
        contracts=exports.contracts,
        currencies=exports.currencies,
        rates=exports.rates.repartition(3),
    )
    again = sorted(tuple(r) for r in score_run(shuffled, AS_OF).snapshot.collect())
    assert base == again


def test_cluster_paths_give_the_same_snapshot(spark, sf001):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = score_run(load_exports(spark, sf001), AS_OF).snapshot
        got = df.collect()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    message = rows_match(got, duck(sf001).execute(RFM_SNAPSHOT_SQL).fetchall(), df.columns)
    assert message is None, message
