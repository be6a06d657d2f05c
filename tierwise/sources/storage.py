"""Published tables: the snapshot history, the threshold history, the order fact
table, rejected roster ids and every run's row counts, as Parquet tables in a Spark
catalog database.

All but the order facts are partitioned by ``snapshot_date``. A run replaces its own date
with a *static* partition overwrite, which clears the date even when the new
result is empty (a dynamic overwrite would leave old rows behind). Rerunning a
run, or running it again after a stop part-way through a write, leaves the same
tables as one clean run: every write replaces whole partitions or the whole
order table, and the inputs never depend on these tables.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierwise.sources.schemas import (
    AM_THRESHOLDS,
    ORDER_FACT_COLUMNS,
    ORDER_FACTS,
    RFM_SNAPSHOTS,
    SNAPSHOT_COLUMNS,
    THRESHOLD_COLUMNS,
    schema,
)

SNAPSHOTS = "rfm_snapshots"
THRESHOLDS = "am_m_thresholds"
ORDER_FACT_TABLE = "order_facts"
QUARANTINE = "roster_quarantine"

FUNNEL = "run_funnel"

DAILY_TOTALS = "daily_account_totals"

QUARANTINE_SCHEMA = schema("snapshot_date date, partner_id bigint, n_rows bigint")
FUNNEL_SCHEMA = schema("snapshot_date date, stage string, stage_pos int, n bigint")
DAILY_TOTALS_SCHEMA = schema(
    "partner_id bigint, order_day date, currency_id bigint, n_orders bigint, amount_untaxed double, "
    "last_order timestamp_ntz"
)


def _ddl(schema: StructType, partition: str | None) -> str:
    fields = [f for f in schema.fields if f.name != partition]
    if partition:
        fields += [f for f in schema.fields if f.name == partition]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_name(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def init_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and the published tables when missing.

    ``location`` is a shared folder every executor can write; each table lives
    in its own subfolder. A table created over files of earlier runs, as after a
    restart with a new catalog, takes up the dates that are stored there.
    """
    root = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote(root)}")
    tables = [
        (SNAPSHOTS, RFM_SNAPSHOTS, "snapshot_date"),
        (THRESHOLDS, AM_THRESHOLDS, "snapshot_date"),
        (ORDER_FACT_TABLE, ORDER_FACTS, None),
        (QUARANTINE, QUARANTINE_SCHEMA, "snapshot_date"),
        (FUNNEL, FUNNEL_SCHEMA, "snapshot_date"),
        (DAILY_TOTALS, DAILY_TOTALS_SCHEMA, "order_day"),
    ]
    for name, schema, partition in tables:
        partitioned = f" PARTITIONED BY (`{partition}`)" if partition else ""
        known = spark.catalog.tableExists(f"{database}.{name}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name(database, name)} ({_ddl(schema, partition)}) "
            f"USING parquet{partitioned} LOCATION {_quote(root + '/' + name)}"
        )
        if partition and not known and _exists(spark, f"{root}/{name}"):
            spark.sql(f"ALTER TABLE {table_name(database, name)} RECOVER PARTITIONS")


def _overwrite_date(
    spark: SparkSession, database: str, table: str, rows: DataFrame, columns, day: date
) -> None:
    payload = rows.select(*[c for c in columns if c != "snapshot_date"])
    spark.sql(
        f"INSERT OVERWRITE TABLE {table_name(database, table)} "
        f"PARTITION (snapshot_date = DATE '{day.isoformat()}') SELECT * FROM {{rows}}",
        rows=payload,
    )


def write_snapshot(spark: SparkSession, database: str, rows: DataFrame, as_of: date) -> None:
    """Replace the snapshot history's ``as_of`` date with ``rows``."""
    _overwrite_date(spark, database, SNAPSHOTS, rows, SNAPSHOT_COLUMNS, as_of)


def write_thresholds(spark: SparkSession, database: str, rows: DataFrame, as_of: date) -> None:
    """Replace the threshold history's ``as_of`` date with ``rows``, cast to the
    stored types."""
    typed = rows.select(
        F.col("am_name").cast("string"),
        F.col("segment").cast("string"),
        F.col("m_threshold_gtq").cast("double"),
        F.col("n_active_clients").cast("bigint"),
        F.col("n_above_threshold").cast("bigint"),
    )
    _overwrite_date(spark, database, THRESHOLDS, typed, THRESHOLD_COLUMNS, as_of)


def write_quarantine(spark: SparkSession, database: str, rows: DataFrame, as_of: date) -> None:
    """Replace the rejected roster ids recorded for ``as_of``."""
    _overwrite_date(
        spark, database, QUARANTINE, rows, QUARANTINE_SCHEMA.fieldNames(), as_of
    )


def write_funnel(spark: SparkSession, database: str, rows: DataFrame, as_of: date) -> None:
    """Replace the row counts recorded for the run of ``as_of``."""
    _overwrite_date(spark, database, FUNNEL, rows, FUNNEL_SCHEMA.fieldNames(), as_of)


def replace_order_facts(spark: SparkSession, database: str, facts: DataFrame) -> None:
    """Truncate and reload the order fact table."""
    typed = facts.select(
        F.col("order_id").cast("bigint"),
        F.col("partner_id").cast("bigint"),
        F.col("order_date").cast("timestamp_ntz"),
        F.col("amount_gtq").cast("double"),
        F.col("segment").cast("string"),
    )
    spark.sql(
        f"INSERT OVERWRITE TABLE {table_name(database, ORDER_FACT_TABLE)} SELECT * FROM {{rows}}",
        rows=typed,
    )


def replace_days(spark: SparkSession, database: str, totals: DataFrame) -> None:
    """Replace every day of the daily totals that ``totals`` has rows of, in one commit;
    other days stay as stored. Rows are dealt by day over all cores, so a day is one file."""
    columns = [c for c in DAILY_TOTALS_SCHEMA.fieldNames() if c != "order_day"]
    rows = totals.select(*columns, "order_day").repartition(spark.sparkContext.defaultParallelism, "order_day")
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        rows.write.insertInto(table_name(database, DAILY_TOTALS), overwrite=True)
    finally:
        spark.conf.set(mode, before)


def load_daily_totals(spark: SparkSession, database: str) -> DataFrame:
    """The stored daily totals of every account."""
    return spark.table(table_name(database, DAILY_TOTALS)).select(*DAILY_TOTALS_SCHEMA.fieldNames())


def load_snapshots(spark: SparkSession, database: str) -> DataFrame:
    """The snapshot history in its stored column order."""
    return spark.table(table_name(database, SNAPSHOTS)).select(*SNAPSHOT_COLUMNS)


def load_thresholds(spark: SparkSession, database: str) -> DataFrame:
    """The threshold history in its stored column order."""
    return spark.table(table_name(database, THRESHOLDS)).select(*THRESHOLD_COLUMNS)


def load_funnel(spark: SparkSession, database: str) -> DataFrame:
    """The row counts of every published run, stage by stage."""
    return spark.table(table_name(database, FUNNEL)).select(*FUNNEL_SCHEMA.fieldNames())


def load_order_facts(spark: SparkSession, database: str) -> DataFrame:
    """The published order facts, order times as zone-free wall-clock values."""
    facts = spark.table(table_name(database, ORDER_FACT_TABLE))
    return facts.select(
        *[
            F.col(c).cast("timestamp_ntz").alias(c) if c == "order_date" else F.col(c)
            for c in ORDER_FACT_COLUMNS
        ]
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: the session's
    checkpoint folder. A local session without one gets a temporary folder; a cluster
    without one is an error, since each machine would write to its own disk."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="tierwise-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the :func:`shared_folder`, for results with
    several readers. It cuts the lineage and survives lost executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def store_columns(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet files, for results as large as an export:
    they take a fraction of the space, and readers load only the columns they need."""
    path = f"{shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
