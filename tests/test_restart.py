"""Tables and exports that span several files or catalogs."""

import uuid
from datetime import date

import pytest

from tierwise.sources import storage
from tierwise.sources.exports import SchemaMismatch, check_schema
from tierwise.sources.schemas import EXPORTS


def test_a_new_catalog_sees_the_stored_dates(spark, scratch):
    first, second = (f"db_{uuid.uuid4().hex[:8]}" for _ in range(2))
    days = [date(2026, 11, 3), date(2026, 11, 17)]
    for database, day in zip((first, second), days, strict=True):
        storage.init_tables(spark, database, scratch)
        name = storage.table_name(database, storage.QUARANTINE)
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (snapshot_date = DATE '{day}') SELECT 7L, 2L")
    assert [r.snapshot_date for r in spark.table(name).orderBy("snapshot_date").collect()] == days


def test_a_file_without_a_declared_column_is_rejected(spark, scratch):
    declared = EXPORTS["erp_rates"]
    whole = spark.createDataFrame([], declared)
    whole.write.parquet(f"{scratch}/rates")
    check_schema(spark, f"{scratch}/rates", declared)
    whole.drop("rate").write.mode("append").parquet(f"{scratch}/rates")
    with pytest.raises(SchemaMismatch, match="rate: missing"):
        check_schema(spark, f"{scratch}/rates", declared)
