"""Schema-checked reads of the ERP exports.

Every export is read with its declared schema. Before that, the footer of each of
its files is compared with the declaration, so a file that lacks a column, or
whose column types drifted (an id exported as int, an amount as string), stops the
run instead of being filled with nulls or cast silently.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierwise.sources import schemas


class SchemaMismatch(ValueError):
    """An export's stored schema differs from its declaration."""


def export_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with
    exactly the declared type in every file under ``path``. One footer is read per
    file, several at a time."""
    files = spark.read.schema(declared).parquet(path).inputFiles()
    with ThreadPoolExecutor(max_workers=16) as pool:
        for _ in pool.map(lambda file: check_file(spark, file, declared), files):
            pass


def check_file(spark: SparkSession, path: str, declared: StructType) -> None:
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_export(spark: SparkSession, path: str, declared: StructType, check: bool = True) -> DataFrame:
    """Read one export with its declared schema, checking the files first."""
    if check:
        check_schema(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


def scan_source(
    spark: SparkSession,
    path: str,
    declared: StructType,
    predicate: Column | None = None,
    columns: Sequence[str] | None = None,
    companies: Iterable[int] | None = None,
    company_column: str = "company_id",
) -> DataFrame:
    """Filtered, projected, company-scoped read of one export.

    The predicate and the company list are plain filters, so Catalyst pushes them
    into the Parquet scan; ``columns`` prunes the read schema. A NULL company
    never matches the list.
    """
    df = read_export(spark, path, declared)
    if predicate is not None:
        df = df.where(predicate)
    if companies is not None:
        df = df.where(F.col(company_column).isin(list(companies)))
    if columns is not None:
        df = df.select(*columns)
    return df


@dataclass(frozen=True)
class Exports:
    """The ERP exports one run reads, each as a lazily scanned DataFrame."""

    orders: DataFrame
    partners: DataFrame
    roster: DataFrame
    rules: DataFrame
    employees: DataFrame
    contracts: DataFrame
    currencies: DataFrame
    rates: DataFrame


#: Field of :class:`Exports` -> name of the export.
EXPORT_NAMES = {
    "orders": "erp_orders",
    "partners": "erp_partners",
    "roster": "segment_roster",
    "rules": "segment_config",
    "employees": "erp_employees",
    "contracts": "erp_contracts",
    "currencies": "erp_currencies",
    "rates": "erp_rates",
}


def load_exports(spark: SparkSession, base: str, tables: Iterable[str] | None = None) -> Exports:
    """Scan the eight ERP exports stored as ``<base>/<name>.parquet``.

    ``tables`` names the fields of :class:`Exports` that the caller reads; only their
    files are checked (default: all). The checks are independent small jobs, so they run
    concurrently.
    """
    names = [EXPORT_NAMES[t] for t in (EXPORT_NAMES if tables is None else tables)]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        checks = [
            pool.submit(check_schema, spark, export_path(base, n), schemas.EXPORTS[n]) for n in names
        ]
        for done in checks:
            done.result()

    def read(name: str) -> DataFrame:
        return spark.read.schema(schemas.EXPORTS[name]).parquet(export_path(base, name))

    return Exports(**{field: read(name) for field, name in EXPORT_NAMES.items()})


def load_history(spark: SparkSession, base: str, check: bool = True) -> DataFrame:
    """Scan a stored snapshot history export (``score_history``)."""
    return read_export(
        spark, export_path(base, "score_history"), schemas.EXPORTS["score_history"], check
    )


def load_threshold_history(spark: SparkSession, base: str) -> DataFrame:
    """Scan a stored threshold history export (``threshold_history``)."""
    return read_export(
        spark, export_path(base, "threshold_history"), schemas.EXPORTS["threshold_history"]
    )
