"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "erp_orders",
    "erp_partners",
    "segment_roster",
    "segment_config",
    "erp_employees",
    "erp_contracts",
    "erp_currencies",
    "erp_rates",
    "score_history",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, "" if v is None else repr(v) if not isinstance(v, (int, float)) else round(float(v), 6)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_match(spark_rows, duck_rows, columns):
    """Return None when equal as multisets (floats within tolerance), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for col, x, y in zip(columns, ra, rb):
            if not _close(x, y):
                return f"column {col}: spark {ra} vs duckdb {rb}"
    return None
