"""Every query with a SQL statement of what it returns, compared with DuckDB
over the sf0.01 exports."""

import pytest

from compare import duck, rows_match
from tierwise import runs
from tierwise.operators import history_sql, portfolio_sql
from tierwise.plans import snapshot_sql

CASES = {}
for module in (snapshot_sql, history_sql, portfolio_sql):
    for attr in dir(module):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            CASES[attr[:-4].lower()] = getattr(module, attr)

JOBS = {"scan_source": runs.scan_rates}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, con, name):
    job = JOBS.get(name) or getattr(runs, name)
    df = job(spark, sf001)
    message = rows_match(df.collect(), con.execute(CASES[name]).fetchall(), df.columns)
    spark.catalog.clearCache()
    assert message is None, message
