"""Spark jobs against reference SQL run on DuckDB over the same tables."""

import os

import duckdb
import pytest

from acctscope.plans import jobs
from acctscope.plans.oracles import oracle_queries
from acctscope.sources.tables import SCHEMAS, table_path
from tests.helpers import as_bag, duck_rows

ORACLES = oracle_queries()


@pytest.fixture(scope="module")
def duck(mid_location):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(mid_location, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, duck, mid_location, name):
    expected_rows, columns = duck_rows(duck, ORACLES[name])
    df = getattr(jobs, f"{name}_job")(spark, mid_location)
    assert df.columns == columns
    got = as_bag(df.collect(), columns)
    want = as_bag(expected_rows, columns)
    assert got == want, (name, list((got - want).items())[:3], list((want - got).items())[:3])
