"""Each job with a SQL statement returns what the statement returns when
DuckDB runs it over the same feeds."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from talentlake import jobs
from talentlake.sql_statements import statements

SQL = statements()


def _norm(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, duck, name):
    got = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01"))
    want = duck.execute(SQL[name]).fetchall()
    assert _rows(got.collect()) == _rows(want)
