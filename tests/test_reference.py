"""Every job with reference SQL returns the same multiset of rows as DuckDB running that SQL.

Both engines read the same raw feed files; the SQL rebuilds silver and gold
with window functions and a recursive drop-by-drop fold, independently of
the Spark plans. Sort order is checked separately where it matters.
"""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from bazaar import jobs
from bazaar.plans.reference_sql import reference_sql
from bazaar.sources.specs import SOURCES

SQL = reference_sql()
LOADER_JOBS = {n for n in SQL if n.startswith("silver_")}
FOLDERS = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(got, want):
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    return g == w


@pytest.fixture(scope="module")
def duck():
    cache = {}

    def connect(folder):
        if folder not in cache:
            con = duckdb.connect()
            for s in SOURCES:
                con.execute(f"CREATE VIEW {s.name} AS SELECT * FROM read_parquet('{folder}/{s.name}.parquet')")
            cache[folder] = con
        return cache[folder]
    return connect


CASES = [(name, f) for name in sorted(SQL) for f in FOLDERS if not (name in LOADER_JOBS and f == "sf0.01")]


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_reference_sql(spark, data_dir, duck, name, folder):
    path = str(data_dir / folder)
    got = getattr(jobs, name)(spark, path)
    want = duck(path).execute(SQL[name])
    assert [c for c in got.columns] == [d[0] for d in want.description]
    assert rows_equal(got.collect(), want.fetchall())


def test_sorted_outputs(spark, data_dir):
    path = str(data_dir / "sf0.01")
    trend = [(r.order_year, r.order_month) for r in jobs.monthly_trend(spark, path).collect()]
    assert trend == sorted(trend)
    labels = [r.order_date for r in jobs.monthly_labelled(spark, path).collect()]
    assert labels == sorted(labels)
    rollup = [r.order_date for r in jobs.monthly_rollup(spark, path).collect()]
    assert rollup[-1] == "Total" and rollup[:-1] == sorted(rollup[:-1])
    top = [r.total_sales for r in jobs.top_products(spark, path).collect()]
    assert top == sorted(top, reverse=True) and len(top) == 5
