"""Queries whose result plain SQL can state, compared with DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tickerpulse.plans import catalog
from tickerpulse.plans.reference_sql import QUERIES

TABLES = ("articles", "feed_payloads", "csv_rows", "predict_requests", "price_bars",
          "ticker_aliases", "lexicon")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, small_dir, duck, name):
    got = getattr(catalog, name)(spark, small_dir)
    want = duck.sql(QUERIES[name])
    assert list(got.columns) == list(want.columns)
    assert _rows(got.collect()) == _rows(want.fetchall())
