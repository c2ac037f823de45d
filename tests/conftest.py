"""Shared fixtures: one local session, the test-data folder and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import pytest

os.environ.setdefault("TZ", "UTC")

TABLES = ["chart_rows", "chart_markets", "artist_docs", "album_docs", "album_lookups",
          "feature_lookups", "forum_posts", "forum_comments"]


@pytest.fixture(scope="session")
def spark():
    from chartlake.session import build_session

    session = build_session(master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value + 0.0, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def duck_rows(sql: str, folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, sql: str, folder: str):
    """The DataFrame and the DuckDB statement return the same multiset of rows."""
    got = Counter(tuple(normalize(v) for v in row) for row in df.collect())
    want = Counter(tuple(normalize(v) for v in row) for row in duck_rows(sql, folder))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(got.values())
