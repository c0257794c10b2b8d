"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from clickstream.runtime import build_session

TABLES = ("lb_access_log", "lb_log_files", "page_hits", "events")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="clickstream-test-ckpt-")})
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.10g}"))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(got, expected, label: str = ""):
    g, e = normalized(got), normalized(expected)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(f"{label}: {sum(g.values())} rows vs {sum(e.values())} expected; "
                             f"missing {missing}; unexpected {extra}")
