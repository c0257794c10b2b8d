"""Approximate figures, forecasts and models: bounds, held-out accuracy and exact solves."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from clickstream import jobs
from clickstream.operators import load as L
from clickstream.operators import pages as P
from tests.conftest import duck


def test_pagerank_matches_linear_solve(spark, root):
    tables = os.path.join(root, "sf0.001")
    edges = P.transitions(jobs._app_sessions(spark, tables)).checkpoint()
    ranks = {r["uri"]: r["pagerank"] for r in P.pagerank(edges).collect()}
    rows = edges.collect()
    nodes = sorted({r["from_uri"] for r in rows} | {r["to_uri"] for r in rows})
    ix = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for r in rows:
        m[ix[r["to_uri"]], ix[r["from_uri"]]] += r["transitions"]
        out[ix[r["from_uri"]]] += r["transitions"]
    sinks = (out == 0).astype(float)
    a = np.eye(n) - 0.85 * (m / np.where(out > 0, out, 1)) - 0.85 * np.outer(np.ones(n), sinks) / n
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = np.array([ranks[u] for u in nodes])
    assert np.max(np.abs(got - exact) / exact) < 1e-6


def test_distinct_clients_estimate_within_bound(spark, root):
    tables = os.path.join(root, "sf0.01")
    got = {r["hour"]: r["clients_estimate"] for r in jobs.approx_distinct_clients_per_hour(spark, tables).collect()}
    exact = {r["hour"]: r["clients"] for r in
             jobs._log_hits(spark, tables).groupBy(L.utc_floor(__import__("pyspark.sql.functions", fromlist=["col"]).col("ts"), L.HOUR_US).alias("hour"))
                 .agg(__import__("pyspark.sql.functions", fromlist=["count_distinct"]).count_distinct("client").alias("clients")).collect()}
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n


def test_duration_quantiles_rank_bound(spark, root):
    tables = os.path.join(root, "sf0.01")
    values = sorted(r["duration_us"] / 1e6 for r in jobs.session_durations(spark, tables).collect())
    n = len(values)
    for r in jobs.approx_session_duration_quantiles(spark, tables).collect():
        target = math.ceil(r["quantile"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["duration_s"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_meet_bounds(spark, root):
    tables = os.path.join(root, "sf0.01")
    con = duck(tables)
    counts = dict(con.execute(jobs_sql_url_counts()).fetchall())
    total = sum(counts.values())
    got = {r["uri"]: r["hits_estimate"] for r in jobs.approx_top_urls(spark, tables).collect()}
    for uri, h in counts.items():
        if h >= 0.01 * total:
            assert uri in got
        if h < 0.005 * total:
            assert uri not in got
    for uri, est in got.items():
        assert abs(est - counts[uri]) <= 0.001 * total


def jobs_sql_url_counts() -> str:
    from clickstream.reference_sql import URL_HIT_COUNTS_SQL
    return f"SELECT uri, hits FROM ({URL_HIT_COUNTS_SQL})"


def test_clusters_cover_every_client(spark, root):
    tables = os.path.join(root, "sf0.001")
    clusters = jobs.client_engagement_clusters(spark, tables)
    rows = clusters.collect()
    assert len({(r["source"], r["client"]) for r in rows}) == len(rows)
    assert {r["cluster"] for r in rows} <= set(range(4))


def test_pagerank_moves_numbers_instead_of_urls(spark, monkeypatch):
    edges = spark.createDataFrame([("/a", "/b", 2), ("/b", "/c", 1), ("/c", "/a", 5)], "from_uri string, to_uri string, transitions long")
    kept, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda df, *args: kept.append(dict(df.dtypes)) or checkpoint(df, *args))
    monkeypatch.setattr(P, "BROADCAST_NODES", 0)
    ranks = {r["uri"]: r["pagerank"] for r in P.pagerank(edges).collect()}
    assert ranks == pytest.approx({"/a": 1 / 3, "/b": 1 / 3, "/c": 1 / 3})
    assert len(kept) > 2 and not any("string" in columns.values() for columns in kept[1:])
