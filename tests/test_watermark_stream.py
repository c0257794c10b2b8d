"""Watermark-bounded streaming sessions: on-time hits give the batch sessions, too-late hits are dropped."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from clickstream.streaming import session_stream as SS

EPOCH = dt.datetime(2024, 1, 1)
SCHEMA = "hit_id bigint, client string, ts timestamp, uri string, received_at timestamp, user_agent string"


def _write(spark, folder, name, rows):
    data = [(i, c, EPOCH + dt.timedelta(seconds=s), u, EPOCH + dt.timedelta(seconds=s), None)
            for i, (c, s, u) in enumerate(rows)]
    staging = tempfile.mkdtemp(prefix="wm-staging-")
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(os.path.join(staging, "out"))
    part = [f for f in os.listdir(os.path.join(staging, "out")) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(staging, "out", part), os.path.join(folder, name))


def test_watermarked_sessions(spark):
    work = tempfile.mkdtemp(prefix="wm-")
    src = os.path.join(work, "src")
    # Made-up hits: two clients, then a hit for A far behind the stream, then time moves on.
    _write(spark, src, "a.parquet", [("A", 0, "/a"), ("A", 600, "/a"), ("B", 100, "/x"), ("A", 1200, "/b")])
    _write(spark, src, "b.parquet", [("A", 1800, "/c"), ("B", 5000, "/y")])
    _write(spark, src, "c.parquet", [("A", 10, "/late"), ("A", 20000, "/d"), ("B", 20000, "/z")])
    _write(spark, src, "d.parquet", [("C", 40000, "/w")])
    schema = spark.read.parquet(os.path.join(src, "a.parquet")).schema
    out = SS.run_watermarked(spark, src, schema, os.path.join(work, "out"), os.path.join(work, "ckpt"),
                             window_s=900, lateness_s=600, max_files_per_trigger=1)
    got = sorted((r["client"], int((r["session_start"] - EPOCH).total_seconds()), r["hit_count"], r["once_only_urls"])
                 for r in out.collect())
    assert got == [("A", 0, 2, 0), ("A", 1200, 2, 2), ("A", 20000, 1, 1),
                   ("B", 100, 1, 1), ("B", 5000, 1, 1), ("B", 20000, 1, 1)]


def test_hits_within_the_threshold_are_kept_in_any_time_zone(spark):
    work = tempfile.mkdtemp(prefix="wm-")
    src = os.path.join(work, "src")
    # Made-up hits: A's hit at 4000 s arrives after the one at 5200 s, 1200 s late, and starts the session.
    _write(spark, src, "a.parquet", [("A", 5200, "/b")])
    _write(spark, src, "b.parquet", [("A", 4000, "/a"), ("A", 4900, "/a")])
    _write(spark, src, "c.parquet", [("B", 50000, "/z")])
    _write(spark, src, "d.parquet", [("B", 90000, "/z")])
    schema = spark.read.parquet(os.path.join(src, "a.parquet")).schema
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = SS.run_watermarked(spark, src, schema, os.path.join(work, "out"), os.path.join(work, "ckpt"),
                                 window_s=900, lateness_s=3600, max_files_per_trigger=1)
        got = sorted(out.selectExpr("client", "unix_seconds(session_start)", "hit_count", "once_only_urls").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    origin = int(EPOCH.replace(tzinfo=dt.timezone.utc).timestamp())
    assert [(c, s - origin, n, u) for c, s, n, u in got] == [("A", 4000, 2, 0), ("A", 5200, 1, 1), ("B", 50000, 1, 1)]
