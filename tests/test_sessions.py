"""Anchored and gap sessions: hand-worked cases, a brute-force comparison, and the laws."""

from __future__ import annotations

import datetime as dt
import random
import shutil

import pytest
from pyspark.sql import functions as F

from clickstream.operators import metrics as M
from clickstream.operators import sessions
from clickstream.operators.metrics import global_rank
from clickstream.operators.sessions import anchored_sessions, gap_sessions
from clickstream.plans import traffic as T

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up hits: (client, seconds from an origin, url).
HAND = [("A", 0, "/a"), ("A", 600, "/a"), ("A", 1200, "/b"), ("A", 1800, "/c"),
        ("B", 0, "/a"), ("B", 900, "/b"), ("B", 901, "/b"),
        ("C", 50, "/a"),
        ("D", 10, "/a"), ("D", 10, "/a"),
        ("E", 0, "/a"), ("E", 100, "/b"), ("E", 300, "/a"), ("E", 5000, "/c"), ("E", 5100, "/d")]


def hits_df(spark, rows):
    data = [(c, EPOCH + dt.timedelta(seconds=s), u) for c, s, u in rows]
    return spark.createDataFrame(data, "client string, ts timestamp, uri string")


def facts_of(spark, rows, window=900, **kw):
    return M.session_facts(anchored_sessions(hits_df(spark, rows), window, **kw))


@pytest.mark.parametrize("kw", [{}, {"max_fold_rows": 1}, {"max_fold_sessions": 0, "chunk_s": 200},
                                {"hot_rows": 1, "fine_chunk_s": 7}])
def test_hand_worked_sessions(spark, kw):
    got = {(r["client"], int((r["session_start"] - EPOCH.replace(tzinfo=None)).total_seconds())):
           (r["hit_count"], r["duration_us"], r["once_only_urls"])
           for r in facts_of(spark, HAND, **kw).collect()}
    assert got == {("A", 0): (2, 600_000_000, 0), ("A", 1200): (2, 600_000_000, 2),
                   ("B", 0): (2, 900_000_000, 2), ("B", 901): (1, 0, 1), ("C", 50): (1, 0, 1),
                   ("D", 10): (2, 0, 0), ("E", 0): (3, 300_000_000, 1), ("E", 5000): (2, 100_000_000, 2)}


def test_report_lines_and_ranking(spark):
    facts = facts_of(spark, HAND)
    row = T.with_report_lines(T.summary_figures(facts)).first()
    assert row["unique_url_line"] == "9 8 => avg unique per session 1.1250"
    assert row["avg_duration_line"] == "192.307692 seconds"
    ranked = M.engaged_clients_ranked(M.client_engagement(facts)).orderBy("rank").collect()
    assert [(r["rank"], r["client"], r["avg_duration_s"]) for r in ranked] == [
        (1, "B", 900.0), (2, "A", 600.0), (3, "E", 200.0), (4, "D", 0.0)]


def test_empty_and_subsets(spark):
    empty = facts_of(spark, [])
    row = T.with_report_lines(T.summary_figures(empty)).first()
    assert row["unique_url_line"] == "Not enough data" and row["avg_duration_line"] == "Not enough data"
    assert M.unique_url_summary(empty).first() == (0, 0, None)
    only_c = T.with_report_lines(T.summary_figures(facts_of(spark, [h for h in HAND if h[0] == "C"]))).first()
    assert only_c["unique_url_line"] == "1 1 => avg unique per session 1.0000"
    assert only_c["avg_duration_line"] == "Not enough data"
    only_b = T.with_report_lines(T.summary_figures(facts_of(spark, [h for h in HAND if h[0] == "B"]))).first()
    assert only_b["avg_duration_line"] == "450.000000 seconds"


def test_negative_window_is_rejected(spark):
    with pytest.raises(ValueError):
        anchored_sessions(hits_df(spark, HAND), -1)


def brute_force(rows, window):
    """Anchored starts by walking each client's sorted times."""
    out = {}
    for client in {c for c, _, _ in rows}:
        times = sorted(s for c, s, _ in rows if c == client)
        start = None
        for t in times:
            if start is None or t > start + window:
                start = t
            out.setdefault((client, start), 0)
            out[(client, start)] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force_on_random_hits(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for c in range(40):
        n = rnd.choice([1, 3, 15, 60])
        rows += [(f"c{c}", rnd.randint(1, 1000), "/x") for _ in range(n)]
    # A hot client with steady traffic, so one island spans many windows.
    rows += [("hot", t, "/h") for t in range(0, 20000, 7)]
    for window in (0, 2, 5, 12, 73, 101, 999):
        expected = brute_force(rows, window)
        for kw in ({}, {"max_fold_rows": 50, "chunk_s": 500}, {"hot_rows": 100, "fine_chunk_s": 40}):
            got = {(r["client"], int((r["session_start"] - EPOCH.replace(tzinfo=None)).total_seconds())): r["hit_count"]
                   for r in facts_of(spark, rows, window, **kw).collect()}
            assert got == expected, (window, kw)


def test_laws(spark):
    rows = [(f"c{i % 7}", (i * 37) % 5000, f"/u{i % 5}") for i in range(600)]
    df = anchored_sessions(hits_df(spark, rows), 300)
    assert df.count() == len(rows)
    t, s = F.unix_micros("ts"), F.unix_micros("session_start")
    assert df.where((t < s) | (t > s + 300_000_000)).count() == 0
    starts = df.select("client", "session_start").distinct().orderBy("client", "session_start").collect()
    for a, b in zip(starts, starts[1:]):
        if a["client"] == b["client"]:
            assert (b["session_start"] - a["session_start"]).total_seconds() > 300


def test_gap_sessions_join_chained_hits(spark):
    rows = [("A", 0, "/a"), ("A", 600, "/a"), ("A", 1200, "/b"), ("A", 1800, "/c"), ("A", 2701, "/d")]
    facts = M.session_facts(gap_sessions(hits_df(spark, rows), 900)).orderBy("session_start").collect()
    assert [r["hit_count"] for r in facts] == [4, 1]


def test_spaced_hits_are_isolated_sessions(spark):
    rnd = random.Random(11)
    times = sorted({101 * rnd.randint(1, 10_000) for _ in range(80)})
    facts = facts_of(spark, [("solo", t, "/x") for t in times], 100).collect()
    assert len(facts) == len(times)
    assert all(r["hit_count"] == 1 for r in facts)


def test_new_files_in_a_folder_are_seen_by_the_next_run(spark, tmp_path):
    schema = "client string, ts timestamp, uri string"

    def land(name, seconds):
        rows = [("A", dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s), "/x") for s in seconds]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "staged" / name))
        part = next((tmp_path / "staged" / name).glob("part-*.parquet"))
        (tmp_path / "hits").mkdir(exist_ok=True)
        shutil.copy(part, tmp_path / "hits" / f"{name}.parquet")

    land("first", [0, 10, 2000])
    assert anchored_sessions(spark.read.parquet(str(tmp_path / "hits"))).count() == 3
    land("second", [20, 5000, 9000])
    assert anchored_sessions(spark.read.parquet(str(tmp_path / "hits"))).count() == 6
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_written_ranks_of_many_rows_have_no_gaps(spark, tmp_path):
    rows = spark.range(1_000_000).select((F.xxhash64("id") % 300_000).alias("key"), "id").repartition(7)
    global_rank(rows, [F.col("key").desc(), F.col("id").asc()]).write.parquet(str(tmp_path / "ranked"))
    ranked = spark.read.parquet(str(tmp_path / "ranked"))
    summary = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(summary) == (1_000_000, 1, 1_000_000)
    following = ranked.select((F.col("rank") - 1).alias("rank"), F.struct(-F.col("key"), "id").alias("after"))
    assert ranked.join(following, "rank").where(F.struct(-F.col("key"), "id") >= F.col("after")).count() == 0


def test_windows_share_one_look_at_the_times(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(f"c{rng.randrange(5)}", rng.randrange(20_000), f"/{i % 7}") for i in range(600)]
    hits = spark.createDataFrame(rows, "client string, s long, uri string").selectExpr("client", "timestamp_seconds(s) AS ts", "uri")
    find, looks = sessions.distinct_times, []
    monkeypatch.setattr(sessions, "distinct_times", lambda *args: looks.append(1) or find(*args))
    swept = {row.window_s: row.sessions for row in T.window_sweep(hits, (0, 60, 900)).collect()}
    assert len(looks) == 1
    for window_s, count in swept.items():
        starts = 0
        for client in {row[0] for row in rows}:
            last = None
            for t in sorted(s for c, s, _ in rows if c == client):
                if last is None or t > last + window_s:
                    last, starts = t, starts + 1
        assert count == starts
