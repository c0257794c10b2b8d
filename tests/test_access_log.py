"""Typed access-log fields, the export without addresses, crawlers and page pairs on hand-made rows."""

from __future__ import annotations

import hashlib
import hmac
import os
import re
import subprocess
import sys
from collections import Counter
from datetime import datetime, timezone
from itertools import combinations
from random import Random

import pytest

from clickstream import jobs
from clickstream.operators.access import ACCESS_COLUMNS, write_access_table
from clickstream.operators.baskets import pages_visited_together
from clickstream.operators.crawlers import crawler_traffic_share
from clickstream.operators.sessions import anchored_sessions
from clickstream.sources import logs
from tests.conftest import assert_same_rows

# Made-up log lines for the test.
START = "2026-03-02T10:00:0{n}.123456Z edge {client} {fields} "
GOOD = '10.0.0.1:80 0.1 0.25 3 200 404 12 34 "GET https://s.example/a?b#c HTTP/1.1" "An agent" TLS_X TLSv1.2'


def table_of(spark, tmp_path, lines):
    folder = str(tmp_path / "tables")
    rows = [("a.log", i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows + rows[:1], "log_file string, line_no int, line string").write.parquet(f"{folder}/lb_access_log.parquet")
    return folder


def test_typed_fields_of_odd_lines(spark, tmp_path):
    head = "2026-03-02T10:00:00.123456Z edge 10.0.0.9:4000 "
    lines = [
        head + GOOD,
        head + '- -1 -1 -1 503 - 0 0 "- - -" "-" - -',
        head + '10.0.0.1:80 1e3 .5 5. 2x0 +200 99999999999999999999 3000000000 "GET /x"',  # 13 tokens, two quotes
        head.replace("4000", "99999999999") + '- ' + "9" * 400 + ' 007 1.50 0200 99999999999 007 -0 GET /y HTTP "" "agent',
        head.replace(":4000", ":40:") + 'b 1 2 3 4 5 6 7 "POST /z HTTP/2" "quoted "" twice" ECDHE\tTLSv1.3  more',
        head.replace("4000", "x") + 'b 1 2 3 4 5 6 7 "POST /z HTTP/2" "bot" \t ONLY\r',
        head.replace(":4000", ":5:\x85") + GOOD,  # three parts: rejected
        head.replace(":4000", "") + GOOD,
    ]
    rows = {r.line_no: r.asDict() for r in jobs.access_log_table(spark, table_of(spark, tmp_path, lines)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    got = {n: tuple(row[c] for c in ACCESS_COLUMNS if c not in ("ts", "balancer", "client")) for n, row in rows.items()}
    assert got[1] == (4000, "10.0.0.1:80", 0.1, 0.25, 3.0, 200, 404, 12, 34, "GET", "https://s.example/a?b#c", "HTTP/1.1", "An agent", "TLS_X", "TLSv1.2")
    assert got[2] == (4000, None, None, None, None, 503, None, 0, 0, None, "-", None, None, None, None)
    assert got[3] == (4000, "10.0.0.1:80", None, None, None, None, None, None, 3_000_000_000, "GET", '/x"', None, None, None, None)
    assert got[4] == (None, None, None, 7.0, 1.5, 200, None, 7, None, "GET", "/y", "HTTP", None, None, None)
    assert got[5] == (40, "b", 1.0, 2.0, 3.0, 4, 5, 6, 7, "POST", "/z", "HTTP/2", "quoted ", '"', 'twice"')
    assert got[6] == (None, "b", 1.0, 2.0, 3.0, 4, 5, 6, 7, "POST", "/z", "HTTP/2", "bot", "ONLY", None)
    assert {(r["balancer"], r["client"]) for r in rows.values()} == {("edge", "10.0.0.9")}


def test_access_table_has_one_folder_a_day_and_is_replaced(spark, tmp_path):
    def requests(days):
        moments = [datetime(2026, 3, d, h, tzinfo=timezone.utc) for d in days for h in (0, 23)]
        return spark.createDataFrame([("f", i, t) for i, t in enumerate(moments)], "log_file string, line_no int, ts timestamp")

    path = str(tmp_path / "table")
    write_access_table(requests([1, 2, 3]), path)
    assert_same_rows(write_access_table(requests([2, 4]), path).collect(), requests([2, 4]).collect())
    assert sorted(n for n in os.listdir(path) if "=" in n) == ["date=2026-03-02", "date=2026-03-04"]


def test_export_keeps_sessions_and_names_no_client(spark, root, tmp_path):
    tables, key = os.path.join(root, "sf0.001"), "made-up key"
    rows = jobs.shareable_hits_export(spark, tables, key, str(tmp_path / "export")).collect()
    hits = logs.log_hits(spark, tables).collect()
    names = {h.client: "v:" + hmac.new(key.encode(), h.client.encode(), hashlib.sha256).hexdigest() for h in hits}
    assert len(set(names.values())) == len(names)
    assert_same_rows(rows, [(names[h.client], h.ts, re.split("[?#]", h.uri)[0]) for h in hits])
    sessions = [anchored_sessions(frame).groupBy("session_start").count()
                for frame in (spark.createDataFrame(hits), spark.createDataFrame(rows).withColumnRenamed("visitor", "client"))]
    assert_same_rows(*(s.collect() for s in sessions))
    other = jobs.shareable_hits_export(spark, tables, out_dir=str(tmp_path / "other")).collect()
    assert not {r.visitor for r in rows} & {r.visitor for r in other}
    with pytest.raises(ValueError):
        jobs.shareable_hits_export(spark, tables, "")


def test_key_stays_out_of_plans_event_logs_and_outputs(root, tmp_path):
    script = """
import sys
from clickstream import jobs
from clickstream.operators.access import shareable_hits
from clickstream.runtime import build_session
from clickstream.sources import logs
tables, folder = sys.argv[1:]
spark = build_session("local[2]", extra={"spark.eventLog.enabled": "true", "spark.eventLog.dir": folder + "/events",
                                         "spark.eventLog.compress": "false", "spark.checkpoint.dir": folder + "/scratch"})
print(shareable_hits(logs.log_hits(spark, tables), b"made-up-export-key")._jdf.queryExecution().toString())
print(jobs.shareable_hits_export(spark, tables, "made-up-export-key", folder + "/export").count())
spark.stop()
"""
    (tmp_path / "events").mkdir()
    done = subprocess.run([sys.executable, "-c", script, os.path.join(root, "sf0.001"), str(tmp_path)],
                          capture_output=True, text=True, check=True, timeout=300)
    files = [os.path.join(folder, name) for folder, _, names in os.walk(tmp_path) for name in names]
    assert any("events" in f for f in files) and any("export" in f for f in files)
    for text in (done.stdout.encode(), done.stderr.encode(), *(open(f, "rb").read() for f in files)):
        assert b"made-up-export-key" not in text


def at(hour, minute):
    return datetime(2026, 3, 2, hour, minute, tzinfo=timezone.utc)


def test_one_crawler_hit_marks_the_client_in_every_hour(spark):
    rows = [("a", at(9, 50), "Firefox"), ("a", at(10, 1), "SomeBOT/1"), ("a", at(12, 0), None), ("b", at(9, 0), "spıder"), ("b", at(12, 30), "-"),
            ("", at(12, 30), "x")]
    share = crawler_traffic_share(spark.createDataFrame(rows, "client string, ts timestamp, user_agent string")).collect()
    got = {r.hour.astimezone(timezone.utc).hour: tuple(r)[1:] for r in share}
    # No session starts at ten: the client's hit still belongs to the one before.
    assert got == {9: (2, 1, 0.5, 2, 1, 0.5), 10: (1, 1, 1.0, 0, 0, None), 12: (3, 1, 1 / 3, 3, 1, 1 / 3)}


@pytest.mark.parametrize("share, least", [("0.001", 1), ("0.05", 10), ("0.1", 20)])
def test_page_pairs_equal_a_plain_count(spark, share, least):
    rng = Random(2)
    baskets = [rng.choices(["/", "/a", "/b", "/B", "/ü", "/a?x"] + [f"/{i}" for i in range(40)], k=rng.randrange(1, 12)) for _ in range(198)]
    baskets += [[f"/{i}" for i in range(40)]] * 2  # sessions that visit everything
    rows = [(f"c{i}", at(1, 0), uri) for i, basket in enumerate(baskets) for uri in basket]
    sessioned = spark.createDataFrame([(c, t, u) for c, t, u in rows], "client string, session_start timestamp, uri string")
    held = Counter(u for b in baskets for u in set(b))
    pairs = Counter(p for b in baskets for p in combinations(sorted(set(b), key=str.encode), 2))
    want = [(a, b, n, held[a], held[b], n * 200 / (held[a] * held[b])) for (a, b), n in pairs.items() if n >= least]
    assert_same_rows(pages_visited_together(sessioned, share).collect(), want)


def test_page_pairs_of_a_session_with_thousands_of_pages(spark):
    rows = [("crawler", at(1, 0), f"/{i:05}") for i in range(3000)]
    assert pages_visited_together(spark.createDataFrame(rows, "client string, session_start timestamp, uri string")).count() == 3000 * 2999 // 2


def test_line_numbers_of_a_file_read_in_many_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "STRETCH_BITS", 3)
    lines = [f"line {i} " + "x" * (i % 90) for i in range(3000)]
    (tmp_path / "a.log").write_text("\n".join(lines))
    (tmp_path / "b.log").write_text("one\n\nthree\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = logs.read_log_files(spark, str(tmp_path), root=str(tmp_path))
        assert read.rdd.getNumPartitions() > 1
        rows = read.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [("a.log", i + 1, line) for i, line in enumerate(lines)] + [("b.log", 1, "one"), ("b.log", 2, ""), ("b.log", 3, "three")]
    assert sorted(map(tuple, rows)) == sorted(want)
