"""Written outputs read back correctly, and a rerun replaces them."""

from __future__ import annotations

import gzip
import os
import tempfile

from clickstream import jobs
from clickstream.operators import metrics as M
from clickstream.plans import traffic as T
from clickstream.sinks.writers import read_text_report
from clickstream.sources.logs import read_log_files
from tests.conftest import assert_same_rows


def test_traffic_report_outputs_and_rerun(spark, root):
    tables = os.path.join(root, "sf0.001")
    out = tempfile.mkdtemp(prefix="report-")
    first = jobs.traffic_report_from_hits(spark, tables, out_dir=out).collect()
    second = jobs.traffic_report_from_hits(spark, tables, out_dir=out).collect()
    assert first == second
    assert sorted(os.listdir(out)) == ["AvgDuration", "EngagedClients", "SessionizedCounts", "UniqueUrl"]
    facts = jobs._app_facts(spark, tables)
    assert_same_rows(spark.read.parquet(f"{out}/SessionizedCounts").collect(), M.hit_counts(facts).collect(), "counts")
    assert_same_rows(spark.read.parquet(f"{out}/EngagedClients").collect(),
                     M.engaged_clients_ranked(M.client_engagement(facts)).collect(), "engaged")
    assert read_text_report(spark, out, "UniqueUrl") == [first[0]["unique_url_line"]]
    assert read_text_report(spark, out, "AvgDuration") == [first[0]["avg_duration_line"]]


def test_session_table_is_partitioned_by_date(spark, root):
    tables = os.path.join(root, "sf0.001")
    out = tempfile.mkdtemp(prefix="session-table-")
    jobs.session_table(spark, tables, out_dir=out)
    rows = jobs.session_table(spark, tables, out_dir=out).collect()
    assert any(name.startswith("start_date=") for name in os.listdir(out))
    assert_same_rows(rows, jobs._app_facts(spark, tables).select(*M.FACT_COLUMNS).collect(), "session table")


def test_parquet_sink_replaces_content(spark, root):
    tables = os.path.join(root, "sf0.001")
    out = tempfile.mkdtemp(prefix="sink-")
    spark.range(5).write.mode("overwrite").parquet(out)
    rows = jobs.parquet_sink_job(spark, tables, out_dir=out).collect()
    assert_same_rows(rows, jobs.session_hit_counts(spark, tables).collect(), "sink")


def test_read_log_files_plain_and_gzip(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    # Made-up log lines for the test: a blank line, a trailing carriage return, a tab.
    lines = ["2020-03-01T10:00:00.123456Z lb 192.0.2.1:4000 a b c d e f g h \"GET https://s.example/a HTTP/1.1\"",
             "", "second\r", "third\tline"]
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    with gzip.open(os.path.join(folder, "b.log.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    rows = read_log_files(spark, folder, root=folder).collect()
    got = sorted((r["log_file"], r["line_no"], r["value"]) for r in rows)
    expected = sorted([(name, i + 1, text) for name in ("a.log", "b.log.gz") for i, text in enumerate(lines)])
    assert got == expected


def test_report_from_files_rejects_negative_window(spark):
    try:
        T.traffic_report_from_logs(spark, tempfile.mkdtemp(), -1)
    except ValueError:
        return
    raise AssertionError("negative window accepted")


def test_quarantine_split_covers_every_position_once(spark, root):
    tables = os.path.join(root, "odd")
    out = tempfile.mkdtemp(prefix="quarantine-")
    quarantine = jobs.log_ingest_with_quarantine(spark, tables, out_dir=out)
    hits = spark.read.parquet(f"{out}/hits")
    positions = spark.read.parquet(os.path.join(tables, "lb_access_log.parquet")).select("log_file", "line_no").distinct()
    both = hits.select("log_file", "line_no").unionByName(quarantine.select("log_file", "line_no"))
    assert both.count() == both.distinct().count() == positions.count()


def test_summary_reports_are_written_and_replaced(spark, root, tmp_path):
    tables, out = os.path.join(root, "sf0.001"), str(tmp_path)
    for name in ("UniqueUrl", "AvgDuration"):
        spark.createDataFrame([("left from an earlier run",)], "line string").write.text(f"{out}/{name}")
    rows = {r.report: r.line for r in jobs.summary_report_sink(spark, tables, out).collect()}
    facts = jobs._app_facts(spark, tables).collect()
    urls, sessions = sum(f.once_only_urls for f in facts), len(facts)
    multi = [f for f in facts if f.hit_count > 1]
    seconds = sum(f.duration_us for f in multi) / sum(f.hit_count for f in multi) / 1e6
    assert rows == {"UniqueUrl": f"{urls} {sessions} => avg unique per session {urls / sessions:.4f}", "AvgDuration": f"{seconds:.6f} seconds"}
    assert {name: read_text_report(spark, out, name) for name in rows} == {name: [line] for name, line in rows.items()}


def test_summary_reports_without_hits(spark, tmp_path):
    spark.createDataFrame([], "client string, ts timestamp, uri string").write.parquet(f"{tmp_path}/page_hits.parquet")
    rows = jobs.summary_report_sink(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [tuple(r) for r in rows] == [("UniqueUrl", "Not enough data"), ("AvgDuration", "Not enough data")]


def test_first_session_counts_are_those_of_the_listing(spark, root):
    tables = os.path.join(root, "odd")
    listing = sorted(jobs.session_counts_listing(spark, tables).collect())
    assert sorted(jobs.first_session_counts(spark, tables).collect()) == listing[:20]
    assert sorted(jobs.first_session_counts(spark, tables, 3).collect()) == listing[:3]


def test_funnel_writes_its_sessions(spark, root, tmp_path):
    tables = os.path.join(root, "odd")
    jobs.session_conversion_funnel(spark, tables, str(tmp_path / "funnel"))
    written = spark.read.parquet(str(tmp_path / "funnel"))
    assert written.columns == ["client", "session_start", "entry_uri", "reached_cart", "reached_checkout"]
    assert_same_rows(written.select("client", "session_start").collect(), jobs._app_facts(spark, tables).select("client", "session_start").collect())
