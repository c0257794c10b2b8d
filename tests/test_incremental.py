"""Streaming and batch-merge jobs end equal to the batch answer, across restarts and re-runs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickstream import jobs
from clickstream.operators import metrics as M
from clickstream.plans.session_store import ANCHORED, GAP, SessionStore, merge_by_received_at
from clickstream.sources.tables import page_hits, read_table
from clickstream.streaming import log_stream as LS
from clickstream.streaming import session_stream as SS
from tests.conftest import assert_same_rows


def _land_file(df, folder, name):
    """Write ``df`` as one Parquet file ``folder/name``."""
    staging = tempfile.mkdtemp(prefix="staging-")
    out = os.path.join(staging, "out")
    df.coalesce(1).write.parquet(out)
    part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(out, part), os.path.join(folder, name))


def _land_in_parts(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files, split in ``order``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        _land_file(ranked.where(F.col("_part") == p).drop("_part"), folder, f"part{p:03d}.parquet")


def test_stream_sessions_survive_restart(spark, root):
    tables = os.path.join(root, "sf0.001")
    hits = page_hits(spark, tables)
    work = tempfile.mkdtemp(prefix="stream-sessions-")
    landing = os.path.join(work, "landing")
    _land_in_parts(hits, landing, 4, ["received_at", "hit_id"])
    paths = sorted(os.listdir(landing))
    for rule, expected in ((ANCHORED, jobs._app_facts(spark, tables)),
                           (GAP, M.session_facts(jobs.gap_sessions_hits(spark, tables)) if hasattr(jobs, "gap_sessions_hits") else None)):
        if expected is None:
            continue
        store_path, ckpt = os.path.join(work, rule, "store"), os.path.join(work, rule, "ckpt")
        # First run sees two files, the restart sees the rest.
        src = os.path.join(work, rule, "src")
        os.makedirs(src)
        for name in paths[:2]:
            os.symlink(os.path.join(landing, name), os.path.join(src, name))
        SS.stream_sessions(spark, src, hits.schema, store_path, ckpt, 900, rule, max_files_per_trigger=1)
        for name in paths[2:]:
            os.symlink(os.path.join(landing, name), os.path.join(src, name))
        store = SS.stream_sessions(spark, src, hits.schema, store_path, ckpt, 900, rule, max_files_per_trigger=1)
        cols = M.FACT_COLUMNS if rule == ANCHORED else ["client", "session_start", "session_end", "hit_count",
                                                        "once_only_urls"]
        assert_same_rows(store.sessions().select(*cols).collect(), expected.select(*cols).collect(), rule)


def test_upsert_is_idempotent_and_matches_batch(spark, root):
    tables = os.path.join(root, "sf0.001")
    store = SessionStore(spark, tempfile.mkdtemp(prefix="upsert-"), 900, ANCHORED)
    merge_by_received_at(store, page_hits(spark, tables), hours=4)
    merge_by_received_at(store, page_hits(spark, tables), hours=4)
    assert_same_rows(store.sessions().select(*M.FACT_COLUMNS).collect(),
                     jobs._app_facts(spark, tables).select(*M.FACT_COLUMNS).collect(), "upsert")


def test_line_stream_ignores_redelivered_files(spark, root):
    tables = os.path.join(root, "sf0.001")
    lines = read_table(spark, tables, "lb_access_log")
    work = tempfile.mkdtemp(prefix="stream-lines-")
    src = os.path.join(work, "src")
    _land_in_parts(lines, src, 3, ["log_file", "line_no"])
    # The first part lands again under a new name, as a redelivery would.
    _land_file(lines.orderBy("log_file", "line_no").limit(200), src, "again.parquet")
    store = LS.stream_log_lines(spark, src, lines.schema, os.path.join(work, "store"), os.path.join(work, "ckpt"), 1)
    assert_same_rows(store.hits().select("log_file", "line_no", "client", "ts", "uri").collect(),
                     jobs.log_ingest(spark, tables).collect(), "stream hits")
    assert_same_rows(store.quarantine().collect(), jobs.malformed_line_filter(spark, tables).collect(), "quarantine")
    assert_same_rows(store.requests_per_minute().collect(), jobs.requests_per_minute(spark, tables).collect(), "minutes")


def test_incremental_delivery_ingest_resumes(spark, root):
    tables = os.path.join(root, "sf0.001")
    out = tempfile.mkdtemp(prefix="deliveries-")
    manifest = read_table(spark, tables, "lb_log_files")
    lines = read_table(spark, tables, "lb_access_log")
    first = manifest.orderBy("delivered_at", "delivery_id").limit(10)
    LS.ingest_deliveries(spark, first, lines, out, batch_size=3)
    store = LS.ingest_deliveries(spark, manifest, lines, out, batch_size=5)
    got = LS.committed_hits(spark, store).select("log_file", "line_no", "client", "ts", "uri")
    expected = jobs.log_ingest(spark, tables).join(manifest.select("log_file").distinct(), "log_file", "left_semi")
    assert_same_rows(got.collect(), expected.collect(), "deliveries")


def test_delivery_ingest_survives_a_stop_within_a_batch(spark, root, monkeypatch):
    tables = os.path.join(root, "sf0.001")
    out = tempfile.mkdtemp(prefix="deliveries-")
    manifest, lines = read_table(spark, tables, "lb_log_files"), read_table(spark, tables, "lb_access_log")
    store_lines = LS.LineStore.merge_deliveries

    def stop(self, batch):  # the data is written, the registry is not
        store_lines(self, batch)
        raise KeyboardInterrupt

    early = manifest.orderBy("delivered_at", "delivery_id").limit(12).where("delivery_id % 5 <> 1")
    LS.ingest_deliveries(spark, early.limit(3), lines, out, batch_size=2)
    monkeypatch.setattr(LS.LineStore, "merge_deliveries", stop)
    with pytest.raises(KeyboardInterrupt):
        LS.ingest_deliveries(spark, early, lines, out, batch_size=5)
    monkeypatch.setattr(LS.LineStore, "merge_deliveries", store_lines)
    store = LS.ingest_deliveries(spark, manifest, lines, out, batch_size=7)
    got = LS.committed_hits(spark, store).select("log_file", "line_no", "client", "ts", "uri")
    expected = jobs.log_ingest(spark, tables).join(manifest.select("log_file").distinct(), "log_file", "left_semi")
    assert_same_rows(got.collect(), expected.collect(), "deliveries after a stop")


def test_deliveries_are_ingested_in_one_read_of_the_lines(spark, monkeypatch):
    # Made-up lines: every file has one, which is rejected, and is delivered twice.
    lines = spark.createDataFrame([(f"f{i}", 1, f"no log line {i}") for i in range(40)], "log_file string, line_no int, line string")
    manifest = spark.createDataFrame([(i, f"f{i % 40}", i) for i in range(80)], "delivery_id bigint, log_file string, delivered_at int")
    merge, merges = LS.LineStore.merge_deliveries, []
    monkeypatch.setattr(LS.LineStore, "merge_deliveries", lambda self, batch: merges.append(1) or merge(self, batch))
    out = tempfile.mkdtemp(prefix="deliveries-")
    store = LS.ingest_deliveries(spark, manifest.where("delivery_id < 30"), lines, out)
    store = LS.ingest_deliveries(spark, manifest, lines, out)
    store = LS.ingest_deliveries(spark, manifest, lines, out)
    assert len(merges) == 2
    assert sorted(r.log_file for r in store.quarantine().collect()) == sorted(f"f{i}" for i in range(40))
    assert LS.committed_hits(spark, store).count() == 0
    assert {r.delivery_id for r in store.registry().where("ingested").collect()} == set(range(40))
