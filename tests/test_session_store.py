"""The stored session table is right whatever ranges are merged, and wherever a merge stops."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from clickstream.operators import metrics as M
from clickstream.operators.sessions import anchored_sessions
from clickstream.plans.session_store import SessionStore, merge_received
from clickstream.sources.tables import hits_from_table
from tests.conftest import assert_same_rows

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
HOUR = 3_600_000_000
FIRST = int(START.timestamp()) * 1_000_000


def page_hits(spark):
    """Made-up hits over three days; some arrive much later than they happened."""
    rng = random.Random(5)
    rows = []
    for _ in range(150):
        at = rng.randrange(60 * 60)  # minutes
        rows.append((f"c{rng.randrange(4)}", at, f"/{rng.randrange(5)}", at // 60 + rng.choice([0, 0, 1, 9])))
    midnight = 10 * 24 * 60
    # The second hit to arrive moves the only session of its day to the day before; the third starts a new one there.
    rows += [("z", midnight + 5, "/a", 1), ("z", midnight - 5, "/b", 35), ("z", midnight + 20, "/c", 65)]
    return spark.createDataFrame([(c, START + dt.timedelta(minutes=m), u, START + dt.timedelta(hours=h)) for c, m, u, h in rows],
                                 "client string, ts timestamp, uri string, received_at timestamp")


def files(path):
    return {(os.path.join(folder, name), os.stat(os.path.join(folder, name)).st_mtime_ns)
            for folder, _, names in os.walk(path) for name in names if name.startswith("part-")}


def assert_current(store, hits, hours):
    arrived = hits.where(hits.received_at < START + dt.timedelta(hours=hours))
    expected = M.session_facts(anchored_sessions(hits_from_table(arrived), 900))
    assert_same_rows(store.sessions().select(*M.FACT_COLUMNS).collect(), expected.collect(), f"after {hours} hours")


def test_overlapping_ranges_and_a_merge_that_stops(spark, tmp_path, monkeypatch):
    hits, store = page_hits(spark).checkpoint(), SessionStore(spark, str(tmp_path / "store"))
    assert store.sessions().count() == 0
    merge_received(store, hits, FIRST, FIRST + 30 * HOUR)
    assert_current(store, hits, 30)
    before = files(store.hits_path)

    def stop(self, merge):  # hits and sessions are written, the merge is not recorded
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(SessionStore, "_finish", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_received(store, hits, FIRST + 10 * HOUR, FIRST + 60 * HOUR)
    assert_current(store, hits, 30)
    merge_received(store, hits, FIRST + 10 * HOUR, FIRST + 60 * HOUR)
    assert_current(store, hits, 60)
    merge_received(store, hits, FIRST, FIRST + 99 * HOUR)
    assert_current(store, hits, 99)
    assert before <= files(store.hits_path)
    assert store.missing(FIRST - 5, FIRST + 100 * HOUR) == [(FIRST - 5, FIRST), (FIRST + 99 * HOUR, FIRST + 100 * HOUR)]


def test_a_small_batch_leaves_other_days_alone(spark, tmp_path):
    hits, store = page_hits(spark), SessionStore(spark, str(tmp_path / "store"))
    merge_received(store, hits, FIRST, FIRST + 99 * HOUR)
    before = files(store.path)
    late = spark.createDataFrame([("c1", START + dt.timedelta(days=2, hours=23), "/late")], "client string, ts timestamp, uri string")
    store.merge(late, "late")
    store.merge(late, "late")
    assert before <= files(store.path)  # the changed day has a second slot
    new = {path for path, _ in files(f"{store.path}/sessions") - before}
    assert new and all("/day=20456/" in path for path in new)
    assert store.sessions().where("session_start = timestamp'2026-01-03 23:00:00Z'").count() == 1
