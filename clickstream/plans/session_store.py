"""A per-session table kept current by merging batches of hits.

Layout under one folder:

* ``hits/`` -- every merged hit (``client, ts, uri``), partitioned by UTC day.  Files are
  only ever added.
* ``sessions/`` -- one row per session with all session metrics, partitioned by the day it
  starts on and by ``slot``.  A day has two slots, of which one is current.
* ``merges/`` -- one row per finished merge: the batch, the ranges of arrival time that it
  covers, and the slot that is current from then on for each day it changed.

Merging a batch:

1. adds its hits;
2. re-sessionizes each of its clients from a cut: the client's latest session start at or
   before its earliest new hit.  Sessions before the cut cannot change (sessions are a
   forward scan of the client's times); a late hit can still shift or regroup later ones;
3. writes the days whose sessions changed to the slot that is not current;
4. adds a row to ``merges/``, which makes all of this count at once.

So a merge that stops halfway changes nothing that readers see, and can simply be run
again.  A batch or a range of arrival time counts once, however often it is merged.  One
process may write at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickstream.operators import metrics as M
from clickstream.operators.sessions import US, anchored_sessions, gap_sessions
from clickstream.runtime import ensure_checkpoint_dir

ANCHORED = "anchored"
GAP = "gap"
DAY_US = 86_400 * US
MERGES = "number long, batch_id string, merge_id string, received array<struct<lo:long,hi:long>>, slots map<int,int>"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _day(ts: str) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int")


class SessionStore:
    """Hits and sessions stored by day, merged batch by batch."""

    def __init__(self, spark: SparkSession, path: str, window_s: int = 900, rule: str = ANCHORED):
        if rule not in (ANCHORED, GAP):
            raise ValueError(f"unknown session rule {rule!r}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.window_s = window_s
        self.rule = rule
        ensure_checkpoint_dir(spark)

    @property
    def hits_path(self) -> str:
        return f"{self.path}/hits"

    @property
    def sessions_path(self) -> str:
        return f"{self.path}/sessions"

    @property
    def merges_path(self) -> str:
        return f"{self.path}/merges"

    def _merges(self) -> list[Row]:
        """All finished merges, oldest first: a small row for each."""
        if not self.exists():
            return []
        return self.spark.read.schema(MERGES).parquet(self.merges_path).orderBy("number").collect()

    def _sessionize(self, hits: DataFrame) -> DataFrame:
        labelled = (anchored_sessions(hits, self.window_s) if self.rule == ANCHORED
                    else gap_sessions(hits, self.window_s))
        facts = M.session_facts(labelled)
        if self.rule == GAP:
            return facts.select("client", "session_start", "session_end", "hit_count", "once_only_urls")
        return facts

    def _current(self, slots: dict[int, int]) -> DataFrame:
        """The sessions in the current slot of every day, with the ``day``."""
        if not slots:
            return self._sessionize(self.spark.createDataFrame([], "client string, ts timestamp, uri string")).withColumn("day", _day("session_start"))
        days = [[day for day, slot in slots.items() if slot == number] for number in (0, 1)]
        stored = self.spark.read.parquet(self.sessions_path)
        return stored.where((F.col("slot") == 0) & F.col("day").isin(days[0])
                            | (F.col("slot") == 1) & F.col("day").isin(days[1])).drop("slot")

    def _cuts(self, stored: DataFrame, first_new: DataFrame) -> DataFrame:
        """Per client of the batch, the time from which its sessions are recomputed.

        A new hit cannot move a session that starts before the session it
        falls into: the sessions are a forward scan of the client's times.  So
        the cut is the client's latest stored session start at or before its
        earliest new hit, or that hit itself when no session starts before it.
        For gap sessions that stored session is the one a new hit could extend
        or bridge to the next, so the same cut holds.
        """
        joined = first_new.join(stored.select("client", "session_start"), "client", "left")
        earlier = F.when(F.col("session_start") <= F.col("_first"), F.col("session_start"))
        per_client = joined.groupBy("client").agg(F.min("_first").alias("_first"), F.max(earlier).alias("_start"))
        return per_client.select("client", F.coalesce("_start", "_first").alias("_cut"))

    def merge(self, batch: DataFrame, batch_id: str, received: list[tuple[int, int]] = ()) -> None:
        """Merge hits ``client, ts, uri`` (nulls already removed) as batch ``batch_id``.

        A batch that has been merged before is left alone.  ``received`` lists the ranges of
        arrival time ``[lo, hi)``, in microseconds, that the batch completes.
        """
        merges = self._merges()
        if str(batch_id) in {m["batch_id"] for m in merges}:
            return
        merge_id = uuid.uuid4().hex
        (batch.select("client", "ts", "uri", F.lit(merge_id).alias("merge_id"), _day("ts").alias("day"))
              .write.mode("append").partitionBy("day").parquet(self.hits_path))
        slots = {day: slot for m in merges for day, slot in m["slots"].items()}
        changed = self._replace_sessions([m["merge_id"] for m in merges] + [merge_id], slots)
        self._finish(Row(len(merges), str(batch_id), merge_id, [tuple(r) for r in received], changed))

    def _replace_sessions(self, merge_ids: list[str], slots: dict[int, int]) -> dict[int, int | None]:
        """Write the days that the last of ``merge_ids`` changes to their other slots, and return these."""
        spark = self.spark
        if not _exists(spark, f"{self.hits_path}/_SUCCESS"):
            return {}
        hits = spark.read.schema("client string, ts timestamp, uri string, merge_id string, day int").parquet(self.hits_path)
        first_new = hits.where(F.col("merge_id") == merge_ids[-1]).groupBy("client").agg(F.min("ts").alias("_first"))
        live = {day: slot for day, slot in slots.items() if slot is not None}
        stored = self._current(live)
        cuts = self._cuts(stored, first_new).checkpoint()
        earliest = cuts.agg(F.min("_cut").alias("ts")).select("ts", _day("ts").alias("day")).first()
        if earliest["ts"] is None:
            return {}
        # The earliest cut leaves out whole days before the clients' own cuts are looked up.
        merged = spark.createDataFrame([(m,) for m in merge_ids], "merge_id string")
        from_cut = (hits.where(F.col("day") >= earliest["day"]).join(F.broadcast(merged), "merge_id", "left_semi")
                        .join(cuts, "client").where(F.col("ts") >= F.col("_cut")))
        fresh = self._sessionize(from_cut.select("client", "ts", "uri")).withColumn("day", _day("session_start")).checkpoint()
        recent = stored.where(F.col("day") >= earliest["day"]).join(cuts, "client", "left")
        is_old = F.coalesce(F.col("session_start") >= F.col("_cut"), F.lit(False))
        old = recent.where(is_old).select(fresh.columns)
        differing = (fresh.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1)))
                          .groupBy(fresh.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0"))
        days = [r["day"] for r in differing.select("day").distinct().collect()]
        to_first = [day for day in days if live.get(day) == 1]
        content = (recent.where(~is_old).select(fresh.columns).unionByName(fresh).where(F.col("day").isin(days))
                         .withColumn("slot", F.when(F.col("day").isin(to_first), 0).otherwise(1 if live else 0)))
        content = content.checkpoint()
        (content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "slot").parquet(self.sessions_path))
        written = {r["day"]: r["slot"] for r in content.select("day", "slot").distinct().collect()}
        return {day: written.get(day) for day in days}

    def _finish(self, merge: Row) -> None:
        self.spark.createDataFrame([merge], MERGES).coalesce(1).write.mode("append").parquet(self.merges_path)

    def missing(self, lo: int, hi: int) -> list[tuple[int, int]]:
        """The parts of the range ``[lo, hi)`` of arrival time that no merge has covered yet."""
        parts = []
        for start, end in sorted((r["lo"], r["hi"]) for m in self._merges() for r in m["received"]):
            if start > lo:
                parts.append((lo, min(start, hi)))
            lo = max(lo, end)
            if lo >= hi:
                break
        return [(a, b) for a, b in [*parts, (lo, hi)] if a < b]

    def sessions(self) -> DataFrame:
        """The session table as of the last finished merge."""
        slots = {day: slot for m in self._merges() for day, slot in m["slots"].items()}
        return self._current({day: slot for day, slot in slots.items() if slot is not None}).drop("day")

    def exists(self) -> bool:
        return _exists(self.spark, f"{self.merges_path}/_SUCCESS")


def received_at_batches(page_hits: DataFrame, hours: int = 6) -> list[tuple]:
    """Consecutive ``[lo, hi)`` ranges of ``received_at`` covering the table, ``hours`` wide.

    Returns one tuple per non-empty range; their number is bounded by the time
    span, not by the data volume.
    """
    width = hours * 3_600_000_000
    t = F.unix_micros("received_at")
    starts = (page_hits.select((t - F.pmod(t, F.lit(width))).alias("lo")).distinct().orderBy("lo").collect())
    return [(r["lo"], r["lo"] + width) for r in starts]


def merge_received(store: SessionStore, page_hits: DataFrame, lo: int, hi: int) -> None:
    """Merge the hits that arrived in ``[lo, hi)``, except in parts of that range merged before.

    Merge a range once it has passed: hits added to it afterwards are not looked for.
    """
    from clickstream.sources.tables import hits_from_table
    parts = store.missing(lo, hi)
    if parts:
        t = F.unix_micros("received_at")
        within = F.lit(False)
        for start, end in parts:
            within = within | ((t >= start) & (t < end))
        store.merge(hits_from_table(page_hits.where(within)), f"received-{parts[0][0]}-{parts[-1][1]}", parts)


def merge_by_received_at(store: SessionStore, page_hits: DataFrame, hours: int = 6) -> None:
    """Merge ``page_hits`` into ``store`` in ``received_at`` order, one range per batch."""
    for lo, hi in received_at_batches(page_hits, hours):
        merge_received(store, page_hits, lo, hi)
