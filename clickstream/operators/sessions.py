"""Sessionization of hits: anchored sessions and inactivity (gap) sessions.

**Anchored sessions** (the default everywhere in this package).  Per client,
the earliest hit opens a session whose ``session_start`` is its time.  The
session takes every hit with ``ts <= session_start + W`` (bound included);
the first later hit opens the next session, however soon it follows the
previous hit.  Equal times share a session.  So hits at 0, 600, 1200 and
1800 s with W = 900 s form two sessions, and no session lasts longer than W.

**Gap sessions**.  A hit starts a new session when it comes more than W after
the client's previous hit; durations are unbounded.  The same four hits form
one gap session.

How anchored sessions are computed, without putting a client in one task:

1. Work on the distinct ``(client, t)`` times (``t`` in microseconds).
2. Cut each client's timeline into *islands* at gaps longer than W
   (:func:`gap_islands`).  A gap longer than W always starts an anchored
   session too, so islands are independent.  This uses the chunked carry of
   :mod:`clickstream.operators.carry`, so a hot client is spread by time.
3. Islands that are small (at most ``max_fold_rows`` times and a span of at
   most ``max_fold_sessions`` windows) are collected into one sorted array
   each and folded with ``aggregate``, recording a start whenever a time
   exceeds the last start plus W; each time then takes the latest start
   before it, in a window over its island.
4. Larger islands -- a crawler that never pauses -- go through exact pointer
   doubling: ``next(t)`` is the first time after ``t + W`` (a backwards
   chunked carry), and the chain of starts from the island's first time is
   expanded by repeated squaring of ``next``, ``ceil(log2(sessions))`` rounds
   of joins on the unique key ``(client, t)``, each round checkpointed.  Each
   time then takes the latest start before it with a forward chunked carry.
5. The per-time session starts are joined back onto the hits on
   ``(client, t)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.operators.carry import DEFAULT_CHUNK_US, Chunking, carry_max, hot_keys
from clickstream.runtime import ensure_checkpoint_dir

US = 1_000_000

#: Islands with more distinct times than this are not collected into an array.
DEFAULT_MAX_FOLD_ROWS = 200_000
#: Islands spanning more windows than this are not folded (the fold appends to
#: an array once per session, so its cost grows with the square of sessions).
DEFAULT_MAX_FOLD_SESSIONS = 2_048
#: Largest number of big islands whose keys are broadcast to route rows.
BROADCAST_ISLAND_KEYS = 500_000
#: Clients with more distinct times than this get one-minute chunks.
DEFAULT_HOT_ROWS = 2_000_000


def chunking_for(times: DataFrame, chunk_s: int = 3600, fine_chunk_s: int = 60,
                 hot_rows: int = DEFAULT_HOT_ROWS) -> Chunking:
    """Chunk lengths for a timeline: fine chunks for clients with more than ``hot_rows`` times.

    One small aggregate finds those clients; there are at most
    ``rows / hot_rows`` of them.  ``hot_rows=None`` skips the search.
    """
    hot = [] if hot_rows is None else hot_keys(times, "client", hot_rows)
    return Chunking(chunk_s * US, fine_chunk_s * US, hot)


def window_micros(window_s: int) -> int:
    """Validate a session window in whole seconds and return microseconds."""
    if isinstance(window_s, bool) or not isinstance(window_s, int):
        raise TypeError(f"window must be a whole number of seconds, got {window_s!r}")
    if window_s < 0:
        raise ValueError(f"window must be at least 0 seconds, got {window_s}")
    return window_s * US


def with_micros(hits: DataFrame, ts: str = "ts") -> DataFrame:
    return hits.withColumn("_t", F.unix_micros(F.col(ts)))


def distinct_times(hits: DataFrame, client: str = "client", ts: str = "ts") -> DataFrame:
    """Distinct ``(client, t)`` pairs, ``t`` in microseconds (partial aggregation first)."""
    return hits.select(F.col(client).alias("client"), F.unix_micros(F.col(ts)).alias("t")).distinct()


def with_previous(times: DataFrame, chunk_us: int | Chunking = DEFAULT_CHUNK_US) -> DataFrame:
    """Distinct times ``client, t`` with the client's time before each, whatever the gap."""
    return carry_max(times.select("client", "t"), ["client"], "t", [F.col("t")], F.col("t"), "_prev",
                     strict=True, chunk_us=chunk_us)


def gap_islands(times: DataFrame, gap_us: int, chunk_us: int | Chunking = DEFAULT_CHUNK_US) -> DataFrame:
    """Label distinct times with the start of their island.

    Input ``client, t`` (distinct).  Output ``client, t, island_start``: an
    island starts at a client's first time and at every time more than
    ``gap_us`` after the previous one.  These islands are exactly the gap
    sessions.  Both carries run on the narrow table, so the two branches of
    each carry read one shared shuffle.  Times that :func:`with_previous` has been
    through need only the second carry.
    """
    prev = times if "_prev" in times.columns else with_previous(times, chunk_us)
    is_start = F.col("_prev").isNull() | ((F.col("t") - F.col("_prev")) > F.lit(gap_us))
    flagged = prev.select("client", "t", "_chunk", F.when(is_start, F.col("t")).alias("_start"))
    labelled = carry_max(flagged, ["client"], "t", [F.col("t")], F.col("_start"), "island_start",
                         strict=False, chunk_us=chunk_us)
    return labelled.select("client", "t", "island_start")


def assign_starts(rows: DataFrame, starts: DataFrame, chunk_us: int | Chunking = DEFAULT_CHUNK_US,
                  out: str = "session_start") -> DataFrame:
    """Give every ``(client, t)`` row the latest start at or before ``t``.

    ``rows`` is narrow ``client, t``; ``starts`` is ``client, start``
    (microseconds), each start equal to some row's time.  Returns
    ``client, t, out``.
    """
    marks = starts.select("client", F.col("start").alias("t"), F.lit(True).alias("_mark"))
    mixed = rows.select("client", "t", F.lit(False).alias("_mark")).unionByName(marks)
    labelled = carry_max(mixed, ["client"], "t", [F.col("t"), F.col("_mark").desc()],
                         F.when(F.col("_mark"), F.col("t")), out, strict=False, chunk_us=chunk_us)
    return labelled.where(~F.col("_mark")).select("client", "t", out)


def _fold_sessions(islands: DataFrame, window_us: int) -> DataFrame:
    """``client, t, session_start`` for small islands, folding each island's sorted times.

    The fold walks the island once and records a start whenever a time
    exceeds the last start plus W.  Times and starts are then exploded side by
    side and every time takes the latest start before it, with a window over
    the island -- the rows are already partitioned by island, so no shuffle.
    """
    arrays = islands.groupBy("client", "island_start").agg(F.sort_array(F.collect_list("t")).alias("_ts"))
    w = F.lit(window_us)

    def step(acc, x):
        return F.when(x > acc["last"] + w,
                      F.struct(x.alias("last"), F.array_append(acc["starts"], x).alias("starts"))
                      ).otherwise(acc)

    init = F.struct(F.col("island_start").alias("last"), F.array(F.col("island_start")).alias("starts"))
    starts = F.aggregate("_ts", init, step, lambda acc: acc["starts"])
    tagged = F.concat(F.transform("_ts", lambda x: F.struct(x.alias("t"), F.lit(False).alias("mark"))),
                      F.transform(starts, lambda x: F.struct(x.alias("t"), F.lit(True).alias("mark"))))
    rows = arrays.select("client", "island_start", F.inline(tagged))
    win = (Window.partitionBy("client", "island_start").orderBy(F.col("t"), F.col("mark").desc())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    labelled = rows.withColumn("session_start", F.max(F.when(F.col("mark"), F.col("t"))).over(win))
    return labelled.where(~F.col("mark")).select("client", "t", "session_start")


def _next_times(rows: DataFrame, window_us: int, chunk_us: int | Chunking) -> DataFrame:
    """For each ``(client, t, last_t)``, the first time after ``t + W`` up to ``last_t``."""
    hits = rows.select("client", "t", F.lit(False).alias("_probe"), F.lit(None).cast("bigint").alias("_origin"),
                       F.lit(None).cast("bigint").alias("_last"))
    probes = rows.select("client", (F.col("t") + F.lit(window_us)).alias("t"), F.lit(True).alias("_probe"),
                         F.col("t").alias("_origin"), F.col("last_t").alias("_last"))
    mixed = hits.unionByName(probes)
    # Walk backwards in time; at equal times the probe comes first, so a time
    # equal to t + W is not "after" it.
    found = carry_max(mixed, ["client"], "t", [F.col("t").desc(), F.col("_probe").desc()],
                      F.when(~F.col("_probe"), -F.col("t")), "_neg_next",
                      strict=False, chunk_us=chunk_us, descending=True)
    nxt = -F.col("_neg_next")
    return (found.where(F.col("_probe"))
                 .select("client", F.col("_origin").alias("t"),
                         F.when(nxt <= F.col("_last"), nxt).alias("nxt"))
                 .where(F.col("nxt").isNotNull()))


def _doubling_starts(big_rows: DataFrame, roots: DataFrame, window_us: int, rounds: int,
                     chunk_us: int | Chunking) -> DataFrame:
    """Session starts of big islands by pointer doubling from each island's first time."""
    spark = big_rows.sparkSession
    ensure_checkpoint_dir(spark)
    jump = _next_times(big_rows, window_us, chunk_us).checkpoint()
    reached = roots.select("client", F.col("island_start").alias("t")).checkpoint()
    for k in range(rounds):
        step = reached.join(jump, ["client", "t"]).select("client", F.col("nxt").alias("t"))
        reached = reached.unionByName(step).checkpoint()
        if k + 1 < rounds:
            second = jump.select("client", F.col("t").alias("nxt"), F.col("nxt").alias("_nxt2"))
            jump = jump.join(second, ["client", "nxt"]).select("client", "t", F.col("_nxt2").alias("nxt")).checkpoint()
    return reached.select("client", F.col("t").alias("start"))


def anchored_session_times(times: DataFrame, window_us: int, *, chunk_us: int | Chunking = DEFAULT_CHUNK_US,
                           max_fold_rows: int = DEFAULT_MAX_FOLD_ROWS,
                           max_fold_sessions: int = DEFAULT_MAX_FOLD_SESSIONS) -> DataFrame:
    """``client, t, session_start`` (microseconds) for distinct times ``client, t``.

    The islands table is checkpointed: it feeds one small job that sizes the
    islands (how many are too big to fold, and how many sessions the biggest
    can hold) and then both sessionizing paths.  With a window of 0, every time is a session.
    """
    if window_us == 0:
        return times.select("client", "t", F.col("t").alias("session_start"))
    ensure_checkpoint_dir(times.sparkSession)
    islands = gap_islands(times, window_us, chunk_us).checkpoint()
    stats = islands.groupBy("client", "island_start").agg(F.count(F.lit(1)).alias("n"), F.max("t").alias("last_t"))
    span = F.col("last_t") - F.col("island_start")
    big = stats.where((F.col("n") > max_fold_rows) | (span > F.lit(max_fold_sessions * window_us).cast("bigint")))
    summary = big.agg(F.count(F.lit(1)).alias("islands"), F.max(span).alias("span")).first()
    n_big = summary["islands"]
    if n_big == 0:
        return _fold_sessions(islands, window_us)
    keys = big.select("client", "island_start", "last_t")
    if n_big <= BROADCAST_ISLAND_KEYS:
        keys = F.broadcast(keys)
    small = islands.join(keys.select("client", "island_start"), ["client", "island_start"], "left_anti")
    big_rows = islands.join(keys, ["client", "island_start"]).select("client", "t", "last_t")
    max_sessions = summary["span"] // window_us + 1
    rounds = max(1, math.ceil(math.log2(max_sessions)))
    starts = _doubling_starts(big_rows, keys, window_us, rounds, chunk_us)
    big_labelled = assign_starts(big_rows.select("client", "t"), starts, chunk_us)
    return _fold_sessions(small, window_us).unionByName(big_labelled)


def anchored_sessions(hits: DataFrame, window_s: int = 900, *, chunk_s: int = 3600,
                      max_fold_rows: int = DEFAULT_MAX_FOLD_ROWS,
                      max_fold_sessions: int = DEFAULT_MAX_FOLD_SESSIONS,
                      fine_chunk_s: int = 60, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Label every hit with its anchored ``session_start`` (a timestamp).

    ``hits`` must have ``client`` and ``ts``; all its columns are kept.  Rows
    with a null client or time are not hits and must be removed first.
    Results do not depend on row order, partitioning or the tuning knobs.
    """
    return _attach(hits, _session_times(hits, window_s, chunk_s, fine_chunk_s, hot_rows, max_fold_rows, max_fold_sessions))


def anchored_sessions_by_window(hits: DataFrame, windows: Iterable[int]) -> Iterator[tuple[int, DataFrame]]:
    """Each window with the hits labelled as by :func:`anchored_sessions`.

    The distinct times, the hot clients and the gaps are the same for all windows and are found once.
    """
    ensure_checkpoint_dir(hits.sparkSession)
    times = distinct_times(hits).checkpoint()
    chunking = chunking_for(times)
    times = with_previous(times, chunking).checkpoint()
    for window_s in windows:
        yield window_s, _attach(hits, anchored_session_times(times, window_micros(window_s), chunk_us=chunking))


def session_starts(hits: DataFrame, window_s: int = 900) -> DataFrame:
    """``client, session_start`` of every anchored session, for figures that need no hits."""
    starts = _session_times(hits, window_s).select("client", "session_start").distinct()
    return starts.select("client", F.timestamp_micros("session_start").alias("session_start"))


def _session_times(hits: DataFrame, window_s: int, chunk_s: int = 3600, fine_chunk_s: int = 60, hot_rows: int = DEFAULT_HOT_ROWS,
                   max_fold_rows: int = DEFAULT_MAX_FOLD_ROWS, max_fold_sessions: int = DEFAULT_MAX_FOLD_SESSIONS) -> DataFrame:
    """``client, t, session_start`` (microseconds) for the distinct times of ``hits``."""
    window_us = window_micros(window_s)
    ensure_checkpoint_dir(hits.sparkSession)
    # Written once, because several jobs read the times.  Nothing is cached: Spark would
    # reuse a cached plan for the same folder after new files have landed there.
    times = distinct_times(hits).checkpoint()
    chunking = chunking_for(times, chunk_s, fine_chunk_s, hot_rows)
    return anchored_session_times(times, window_us, chunk_us=chunking,
                                  max_fold_rows=max_fold_rows, max_fold_sessions=max_fold_sessions)


def _attach(hits: DataFrame, labelled: DataFrame) -> DataFrame:
    """Join per-time session starts back onto the hits."""
    joined = with_micros(hits).join(labelled.withColumnRenamed("t", "_t"), ["client", "_t"])
    return joined.select(*hits.columns, F.timestamp_micros("session_start").alias("session_start"))


def gap_sessions(hits: DataFrame, gap_s: int = 900, *, chunk_s: int = 3600, fine_chunk_s: int = 60,
                 hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Label every hit with its inactivity-gap ``session_start`` (a timestamp)."""
    gap_us = window_micros(gap_s)
    times = distinct_times(hits)
    islands = gap_islands(times, gap_us, chunking_for(times, chunk_s, fine_chunk_s, hot_rows))
    return _attach(hits, islands.withColumnRenamed("island_start", "session_start"))
