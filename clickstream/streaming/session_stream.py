"""Streaming sessions of exported hits.

* :func:`stream_sessions` keeps exact sessions: every micro-batch is merged
  into a :class:`~clickstream.plans.session_store.SessionStore`, which
  re-sessionizes the clients the batch touches.  No hit is dropped, however
  late; after the stream the table equals the batch result, whatever the
  batch boundaries or restarts (a replayed epoch replaces its own rows).
* :func:`watermarked_sessions` bounds state instead: a Structured Streaming
  stateful operator keeps each client's hits until the event-time watermark has
  passed the end of their session, and only drops hits that arrive behind the
  watermark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from clickstream.plans.session_store import ANCHORED, SessionStore
from clickstream.sources.tables import hits_from_table

US = 1_000_000

WATERMARK_OUTPUT = "client string, session_start timestamp, session_end timestamp, hit_count bigint, once_only_urls bigint"
_CLOSED = "client string, start_us bigint, end_us bigint, hit_count bigint, once_only_urls bigint"
_STATE = "pending string"


def stream_sessions(spark: SparkSession, source: str, schema, store_path: str, checkpoint_location: str,
                    window_s: int = 900, rule: str = ANCHORED, max_files_per_trigger: int | None = None,
                    client: str = "client", ts: str = "ts", uri: str = "uri") -> SessionStore:
    """Run a file stream of exported hits (Parquet) into a session store."""
    store = SessionStore(spark, store_path, window_s, rule)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hits = hits_from_table(reader.parquet(source), client, ts, uri)
    query = (hits.writeStream
                 .foreachBatch(lambda df, epoch: store.merge(df, f"epoch-{epoch}"))
                 .option("checkpointLocation", checkpoint_location)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def _close_sessions(pending: dict[int, dict[str, int]], window_us: int, watermark_us: int) -> list[tuple]:
    """Take the sessions that can get no more hits out of ``pending`` (time -> hits per URL)."""
    closed = []
    times = sorted(pending)
    while times and times[0] + window_us < watermark_us:
        start = times[0]
        inside = [t for t in times if t <= start + window_us]
        urls: dict[str, int] = {}
        for t in inside:
            for uri, n in pending.pop(t).items():
                urls[uri] = urls.get(uri, 0) + n
        closed.append((start, inside[-1], sum(urls.values()), sum(n == 1 for n in urls.values())))
        times = times[len(inside):]
    return closed


def _advance(window_us: int):
    def fn(key, batches, state):
        stored = json.loads(state.get[0]) if state.exists else {}
        pending = {int(t): urls for t, urls in stored.items()}
        watermark_us = state.getCurrentWatermarkMs() * 1000
        if not state.hasTimedOut:
            for batch in batches:
                for t, uri in zip(batch["t"].tolist(), batch["uri"]):
                    if t >= watermark_us:
                        urls = pending.setdefault(t, {})
                        urls[uri] = urls.get(uri, 0) + 1
        closed = _close_sessions(pending, window_us, watermark_us)
        if pending:
            state.update((json.dumps(pending),))
            state.setTimeoutTimestamp((min(pending) + window_us) // 1000 + 1)
        elif state.exists:
            state.remove()
        if closed:
            yield pd.DataFrame([(key[0], *row) for row in closed],
                               columns=["client", "start_us", "end_us", "hit_count", "once_only_urls"])

    return fn


def watermarked_sessions(hits: DataFrame, window_s: int = 900, lateness_s: int = 3600) -> DataFrame:
    """Anchored sessions of a streaming hits DataFrame with state bounded by a watermark.

    Emits a session (append mode) once the watermark passes ``start + W``.  Per client,
    state is the hits after the last emitted session, counted per time and URL: at most
    ``lateness_s`` plus W seconds of them behind the latest time seen.  Only hits older
    than the watermark (``lateness_s`` behind the latest time seen) are dropped.  Sessions
    still open when the stream stops stay in its state and are emitted by a later run.
    """
    keyed = (hits.withWatermark("ts", f"{lateness_s} seconds")
             .select("client", "ts", "uri", F.unix_micros("ts").alias("t")))
    closed = keyed.groupBy("client").applyInPandasWithState(
        _advance(window_s * US), _CLOSED, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return closed.select("client", F.timestamp_micros("start_us").alias("session_start"),
                         F.timestamp_micros("end_us").alias("session_end"), "hit_count", "once_only_urls")


def run_watermarked(spark: SparkSession, source: str, schema, out_path: str, checkpoint_location: str,
                    window_s: int = 900, lateness_s: int = 3600,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run :func:`watermarked_sessions` over a file stream into Parquet and read the result."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sessions = watermarked_sessions(hits_from_table(reader.parquet(source)), window_s, lateness_s)
    query = (sessions.writeStream.format("parquet").option("path", out_path)
                     .option("checkpointLocation", checkpoint_location)
                     .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(WATERMARK_OUTPUT).parquet(out_path)
