"""Ready-to-run jobs over a folder of the project's tables.

Each function takes a session and the folder that holds ``lb_access_log``,
``lb_log_files``, ``page_hits`` (and ``events``) as Parquet, and returns a
DataFrame.  Jobs that write outputs take an ``out_dir``; without one they use
a fresh folder under the session's checkpoint folder.

Hits come from two sources:

* the balancer log: lines parsed by the four validity rules, each
  ``(log_file, line_no)`` position once;
* the application export ``page_hits``: rows with client, time and URL present.

Sessions are anchored sessions with W = 900 s unless a job says otherwise.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.operators import access as AC
from clickstream.operators import approx as A
from clickstream.operators import backend as BK
from clickstream.operators import baskets as B
from clickstream.operators import crawlers as CR
from clickstream.operators import forecast as FC
from clickstream.operators import load as L
from clickstream.operators import metrics as M
from clickstream.operators import pages as P
from clickstream.operators import quality as Q
from clickstream.operators.sessions import anchored_sessions, gap_sessions
from clickstream.plans import traffic as T
from clickstream.plans.session_store import ANCHORED, GAP, SessionStore, merge_by_received_at
from clickstream.runtime import scratch_path, written_once
from clickstream.streaming import log_stream as LS
from clickstream.streaming import session_stream as SS
from clickstream.sinks.writers import parquet_sink, read_text_report, write_parquet, write_text_reports
from clickstream.sources import logs
from clickstream.sources.tables import (ACCESS_LOG, LOG_MANIFEST, PAGE_HITS, event_hits, hits_from_table,
                                        page_hit_hits, page_hits, read_table, table_path)

WINDOW_S = 900


def _app_sessions(spark: SparkSession, tables_dir: str, window_s: int = WINDOW_S) -> DataFrame:
    return anchored_sessions(page_hit_hits(spark, tables_dir), window_s)


def _app_facts(spark: SparkSession, tables_dir: str, window_s: int = WINDOW_S) -> DataFrame:
    return M.session_facts(_app_sessions(spark, tables_dir, window_s))


def _app_sizes(spark: SparkSession, tables_dir: str, window_s: int = WINDOW_S) -> DataFrame:
    """Sessions with hit count, end and duration only (no URL-level aggregation)."""
    return M.session_sizes(_app_sessions(spark, tables_dir, window_s))


def _log_hits(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ("client", "ts", "uri")) -> DataFrame:
    return logs.log_hits(spark, tables_dir, columns)


# -- ingest -----------------------------------------------------------------

def log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored log lines, one row per position, text exactly as stored."""
    return logs.scanned_lines(spark, tables_dir)


def log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log_hits(spark, tables_dir)


def malformed_line_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_rejects(spark, tables_dir)


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.reject_reason_counts(logs.log_outcomes(spark, tables_dir))


def log_ingest_with_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write kept lines to ``out_dir/hits`` and rejected ones to ``out_dir/quarantine``.

    Each output parses the table where it is read and keeps one row per
    position after projecting its own columns, so only rejected rows carry the
    raw line through a shuffle.  The quarantine is returned as read back.
    """
    out = (out_dir or scratch_path(spark, "ingest")).rstrip("/")
    write_parquet(logs.log_hits(spark, tables_dir), f"{out}/hits")
    write_parquet(logs.log_rejects(spark, tables_dir), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def access_log_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid log line as one row of typed fields, written as Parquet by UTC date."""
    return AC.write_access_table(_log_hits(spark, tables_dir, AC.ACCESS_COLUMNS), out_dir or scratch_path(spark, "access-log"))


def shareable_hits_export(spark: SparkSession, tables_dir: str, key: str | bytes | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the log's hits for people who may see neither client addresses nor URL parameters.

    The same ``key`` gives a client the same visitor in every export.  Without one, a random
    key is used for this export and forgotten.
    """
    key = secrets.token_bytes(32) if key is None else key.encode() if isinstance(key, str) else key
    if not key:
        raise ValueError("an empty key would protect nothing")
    return parquet_sink(AC.shareable_hits(_log_hits(spark, tables_dir), key), out_dir or scratch_path(spark, "shareable-hits"))


# -- sessions and their metrics ---------------------------------------------

def sessionize(spark: SparkSession, tables_dir: str, window_s: int = WINDOW_S) -> DataFrame:
    return _app_sessions(spark, tables_dir, window_s).select("client", "ts", "uri", "session_start")


def session_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.hit_counts(_app_sizes(spark, tables_dir))


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.durations(_app_sizes(spark, tables_dir))


def session_unique_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.once_only_urls(_app_facts(spark, tables_dir))


def distinct_urls_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.distinct_urls(_app_facts(spark, tables_dir))


def unique_url_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.unique_url_summary(_app_facts(spark, tables_dir))


def distinct_url_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.distinct_url_summary(_app_facts(spark, tables_dir))


def avg_session_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.avg_session_time(_app_sizes(spark, tables_dir))


def mean_session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.mean_session_duration(_app_sizes(spark, tables_dir))


def client_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.client_engagement(_app_sizes(spark, tables_dir))


def engaged_clients_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.engaged_clients_ranked(M.client_engagement(_app_sizes(spark, tables_dir)))


def top_n(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return M.top_engaged(M.client_engagement(_app_sizes(spark, tables_dir)), n)


def longest_session_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.longest_session_per_client(_app_sizes(spark, tables_dir))


def longest_sessions_ranked(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return M.longest_sessions_ranked(M.longest_session_per_client(_app_sizes(spark, tables_dir)), n)


def client_session_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.client_session_profile(_app_facts(spark, tables_dir))


def session_hit_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session with its hits in time order.

    The array of a session is bounded by its span (at most W), not by the
    client's history.
    """
    sessioned = _app_sessions(spark, tables_dir)
    lists = sessioned.groupBy("client", "session_start").agg(
        F.sort_array(F.collect_list(F.struct("ts", "uri"))).alias("hits"))
    return lists.select("client", "session_start", F.size("hits").cast("bigint").alias("hit_count"), "hits")


def session_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-session fact table, written as Parquet partitioned by UTC start date."""
    out = out_dir or scratch_path(spark, "session-table")
    facts = _app_facts(spark, tables_dir)
    write_parquet(facts.withColumn("start_date", L.utc_date(F.col("session_start"))), out, ["start_date"])
    return spark.read.parquet(out).select(*M.FACT_COLUMNS)


def session_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.session_size_histogram(_app_sizes(spark, tables_dir))


def session_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.session_duration_histogram(M.durations(_app_sizes(spark, tables_dir)))


def concurrent_sessions_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.concurrent_sessions(_app_sizes(spark, tables_dir))


def hourly_session_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.hourly_session_starts(_app_sizes(spark, tables_dir))


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_duration_quantiles(M.durations(_app_sizes(spark, tables_dir)))


# -- clickstream graph --------------------------------------------------------

def session_entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.entry_pages(P.session_ends(_app_sessions(spark, tables_dir)))


def session_counts_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per session in a fixed, numbered order."""
    return M.numbered_hit_counts(_app_sizes(spark, tables_dir))


def first_session_counts(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of :func:`session_counts_listing`, without numbering the rest."""
    return M.first_hit_counts(_app_sizes(spark, tables_dir), n)


def session_conversion_funnel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per landing page, how many sessions go on to the cart and the checkout.

    The sessions behind the figures are written to ``out_dir``, one row each.
    """
    sessions = parquet_sink(P.session_funnel(_app_sessions(spark, tables_dir)), out_dir or scratch_path(spark, "funnel"))
    return P.funnel_by_entry(sessions)


def pages_visited_together(spark: SparkSession, tables_dir: str, min_share: str = "0.001") -> DataFrame:
    """Pairs of pages visited in the same session, and how much more often than by chance."""
    return B.pages_visited_together(_app_sessions(spark, tables_dir), min_share)


def session_exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.exit_pages(P.session_ends(_app_sessions(spark, tables_dir)))


def entry_page_bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.entry_bounce_rate(P.session_ends(_app_sessions(spark, tables_dir)))


def url_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.transitions(_app_sessions(spark, tables_dir))


def url_transition_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.pagerank(P.transitions(_app_sessions(spark, tables_dir)).checkpoint())


# -- reports ------------------------------------------------------------------

def traffic_report(spark: SparkSession, tables_dir: str, window_s: int = WINDOW_S,
                   out_dir: str | None = None) -> DataFrame:
    """The four traffic outputs from the stored balancer log."""
    hits = written_once(_log_hits(spark, tables_dir), "parsed-hits")
    return T.traffic_report(hits, window_s, out_dir or scratch_path(spark, "report"))


def traffic_report_from_hits(spark: SparkSession, tables_dir: str, window_s: int = WINDOW_S,
                             out_dir: str | None = None, client: str = "client", ts: str = "ts",
                             uri: str = "uri") -> DataFrame:
    """The four traffic outputs from ``page_hits``; column names are parameters."""
    hits = hits_from_table(page_hits(spark, tables_dir), client, ts, uri)
    return T.traffic_report(hits, window_s, out_dir or scratch_path(spark, "report"))


def deduplicated_traffic_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    hits = hits_from_table(Q.dedup_by_first_arrival(page_hits(spark, tables_dir)))
    return T.traffic_report(hits, WINDOW_S, out_dir)


def events_traffic_report(spark: SparkSession, tables_dir: str, window_s: int = 86_400) -> DataFrame:
    return T.events_summary(event_hits(spark, tables_dir), window_s)


def window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.window_sweep(page_hit_hits(spark, tables_dir))


def gap_sessions_hits(spark: SparkSession, tables_dir: str, gap_s: int = WINDOW_S) -> DataFrame:
    """Exported hits labelled with their inactivity-gap session."""
    return gap_sessions(page_hit_hits(spark, tables_dir), gap_s)


def gap_sessionize(spark: SparkSession, tables_dir: str, gap_s: int = WINDOW_S) -> DataFrame:
    return T.gap_facts(page_hit_hits(spark, tables_dir), gap_s)


def gap_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.gap_report(page_hit_hits(spark, tables_dir))


def parquet_sink_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-session hit counts to a folder and return them as read back."""
    out = out_dir or scratch_path(spark, "sink")
    return parquet_sink(M.hit_counts(_app_sizes(spark, tables_dir)), out)


def summary_report_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the UniqueUrl and AvgDuration reports and return them as read back."""
    out = out_dir or scratch_path(spark, "reports")
    lines = T.report_lines(T.summary_figures(_app_facts(spark, tables_dir)))
    write_text_reports(lines, out, ["UniqueUrl", "AvgDuration"])
    rows = [(name, line) for name in ("UniqueUrl", "AvgDuration") for line in read_text_report(spark, out, name)]
    return spark.createDataFrame(rows, "report string, line string")


# -- load and volume ------------------------------------------------------------

def requests_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.requests_per(_log_hits(spark, tables_dir, ("ts",)), L.SECOND_US, "second")


def requests_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.requests_per_minute(_log_hits(spark, tables_dir, ("ts", "client")))


def peak_load_minutes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return L.peak_minutes(L.requests_per_minute(_log_hits(spark, tables_dir, ("ts", "client"))), n)


def daily_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = _log_hits(spark, tables_dir)
    return L.daily_traffic(hits, M.session_facts(anchored_sessions(hits.select("client", "ts", "uri"), WINDOW_S)))


def url_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.url_hit_counts(_log_hits(spark, tables_dir, ("uri", "client")))


def top_urls(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return L.top_urls(L.url_hit_counts(_log_hits(spark, tables_dir, ("uri", "client"))), n)


def client_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.client_first_last_seen(_log_hits(spark, tables_dir, ("client", "ts")))


def crawler_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of requests and sessions per hour that comes from crawlers."""
    return CR.crawler_traffic_share(written_once(_log_hits(spark, tables_dir, ("client", "ts", "user_agent")), "agents"), WINDOW_S)


def hot_clients(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return L.hot_clients(_log_hits(spark, tables_dir, ("client",)), n)


def source_reconciliation_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.hourly_reconciliation(_log_hits(spark, tables_dir, ("ts",)), page_hit_hits(spark, tables_dir))


def approx_distinct_clients_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_clients_per_hour(_log_hits(spark, tables_dir, ("ts", "client")))


def approx_top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.heavy_hitter_urls(_log_hits(spark, tables_dir, ("uri",)))


# -- data quality -----------------------------------------------------------------

def log_file_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.file_completeness(read_table(spark, tables_dir, LOG_MANIFEST), read_table(spark, tables_dir, ACCESS_LOG))


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_lines(_log_hits(spark, tables_dir, ("ts",)), read_table(spark, tables_dir, LOG_MANIFEST))


def late_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_deliveries(read_table(spark, tables_dir, LOG_MANIFEST))


def repeated_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_lines(read_table(spark, tables_dir, ACCESS_LOG))


def page_hits_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write exported hits that cannot be sessionized to their own table and return it."""
    out = out_dir or scratch_path(spark, "quarantine")
    write_parquet(Q.page_hit_quarantine(page_hits(spark, tables_dir)), out)
    return spark.read.parquet(out)


def dedup_page_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.dedup_by_first_arrival(page_hits(spark, tables_dir))


def hit_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.lateness_profile(page_hits(spark, tables_dir))


def client_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.spelling_variants(page_hits(spark, tables_dir), "client", Q.canonical_client)


def uri_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.spelling_variants(page_hits(spark, tables_dir), "uri", Q.nfc_lower)


# -- incremental and streaming ---------------------------------------------------

def _stream_source(tables_dir: str, name: str) -> str:
    """A glob naming the table's files, which a file stream can follow."""
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


def incremental_log_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           batch_size: int | None = None) -> DataFrame:
    """Ingest log files as the manifest records their deliveries, each file once."""
    out = out_dir or scratch_path(spark, "incremental")
    manifest = read_table(spark, tables_dir, LOG_MANIFEST)
    store = LS.ingest_deliveries(spark, manifest, read_table(spark, tables_dir, ACCESS_LOG), out, batch_size)
    return LS.committed_hits(spark, store).select("log_file", "line_no", "client", "ts", "uri", "delivery_id")


def streaming_log_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = (out_dir or scratch_path(spark, "log-stream")).rstrip("/")
    schema = spark.read.parquet(table_path(tables_dir, ACCESS_LOG)).schema
    store = LS.stream_log_lines(spark, _stream_source(tables_dir, ACCESS_LOG), schema, f"{out}/store", f"{out}/checkpoint")
    return store.hits().select("log_file", "line_no", "client", "ts", "uri")


def streaming_requests_per_minute(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = (out_dir or scratch_path(spark, "minute-stream")).rstrip("/")
    schema = spark.read.parquet(table_path(tables_dir, ACCESS_LOG)).schema
    store = LS.stream_log_lines(spark, _stream_source(tables_dir, ACCESS_LOG), schema, f"{out}/store", f"{out}/checkpoint")
    return store.requests_per_minute()


def _stream_store(spark: SparkSession, tables_dir: str, rule: str, out_dir: str | None) -> SessionStore:
    out = (out_dir or scratch_path(spark, f"{rule}-session-stream")).rstrip("/")
    schema = spark.read.parquet(table_path(tables_dir, PAGE_HITS)).schema
    return SS.stream_sessions(spark, _stream_source(tables_dir, PAGE_HITS), schema, f"{out}/store",
                              f"{out}/checkpoint", WINDOW_S, rule)


def streaming_sessionize(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    store = _stream_store(spark, tables_dir, ANCHORED, out_dir)
    return store.sessions().select("client", "session_start", "session_end", "hit_count", "duration_us",
                                   "once_only_urls")


def streaming_gap_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    store = _stream_store(spark, tables_dir, GAP, out_dir)
    return store.sessions().select("client", "session_start", "session_end", "hit_count", "once_only_urls")


def session_table_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         batch_hours: int = 6) -> DataFrame:
    """Merge ``page_hits`` into a stored session table in ``received_at`` ranges."""
    store = SessionStore(spark, out_dir or scratch_path(spark, "session-upsert"), WINDOW_S, ANCHORED)
    merge_by_received_at(store, page_hits(spark, tables_dir), batch_hours)
    return store.sessions().select(*M.FACT_COLUMNS)


def streaming_sessions_with_watermark(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                      lateness_s: int = 3600) -> DataFrame:
    out = (out_dir or scratch_path(spark, "watermark-stream")).rstrip("/")
    schema = spark.read.parquet(table_path(tables_dir, PAGE_HITS)).schema
    return SS.run_watermarked(spark, _stream_source(tables_dir, PAGE_HITS), schema, f"{out}/sessions",
                              f"{out}/checkpoint", WINDOW_S, lateness_s)


# -- forecasts and models ---------------------------------------------------------

def load_forecast_next_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.forecast_next_minute(L.requests_per_minute(_log_hits(spark, tables_dir, ("ts", "client"))))


def session_duration_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, the predicted duration (s) of their next anchored session."""
    facts = _app_sizes(spark, tables_dir).withColumn("duration_s", F.col("duration_us") / 1e6)
    pred = FC.predict_next_session(facts, "duration_s")
    return pred.select("client", "sessions", "last_session_start", F.col("predicted").alias("predicted_duration_s"))


def once_only_urls_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, the predicted number of once-only URLs in their next anchored session."""
    pred = FC.predict_next_session(_app_facts(spark, tables_dir), "once_only_urls")
    return pred.select("client", "sessions", "last_session_start", F.col("predicted").alias("predicted_once_only_urls"))


def client_engagement_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour clusters of clients, from the application export and from the balancer log."""
    app = FC.client_features(_app_facts(spark, tables_dir)).withColumn("source", F.lit("page_hits"))
    log_hits = written_once(_log_hits(spark, tables_dir).select("client", "ts", "uri"), "parsed-hits")
    log = FC.client_features(M.session_facts(anchored_sessions(log_hits, WINDOW_S))).withColumn("source", F.lit("lb_access_log"))
    both = app.unionByName(log)
    clustered = FC.engagement_clusters(both)
    return clustered.select("source", "client", "hits", "sessions", "mean_duration_s", "once_only_per_session", "cluster")


# -- balancer status and latency ----------------------------------------------------

def status_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BK.status_code_counts(_log_hits(spark, tables_dir, ("ts", "lb_status", "backend_status")))


def backend_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BK.backend_latency_quantiles(_log_hits(spark, tables_dir, ("ts", "backend_s")))
