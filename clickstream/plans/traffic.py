"""The traffic report: the four outputs of the original job, and its variants.

From hits and a session window W the report produces

* ``SessionizedCounts`` -- hits per anchored session (Parquet);
* ``EngagedClients`` -- clients ranked by mean multi-hit session duration (Parquet);
* ``UniqueUrl`` -- once-only URLs per session, as a one-line text report;
* ``AvgDuration`` -- seconds per hit over multi-hit sessions, as a one-line text report;

and returns the headline figures as one row.  The log is scanned and
sessionized once: the per-session table is persisted for the four outputs and
released afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.functions.report import (AVG_DURATION_REPORT, UNIQUE_URL_REPORT, avg_duration_line,
                                          unique_url_line)
from clickstream.operators import metrics as M
from clickstream.operators.sessions import anchored_sessions, anchored_sessions_by_window, gap_sessions, window_micros
from clickstream.runtime import written_once
from clickstream.sinks.writers import write_parquet, write_text_reports
from clickstream.sources.logs import kept_hits, read_log_files

SUMMARY_COLUMNS = ["sessions", "once_only_urls", "avg_unique_per_session", "multi_hit_sessions",
                   "seconds_per_hit", "unique_url_line", "avg_duration_line"]

SESSIONIZED_COUNTS = "SessionizedCounts"
ENGAGED_CLIENTS = "EngagedClients"


def summary_figures(facts: DataFrame) -> DataFrame:
    """One row of headline figures from a per-session table."""
    multi = F.col("hit_count") >= 2
    agg = facts.agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.coalesce(F.sum("once_only_urls"), F.lit(0)).cast("bigint").alias("once_only_urls"),
        F.count_if(multi).cast("bigint").alias("multi_hit_sessions"),
        F.coalesce(F.sum(F.when(multi, F.col("hit_count"))), F.lit(0)).cast("bigint").alias("hits_in_multi_hit_sessions"),
        F.coalesce(F.sum(F.when(multi, F.col("duration_us"))), F.lit(0)).cast("bigint").alias("total_duration_us"),
        F.count_distinct(F.when(multi, F.col("client"))).cast("bigint").alias("engaged_clients"),
        F.coalesce(F.sum(F.when(multi, F.col("duration_us"))), F.lit(0)).alias("_multi_duration"),
    )
    return agg.select(
        "sessions", "once_only_urls",
        M.ratio(F.col("once_only_urls"), F.col("sessions")).alias("avg_unique_per_session"),
        "multi_hit_sessions", "hits_in_multi_hit_sessions", "total_duration_us",
        (M.ratio(F.col("total_duration_us"), F.col("hits_in_multi_hit_sessions")) / M.US).alias("seconds_per_hit"),
        (M.ratio(F.col("_multi_duration"), F.col("multi_hit_sessions")) / M.US).alias("mean_duration_s"),
        "engaged_clients")


def with_report_lines(summary: DataFrame) -> DataFrame:
    return summary.select(
        "*",
        unique_url_line(F.col("once_only_urls"), F.col("sessions"), F.col("avg_unique_per_session")).alias("unique_url_line"),
        avg_duration_line(F.col("multi_hit_sessions"), F.col("seconds_per_hit")).alias("avg_duration_line"))


def report_lines(summary: DataFrame) -> DataFrame:
    """The two text reports as ``report, line`` rows."""
    lined = summary if "unique_url_line" in summary.columns else with_report_lines(summary)
    return lined.select(F.explode(F.array(
        F.struct(F.lit(UNIQUE_URL_REPORT).alias("report"), F.col("unique_url_line").alias("line")),
        F.struct(F.lit(AVG_DURATION_REPORT).alias("report"), F.col("avg_duration_line").alias("line")))).alias("r")
    ).select("r.report", "r.line")


def traffic_report(hits: DataFrame, window_s: int = 900, out_dir: str | None = None) -> DataFrame:
    """Sessionize ``hits`` and produce the report; write the four outputs under ``out_dir``.

    Returns the headline row (``SUMMARY_COLUMNS``), computed from the same
    persisted per-session table as the written outputs.
    """
    window_micros(window_s)
    spark = hits.sparkSession
    facts = M.session_facts(anchored_sessions(hits, window_s)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = with_report_lines(summary_figures(facts))
        if out_dir is not None:
            base = out_dir.rstrip("/")
            write_parquet(M.hit_counts(facts), f"{base}/{SESSIONIZED_COUNTS}")
            write_parquet(M.engaged_clients_ranked(M.client_engagement(facts)), f"{base}/{ENGAGED_CLIENTS}")
        row = summary.first()
        result = spark.createDataFrame([row], summary.schema)
        if out_dir is not None:
            write_text_reports(report_lines(result), out_dir, [UNIQUE_URL_REPORT, AVG_DURATION_REPORT])
    finally:
        facts.unpersist()
    return result.select(*SUMMARY_COLUMNS)


def traffic_report_from_logs(spark: SparkSession, paths: str | Iterable[str], window_s: int = 900,
                             out_dir: str | None = None) -> DataFrame:
    """The report straight from delivered log files (plain or gzipped)."""
    window_micros(window_s)
    lines = read_log_files(spark, paths, numbered=False)
    return traffic_report(written_once(kept_hits(lines, "value"), "parsed-hits"), window_s, out_dir)


def events_summary(hits: DataFrame, window_s: int) -> DataFrame:
    facts = M.session_facts(anchored_sessions(hits, window_s))
    return summary_figures(facts).select("sessions", "once_only_urls", "avg_unique_per_session",
                                         "multi_hit_sessions", "hits_in_multi_hit_sessions",
                                         "total_duration_us", "seconds_per_hit", "engaged_clients")


def window_sweep(hits: DataFrame, windows: Iterable[int] = (0, 60, 300, 900, 1800, 3600, 21600, 86400)) -> DataFrame:
    """Headline figures for several windows, one row per window.

    The hits are persisted once, and what sessions of any window need is found once.
    """
    hits = hits.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    schema = None
    try:
        for w, sessioned in anchored_sessions_by_window(hits, windows):
            s = summary_figures(M.session_facts(sessioned))
            s = s.select(F.lit(w).cast("bigint").alias("window_s"), "sessions", "multi_hit_sessions",
                         "once_only_urls", "seconds_per_hit", "engaged_clients")
            schema = s.schema
            rows.append(s.first())
    finally:
        hits.unpersist()
    return hits.sparkSession.createDataFrame(rows, schema)


def gap_facts(hits: DataFrame, gap_s: int = 900) -> DataFrame:
    facts = M.session_facts(gap_sessions(hits, gap_s))
    return facts.select("client", "session_start", "session_end", "hit_count", "once_only_urls")


def gap_report(hits: DataFrame, gap_s: int = 900) -> DataFrame:
    facts = M.session_facts(gap_sessions(hits, gap_s))
    return summary_figures(facts).select("sessions", "once_only_urls", "avg_unique_per_session",
                                         "multi_hit_sessions", "seconds_per_hit", "mean_duration_s")
