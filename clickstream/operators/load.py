"""Load and volume figures: requests per second, minute, hour and day, busiest
minutes, concurrent sessions, per-URL and per-client counts.

Time buckets are computed from epoch microseconds, so they are UTC buckets
whatever the session time zone.  Every figure is a grouped aggregate with a
map-side partial step, so a hot client or URL does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.operators.metrics import ratio, top_rows

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def utc_floor(ts: Column, unit_us: int) -> Column:
    """Truncate a timestamp to a whole number of ``unit_us`` since the epoch (UTC)."""
    t = F.unix_micros(ts)
    return F.timestamp_micros(t - F.pmod(t, F.lit(unit_us)))


def utc_date(ts: Column) -> Column:
    t = F.unix_micros(ts)
    return F.date_from_unix_date(((t - F.pmod(t, F.lit(DAY_US))) / DAY_US).cast("int"))


def requests_per(hits: DataFrame, unit_us: int, name: str) -> DataFrame:
    return hits.groupBy(utc_floor(F.col("ts"), unit_us).alias(name)).agg(F.count(F.lit(1)).alias("requests"))


def requests_per_minute(hits: DataFrame) -> DataFrame:
    """Per UTC minute: requests and distinct clients (exact)."""
    return hits.groupBy(utc_floor(F.col("ts"), MINUTE_US).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client").alias("clients"))


def peak_minutes(per_minute: DataFrame, n: int = 10) -> DataFrame:
    top = top_rows(per_minute, [F.col("requests").desc(), F.col("minute").asc()], n)
    return top.select("rank", "minute", "requests")


def concurrent_sessions(facts: DataFrame) -> DataFrame:
    """Sessions open per UTC minute: ``start < m + 60 s`` and ``end >= m``.

    Each session is expanded to the minutes it touches -- at most W / 60 + 1 of
    them for anchored sessions -- and counted per minute.
    """
    s = F.unix_micros("session_start")
    e = F.unix_micros("session_end")
    first = s - F.pmod(s, F.lit(MINUTE_US))
    last = e - F.pmod(e, F.lit(MINUTE_US))
    minutes = facts.select(F.explode(F.sequence(first, last, F.lit(MINUTE_US))).alias("_m"))
    return minutes.groupBy(F.timestamp_micros("_m").alias("minute")).agg(F.count(F.lit(1)).alias("active_sessions"))


def hourly_session_starts(facts: DataFrame) -> DataFrame:
    return facts.groupBy(utc_floor(F.col("session_start"), HOUR_US).alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("hit_count") >= 2).cast("bigint").alias("multi_hit_sessions"),
        F.sum("hit_count").cast("bigint").alias("hits"))


def daily_traffic(hits: DataFrame, facts: DataFrame) -> DataFrame:
    """Per UTC day: hits, distinct clients, and sessions started that day."""
    per_day = hits.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("client").alias("clients"))
    starts = facts.groupBy(utc_date(F.col("session_start")).alias("day")).agg(F.count(F.lit(1)).alias("sessions"))
    joined = per_day.join(starts, "day", "full")
    return joined.select("day", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                         F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"),
                         F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))


def session_size_histogram(facts: DataFrame) -> DataFrame:
    return facts.groupBy("hit_count").agg(F.count(F.lit(1)).alias("sessions"))


def session_duration_histogram(durations: DataFrame, bucket_s: int = 60) -> DataFrame:
    d = F.col("duration_us")
    width = bucket_s * SECOND_US
    bucket = ((d - F.pmod(d, F.lit(width))) / SECOND_US).cast("bigint")
    return durations.groupBy(bucket.alias("bucket_start_s")).agg(F.count(F.lit(1)).alias("sessions"))


def url_hit_counts(hits: DataFrame) -> DataFrame:
    return hits.groupBy("uri").agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("client").alias("clients"))


def top_urls(url_counts: DataFrame, n: int = 20) -> DataFrame:
    top = top_rows(url_counts, [F.col("hits").desc(), F.col("uri").asc()], n)
    return top.select("rank", "uri", "hits")


def client_first_last_seen(hits: DataFrame) -> DataFrame:
    return hits.groupBy("client").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                      F.count(F.lit(1)).alias("hits"))


def hot_clients(hits: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest clients and their share of all hits."""
    per_client = hits.groupBy("client").agg(F.count(F.lit(1)).alias("hits"))
    total = hits.agg(F.count(F.lit(1)).alias("_total"))
    top = top_rows(per_client, [F.col("hits").desc(), F.col("client").asc()], n)
    return (top.crossJoin(F.broadcast(total))
               .select("rank", "client", "hits", ratio(F.col("hits"), F.col("_total")).alias("share")))


def hourly_reconciliation(log_hits: DataFrame, app_hits: DataFrame) -> DataFrame:
    """Per UTC hour, hits in the balancer log and in the application export."""
    log = log_hits.groupBy(utc_floor(F.col("ts"), HOUR_US).alias("hour")).agg(F.count(F.lit(1)).alias("log_hits"))
    app = app_hits.groupBy(utc_floor(F.col("ts"), HOUR_US).alias("hour")).agg(F.count(F.lit(1)).alias("app_hits"))
    joined = log.join(app, "hour", "full")
    return joined.select("hour", F.coalesce("log_hits", F.lit(0)).cast("bigint").alias("log_hits"),
                         F.coalesce("app_hits", F.lit(0)).cast("bigint").alias("app_hits"))
