"""Telling crawlers from people by the user agents that clients send."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstream.operators.load import HOUR_US, utc_floor
from clickstream.operators.metrics import ratio
from clickstream.operators.sessions import session_starts
from clickstream.reference_sql import PARSED_LINES

#: Words in a user agent that give a crawler away.
CRAWLER_WORDS = ("bot", "crawler", "spider")


def names_crawler(user_agent: Column, words: Iterable[str] = CRAWLER_WORDS) -> Column:
    """Whether a user agent contains one of ``words``, ASCII letter case ignored; false for none."""
    return F.coalesce(user_agent.rlike("(?i)" + "|".join(map(re.escape, words))), F.lit(False))


def crawler_traffic_share(hits: DataFrame, window_s: int = 900, words: Iterable[str] = CRAWLER_WORDS) -> DataFrame:
    """Per UTC hour, requests and sessions and how many of each come from crawlers.

    ``hits`` has ``client, ts, user_agent``.  A client that names a crawler in any hit is one in
    all of them.  The label is therefore spread over a client's hours, of which there are few,
    and not over its hits.
    """
    def hourly(rows: DataFrame, ts: str, **figures: Column) -> DataFrame:
        return rows.groupBy("client", utc_floor(F.col(ts), HOUR_US).alias("hour")).agg(*(c.alias(n) for n, c in figures.items()))

    one, none = F.count(F.lit(1)), F.lit(0).cast("bigint")
    requests = hourly(hits, "ts", requests=one, sessions=none, named=F.bool_or(names_crawler(F.col("user_agent"), words)))
    sessions = hourly(session_starts(hits, window_s), "session_start", requests=none, sessions=one, named=F.lit(False))
    crawler = F.bool_or("named").over(Window.partitionBy("client"))
    per_hour = requests.unionByName(sessions).withColumn("crawler", crawler).groupBy("hour").agg(
        F.sum("requests").alias("requests"), F.coalesce(F.sum(F.when(F.col("crawler"), F.col("requests"))), none).alias("crawler_requests"),
        F.sum("sessions").alias("sessions"), F.coalesce(F.sum(F.when(F.col("crawler"), F.col("sessions"))), none).alias("crawler_sessions"))
    return per_hour.select("hour", "requests", "crawler_requests", ratio(F.col("crawler_requests"), F.col("requests")).alias("request_share"),
                           "sessions", "crawler_sessions", ratio(F.col("crawler_sessions"), F.col("sessions")).alias("session_share"))


CRAWLER_TRAFFIC_SHARE_SQL = "WITH RECURSIVE" + PARSED_LINES + """
, hits AS (
  SELECT p.client, p.ts, epoch_us(p.ts) AS t,
         len(string_split(p.line, '"')) >= 5 AND regexp_matches(lower(string_split(p.line, '"')[4]), 'bot|crawler|spider') AS named
  FROM parsed p WHERE p.reject_reason IS NULL
), crawlers AS (SELECT DISTINCT client FROM hits WHERE named
), starts(client, s) AS (
  SELECT client, min(t) FROM hits GROUP BY client
  UNION ALL
  SELECT a.client, min(h.t) FROM starts a JOIN hits h ON h.client = a.client AND h.t > a.s + 900000000
  GROUP BY a.client
), begun AS (
  SELECT date_trunc('hour', timezone('UTC', make_timestamp(s))) AS hour, count(*)::BIGINT AS sessions,
         count(*) FILTER (WHERE client IN (SELECT client FROM crawlers))::BIGINT AS crawler_sessions
  FROM starts GROUP BY 1
), asked AS (
  SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS requests,
         count(*) FILTER (WHERE client IN (SELECT client FROM crawlers))::BIGINT AS crawler_requests
  FROM hits GROUP BY 1
)
SELECT a.hour, requests, crawler_requests, crawler_requests / requests::DOUBLE AS request_share, coalesce(sessions, 0)::BIGINT AS sessions,
       coalesce(crawler_sessions, 0)::BIGINT AS crawler_sessions, crawler_sessions / sessions::DOUBLE AS session_share
FROM asked a LEFT JOIN begun b ON a.hour = b.hour"""
