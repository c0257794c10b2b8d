"""Which pages are visited in the same session: frequent pairs, the basis of "also viewed" suggestions."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.reference_sql import ANCHORED_APP_SESSIONS
from clickstream.runtime import written_once


def pages_visited_together(sessioned: DataFrame, min_share: str = "0.001") -> DataFrame:
    """Pairs of URLs that at least ``min_share`` of all sessions hold, and how far that is above chance.

    Columns: ``uri_a, uri_b, sessions_together, sessions_a, sessions_b, lift``.  URLs compare
    exactly, and ``uri_a`` is the smaller one in byte order.  ``min_share`` is a decimal number
    as text, so that the bound itself counts whatever the number of sessions.

    A pair can't be in more sessions than either page, so rare pages are dropped before any are
    paired.  Sessions left with the same pages are counted once with their number.
    """
    visits = written_once(sessioned.select("client", "session_start", "uri").distinct(), "visits")
    sessions = visits.select("client", "session_start").distinct().count()
    least = max(1, math.ceil(Fraction(min_share) * sessions))
    frequent = visits.groupBy("uri").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= least)
    # Each of these pages takes at least min_share of all sessions, so there are at most
    # (pages of an average session) / min_share of them, however much traffic there is.
    pages = written_once(frequent.select("uri", "held", F.row_number().over(Window.orderBy("uri")).alias("page")), "frequent-pages")

    baskets = (visits.join(F.broadcast(pages.select("uri", "page")), "uri").groupBy("client", "session_start")
               .agg(F.sort_array(F.collect_list("page")).alias("pages")).where(F.size("pages") > 1))
    alike = baskets.groupBy("pages").agg(F.count(F.lit(1)).alias("sessions"))
    firsts = alike.select("sessions", "pages", F.posexplode("pages").alias("at", "a"))
    pairs = (firsts.select("sessions", "a", F.explode(F.slice("pages", F.col("at") + 2, F.size("pages"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("sessions").alias("sessions_together")).where(F.col("sessions_together") >= least))

    named = pairs
    for side in ("a", "b"):
        named = named.join(F.broadcast(pages.select(F.col("page").alias(side), F.col("uri").alias(f"uri_{side}"),
                                                    F.col("held").alias(f"sessions_{side}"))), side)
    lift = F.col("sessions_together") * F.lit(float(sessions)) / (F.col("sessions_a").cast("double") * F.col("sessions_b"))
    return named.select("uri_a", "uri_b", "sessions_together", "sessions_a", "sessions_b", lift.alias("lift"))


PAGES_VISITED_TOGETHER_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
, visits AS (SELECT DISTINCT client, s, uri FROM sessioned
), held AS (SELECT uri, count(*) AS n FROM visits GROUP BY uri
), pairs AS (
  SELECT a.uri AS uri_a, b.uri AS uri_b, count(*) AS n
  FROM visits a JOIN visits b ON a.client = b.client AND a.s = b.s AND a.uri < b.uri GROUP BY ALL
), total AS (SELECT count(*) AS n FROM (SELECT DISTINCT client, s FROM visits))
SELECT uri_a, uri_b, p.n::BIGINT AS sessions_together, a.n::BIGINT AS sessions_a, b.n::BIGINT AS sessions_b,
       p.n * t.n::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN held a ON a.uri = uri_a JOIN held b ON b.uri = uri_b CROSS JOIN total t
WHERE 1000 * p.n >= t.n"""
