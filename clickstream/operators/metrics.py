"""Per-session facts and the traffic metrics built from them.

All metrics start from sessionized hits (``client, ts, uri, session_start``)
and reduce them with Spark's built-in aggregates, so every step has a
map-side partial aggregation and no group is ever collected whole:

* :func:`session_facts` -- one row per session: end, hit count, duration,
  once-only URLs (URLs hit exactly once in the session, the "unique URLs" of
  the original report) and distinct URLs.
* The report figures: hits per session, once-only URLs per session,
  seconds per hit (total duration of multi-hit sessions divided by their
  *hits*), and the per-client mean duration of multi-hit sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstream.runtime import ensure_checkpoint_dir

US = 1_000_000

FACT_COLUMNS = ["client", "session_start", "session_end", "hit_count", "duration_us",
                "once_only_urls", "distinct_urls"]


def session_facts(sessioned: DataFrame) -> DataFrame:
    """One row per session of sessionized hits.

    Columns: ``client, session_start, session_end, hit_count, duration_us,
    once_only_urls, distinct_urls``.  URLs compare exactly.  Two aggregations:
    per ``(session, uri)`` and then per session, each with partial
    aggregation, so a session with millions of hits is pre-reduced on the map
    side instead of landing whole in one task.
    """
    per_uri = (sessioned.groupBy("client", "session_start", "uri")
                        .agg(F.count(F.lit(1)).alias("_n"), F.max("ts").alias("_last")))
    facts = per_uri.groupBy("client", "session_start").agg(
        F.max("_last").alias("session_end"),
        F.sum("_n").cast("bigint").alias("hit_count"),
        F.count_if(F.col("_n") == 1).cast("bigint").alias("once_only_urls"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_urls"),
    )
    return facts.select("client", "session_start", "session_end", "hit_count",
                        (F.unix_micros("session_end") - F.unix_micros("session_start")).alias("duration_us"),
                        "once_only_urls", "distinct_urls")


def session_sizes(sessioned: DataFrame) -> DataFrame:
    """One row per session with ``session_end, hit_count, duration_us`` only.

    For figures that need no URL counts: one aggregation instead of two.
    """
    sizes = sessioned.groupBy("client", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).cast("bigint").alias("hit_count"))
    return sizes.select("client", "session_start", "session_end", "hit_count",
                        (F.unix_micros("session_end") - F.unix_micros("session_start")).alias("duration_us"))


def hit_counts(facts: DataFrame) -> DataFrame:
    return facts.select("client", "session_start", "hit_count")


def durations(facts: DataFrame) -> DataFrame:
    """Sessions of two or more hits with their duration (ties give 0 and stay)."""
    return facts.where(F.col("hit_count") >= 2).select("client", "session_start", "hit_count", "duration_us")


def once_only_urls(facts: DataFrame) -> DataFrame:
    return facts.select("client", "session_start", "once_only_urls")


def distinct_urls(facts: DataFrame) -> DataFrame:
    return facts.select("client", "session_start", "distinct_urls")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def unique_url_summary(facts: DataFrame) -> DataFrame:
    """Site-wide once-only URLs, all sessions, and their ratio (one row)."""
    agg = facts.agg(F.coalesce(F.sum("once_only_urls"), F.lit(0)).cast("bigint").alias("once_only_urls"),
                    F.count(F.lit(1)).cast("bigint").alias("sessions"))
    return agg.select("once_only_urls", "sessions",
                      ratio(F.col("once_only_urls"), F.col("sessions")).alias("avg_unique_per_session"))


def avg_session_time(facts: DataFrame) -> DataFrame:
    """Total duration of multi-hit sessions over their total hits, in seconds (one row)."""
    multi = facts.where(F.col("hit_count") >= 2)
    agg = multi.agg(F.count(F.lit(1)).cast("bigint").alias("multi_hit_sessions"),
                    F.coalesce(F.sum("hit_count"), F.lit(0)).cast("bigint").alias("hits"),
                    F.coalesce(F.sum("duration_us"), F.lit(0)).cast("bigint").alias("total_duration_us"))
    return agg.select("*", (ratio(F.col("total_duration_us"), F.col("hits")) / US).alias("seconds_per_hit"))


def mean_session_duration(facts: DataFrame) -> DataFrame:
    """Mean duration per multi-hit session, in seconds (one row)."""
    multi = facts.where(F.col("hit_count") >= 2)
    agg = multi.agg(F.count(F.lit(1)).cast("bigint").alias("multi_hit_sessions"),
                    F.sum("duration_us").alias("_total"))
    return agg.select("multi_hit_sessions",
                      (ratio(F.col("_total"), F.col("multi_hit_sessions")) / US).alias("mean_duration_s"))


def distinct_url_summary(facts: DataFrame) -> DataFrame:
    agg = facts.agg(F.coalesce(F.sum("distinct_urls"), F.lit(0)).cast("bigint").alias("distinct_urls"),
                    F.count(F.lit(1)).cast("bigint").alias("sessions"))
    return agg.select("distinct_urls", "sessions",
                      ratio(F.col("distinct_urls"), F.col("sessions")).alias("avg_distinct_per_session"))


def client_engagement(facts: DataFrame) -> DataFrame:
    """Per client, count, total and mean duration of their multi-hit sessions."""
    multi = facts.where(F.col("hit_count") >= 2)
    agg = multi.groupBy("client").agg(F.count(F.lit(1)).cast("bigint").alias("session_count"),
                                      F.sum("duration_us").cast("bigint").alias("total_duration_us"))
    return agg.select("client", "session_count", "total_duration_us",
                      (ratio(F.col("total_duration_us"), F.col("session_count")) / US).alias("avg_duration_s"))


def exact_mean(total: str, count: str) -> Column:
    """``total / count`` as a wide decimal, for ordering ratios of integers exactly.

    Two different ratios of 64-bit integers with counts below a billion differ
    by far more than the 19 decimal places kept, so the order is that of the
    rationals, and equal ratios tie.
    """
    return F.col(total).cast("decimal(20,0)") / F.col(count).cast("decimal(20,0)")


def global_rank(df: DataFrame, order: list[Column], out: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` without moving them into one partition.

    The sort range-partitions the rows; each row's rank is the number of rows
    in the partitions before its own plus its position inside the partition.
    The per-partition counts are one row per partition, so broadcasting them
    is bounded by the partition count.  The sorted rows are checkpointed: a sort
    samples its range bounds anew each time it runs, and rows and counts must
    come from the same partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid"),
                                       F.monotonically_increasing_id().alias("_mid")).checkpoint()
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    return (ranked.withColumn(out, F.col("_offset") + local + 1)
                  .drop("_pid", "_mid", "_offset"))


def engaged_clients_ranked(engagement: DataFrame) -> DataFrame:
    """All engaged clients, longest mean first; ties by client in byte order."""
    order = [exact_mean("total_duration_us", "session_count").desc(), F.col("client").asc()]
    ranked = global_rank(engagement, order)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "client", "session_count", "total_duration_us",
                         "avg_duration_s")


def numbered_hit_counts(facts: DataFrame) -> DataFrame:
    """Hits of every session with ``row_no``, counting from one by client (byte order) and session start."""
    rows = global_rank(hit_counts(facts), [F.col("client").asc(), F.col("session_start").asc()], "row_no")
    return rows.select(F.col("row_no").cast("bigint").alias("row_no"), "client", "session_start", "hit_count")


def first_hit_counts(facts: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of :func:`numbered_hit_counts`, without sorting the rest."""
    rows = top_rows(hit_counts(facts), [F.col("client").asc(), F.col("session_start").asc()], n, "row_no")
    return rows.select(F.col("row_no").cast("bigint").alias("row_no"), "client", "session_start", "hit_count")


def top_rows(df: DataFrame, order: list[Column], n: int, out: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ranks 1..n (a distributed top-k)."""
    if n < 0:
        raise ValueError(f"n must be at least 0, got {n}")
    top = df.orderBy(*order).limit(n)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_engaged(engagement: DataFrame, n: int = 20) -> DataFrame:
    order = [exact_mean("total_duration_us", "session_count").desc(), F.col("client").asc()]
    return top_rows(engagement, order, n).select("rank", "client", "avg_duration_s")


def longest_session_per_client(facts: DataFrame) -> DataFrame:
    """Per client, the longest multi-hit session and the earliest start among ties."""
    multi = facts.where(F.col("hit_count") >= 2)
    best = multi.groupBy("client").agg(
        F.max_by(F.col("session_start"), F.struct(F.col("duration_us"), -F.unix_micros("session_start"))).alias("longest_session_start"),
        F.max("duration_us").alias("max_duration_us"))
    return best.select("client", "max_duration_us", "longest_session_start")


def longest_sessions_ranked(longest: DataFrame, n: int = 20) -> DataFrame:
    order = [F.col("max_duration_us").desc(), F.col("client").asc()]
    top = top_rows(longest, order, n)
    return top.select("rank", "client", (F.col("max_duration_us") / US).alias("max_duration_s"))


def client_session_profile(facts: DataFrame) -> DataFrame:
    """One row per client combining hit, session, URL and duration figures."""
    per_client = facts.groupBy("client").agg(
        F.sum("hit_count").cast("bigint").alias("hits"),
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count_if(F.col("hit_count") >= 2).cast("bigint").alias("multi_hit_sessions"),
        F.sum("once_only_urls").cast("bigint").alias("once_only_urls"),
        F.min("session_start").alias("first_ts"),
        F.max("session_end").alias("last_ts"),
        F.max(F.when(F.col("hit_count") >= 2, F.col("duration_us"))).alias("max_duration_us"),
        F.sum(F.when(F.col("hit_count") >= 2, F.col("duration_us"))).alias("_total"),
    )
    return per_client.select("client", "hits", "sessions", "multi_hit_sessions", "once_only_urls",
                             "first_ts", "last_ts", "max_duration_us",
                             (ratio(F.col("_total"), F.col("multi_hit_sessions")) / US).alias("avg_duration_s"))
