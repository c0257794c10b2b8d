"""Clickstream views of sessions: landing and exit pages, moves between URLs,
and a PageRank of the move graph.

All of them start from sessionized hits (``client, ts, uri, session_start``).
URLs compare exactly; among hits with equal times, URLs are ordered by their
UTF-8 bytes (Spark's binary string order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.operators.carry import Chunking, carry_max, hot_keys
from clickstream.operators.sessions import DEFAULT_HOT_ROWS, US
from clickstream.operators.metrics import ratio

#: Damping factor of the PageRank random surfer.
DAMPING = 0.85
#: Largest node count for which the rank vector is broadcast each iteration
#: (about 100 bytes a node, so at most a few tens of megabytes).
BROADCAST_NODES = 250_000


def session_ends(sessioned: DataFrame) -> DataFrame:
    """Per session: entry URL, exit URL and hit count.

    The entry is the URL of the earliest hit, the exit that of the latest; ties
    in time go to the smallest URL.  One aggregation with partial aggregation.
    """
    t = F.unix_micros("ts")
    return sessioned.groupBy("client", "session_start").agg(
        F.min(F.struct(t.alias("t"), F.col("uri").alias("uri")))["uri"].alias("entry_uri"),
        F.min(F.struct((-t).alias("t"), F.col("uri").alias("uri")))["uri"].alias("exit_uri"),
        F.count(F.lit(1)).alias("hit_count"))


def entry_pages(ends: DataFrame) -> DataFrame:
    return ends.groupBy(F.col("entry_uri").alias("uri")).agg(F.count(F.lit(1)).alias("sessions"))


def exit_pages(ends: DataFrame) -> DataFrame:
    return ends.groupBy(F.col("exit_uri").alias("uri")).agg(F.count(F.lit(1)).alias("sessions"))


def session_funnel(sessioned: DataFrame, cart: str = "/shop/cart", checkout: str = "/shop/checkout") -> DataFrame:
    """Per session: ``client, session_start, entry_uri, reached_cart, reached_checkout``.

    A page counts as reached if any hit's URL equals its path once the query string,
    the fragment, trailing slashes and ASCII letter case are set aside.
    """
    path = F.translate(F.regexp_replace(F.regexp_extract("uri", r"^[^?#]*", 0), r"/+\z", ""),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return sessioned.groupBy("client", "session_start").agg(
        F.min(F.struct(F.unix_micros("ts").alias("t"), F.col("uri").alias("uri")))["uri"].alias("entry_uri"),
        F.bool_or(path == cart).alias("reached_cart"), F.bool_or(path == checkout).alias("reached_checkout"))


def funnel_by_entry(funnel: DataFrame) -> DataFrame:
    """Per landing page: sessions, and how many reached the cart, the checkout and both."""
    return funnel.groupBy(F.col("entry_uri").alias("uri")).agg(
        F.count("*").alias("sessions"), F.count_if("reached_cart").alias("cart_sessions"),
        F.count_if("reached_checkout").alias("checkout_sessions"),
        F.count_if(F.col("reached_cart") & F.col("reached_checkout")).alias("both_sessions"))


def entry_bounce_rate(ends: DataFrame) -> DataFrame:
    """Per landing page: sessions, single-hit sessions (bounces) and their share."""
    agg = ends.groupBy(F.col("entry_uri").alias("uri")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("hit_count") == 1).cast("bigint").alias("bounces"))
    return agg.select("uri", "sessions", "bounces", ratio(F.col("bounces"), F.col("sessions")).alias("bounce_rate"))


def transitions(sessioned: DataFrame, chunk_s: int = 3600, fine_chunk_s: int = 60,
                hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Moves between neighbouring hits of a session: ``from_uri, to_uri, transitions``.

    Hits are ordered by time and then URL.  Identical ``(time, uri)`` hits are
    counted first: ``n`` copies give ``n - 1`` moves to the same URL.  The
    move out of each distinct ``(time, uri)`` goes to the next one of the same
    client, found with a backwards chunked carry (no per-client or
    per-session window), and counts when that hit is in the same session.
    """
    keyed = (sessioned.select("client", F.unix_micros("ts").alias("t"), "uri",
                              F.unix_micros("session_start").alias("ss"))
                      .groupBy("client", "t", "uri", "ss").agg(F.count(F.lit(1)).alias("n")))
    repeats = keyed.where(F.col("n") > 1).select(F.col("uri").alias("from_uri"), F.col("uri").alias("to_uri"),
                                                 (F.col("n") - 1).alias("w"))
    narrow = keyed.select("client", "t", "uri", "ss")
    chunking = Chunking(chunk_s * US, fine_chunk_s * US, hot_keys(narrow, "client", hot_rows))
    nxt = carry_max(narrow, ["client"], "t", [F.col("t").desc(), F.col("uri").desc()],
                    F.struct("t", "uri", "ss"), "_next", strict=True, chunk_us=chunking,
                    descending=True, how="min")
    moves = (nxt.where(F.col("_next").isNotNull() & (F.col("_next")["ss"] == F.col("ss")))
                .select(F.col("uri").alias("from_uri"), F.col("_next")["uri"].alias("to_uri"), F.lit(1).cast("bigint").alias("w")))
    return (moves.unionByName(repeats).groupBy("from_uri", "to_uri")
                 .agg(F.sum("w").cast("bigint").alias("transitions")))


def pagerank(edges: DataFrame, *, damping: float = DAMPING, tol: float = 1e-8,
             max_iter: int = 400, check_every: int = 10) -> DataFrame:
    """Stationary PageRank of a weighted directed graph ``from_uri, to_uri, transitions``.

    ``pr(u) = (1 - d) / N + d * (sum_v pr(v) w(v, u) / out(v) + dangling / N)``,
    where ``dangling`` is the rank held by nodes without outgoing weight.

    Spreading the dangling rank uniformly, like the teleport, only rescales the
    solution: ``pr = x / sum(x)`` where ``x = (1 - d) / N + d * M x`` and ``M``
    has no columns for dangling nodes.  So each iteration is one
    sparse product: the edge table, partitioned by source and checkpointed,
    joins the rank vector (broadcast when the node count, checked first, is
    small enough) and sums per target.  Nodes are numbered first, so that
    iterations move numbers and not URLs, and each has an edge of weight zero
    to itself, so that the sums cover all nodes.  Every ``check_every`` iterations the
    lineage is cut with a checkpoint and the largest relative change is
    measured; iteration stops below ``tol``, and ``ArithmeticError`` is raised if
    ``max_iter`` iterations do not reach it.  The error left is at most about
    ``tol * d / (1 - d)`` relative.
    """
    out_w = edges.groupBy("from_uri").agg(F.sum("transitions").alias("_out"))
    nodes = (edges.select(F.col("from_uri").alias("uri")).unionByName(edges.select(F.col("to_uri").alias("uri")))
                  .distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint())
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("uri", F.lit(None).cast("double").alias("pagerank"))
    probs = (edges.join(out_w, "from_uri")
                  .join(nodes.select(F.col("uri").alias("from_uri"), F.col("node").alias("src")), "from_uri")
                  .join(nodes.select(F.col("uri").alias("to_uri"), F.col("node").alias("dst")), "to_uri")
                  .select("src", "dst", (F.col("transitions") / F.col("_out")).alias("p"))
                  .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))))
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probs = probs.repartition(partitions, "src").checkpoint()
    small = n_nodes <= BROADCAST_NODES
    teleport = (1.0 - damping) / n_nodes
    x = nodes.select("node", F.lit(1.0 / n_nodes).alias("x"))
    checked = x
    for i in range(1, max_iter + 1):
        side = F.broadcast(x) if small else x.hint("shuffle_hash")
        x = (probs.join(side.withColumnRenamed("node", "src"), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("x") * F.col("p")).alias("_in"))
                  .select("node", (F.lit(teleport) + F.lit(damping) * F.col("_in")).alias("x")))
        if i % check_every == 0 or i == max_iter:
            x = x.checkpoint()
            change = (x.join(checked.withColumnRenamed("x", "_old"), "node")
                       .agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x")).alias("d")).first()["d"])
            checked = x
            if change is not None and change < tol:
                break
    else:
        raise ArithmeticError(f"ranks still change by {change:g} after {max_iter} iterations; tolerance is {tol:g}")
    total = x.agg(F.sum("x").alias("_sum"))
    return (nodes.join(x, "node").crossJoin(F.broadcast(total))
                 .select("uri", (F.col("x") / F.col("_sum")).alias("pagerank")))
