"""Per-key running aggregates over time that stay balanced under key skew.

Sessionization needs, for every hit, a value carried forward along its
client's timeline: the previous hit's time, the start of the current island,
the start of the current session.  ``Window.partitionBy(client)`` would give
that in one step, but it puts a client's whole history in one task, and a
single crawler can send a tenth of all traffic.

Here the timeline is cut into fixed time chunks.  The window runs per
``(client, chunk)``, so a hot client spreads over as many tasks as it has
chunks, and each task holds at most one chunk of one client.  What a chunk
needs from the chunks before it is a single value per ``(client, chunk)``:
the chunk's own maximum, carried forward by a second window over the small
per-chunk table (one row per client and chunk).  The carry is joined back on
``(client, chunk)``, the key the rows are already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

#: Default chunk length: one hour of event time.
DEFAULT_CHUNK_US = 3_600_000_000
#: Chunk length for hot clients: one minute of event time.
FINE_CHUNK_US = 60_000_000


class Chunking:
    """How a timeline is cut: ``chunk_us`` for most clients, ``fine_us`` for hot ones.

    ``hot`` lists the clients whose traffic is large enough that one coarse
    chunk would be a heavy task.  The list is bounded by the row count divided
    by the threshold that selected it (see :func:`hot_keys`), so it is shipped
    with the plan as a hash set.
    """

    def __init__(self, chunk_us: int = DEFAULT_CHUNK_US, fine_us: int = FINE_CHUNK_US,
                 hot: list[str] | None = None):
        self.chunk_us = chunk_us
        self.fine_us = fine_us
        self.hot = list(hot or [])

    def length(self, key: str = "client") -> Column:
        if not self.hot:
            return F.lit(self.chunk_us).cast("bigint")
        return F.when(F.col(key).isin(self.hot), F.lit(self.fine_us)).otherwise(F.lit(self.chunk_us)).cast("bigint")


def hot_keys(df: DataFrame, key: str, min_rows: int) -> list:
    """Keys with more than ``min_rows`` rows (at most ``rows / min_rows`` of them)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > min_rows)
    return [r[key] for r in counts.select(key).collect()]


def as_chunking(chunk: int | Chunking) -> Chunking:
    return chunk if isinstance(chunk, Chunking) else Chunking(chunk)


def with_chunk(df: DataFrame, t: str, chunk_us: int | Chunking, key: str = "client") -> DataFrame:
    """Add the chunk number of time column ``t`` (bigint microseconds), once.

    A client always uses one chunk length, so its chunk numbers order its
    timeline; chunk numbers of different clients are never compared.
    """
    if CHUNK in df.columns:
        return df
    c = as_chunking(chunk_us).length(key)
    return df.withColumn(CHUNK, ((F.col(t) - F.pmod(F.col(t), c)) / c).cast("bigint"))


def carry_max(df: DataFrame, keys: list[str], t: str, order: list[Column], value: Column,
              out: str, *, strict: bool, chunk_us: int | Chunking = DEFAULT_CHUNK_US,
              descending: bool = False, how: str = "max") -> DataFrame:
    """Append ``out``: the max of ``value`` over earlier rows of the same key.

    "Earlier" follows ``order`` inside a chunk and chunk order across chunks;
    with ``strict`` the row itself is excluded.  With ``descending`` the
    timeline is walked backwards (``order`` must then be descending too, and
    chunks are visited from the latest), which gives "the max over later rows".
    Nulls in ``value`` are ignored; the result is null when no row qualifies.
    ``how="min"`` takes the minimum instead (for example the nearest later row).
    """
    agg, pick = (F.max, F.greatest) if how == "max" else (F.min, F.least)
    df = with_chunk(df, t, chunk_us, keys[0])
    frame_end = -1 if strict else Window.currentRow
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    windowed = df.withColumn("_v", value).withColumn("_within", agg("_v").over(w))
    per_chunk = windowed.groupBy(*keys, CHUNK).agg(agg("_v").alias("_cmax"))
    chunk_order = F.col(CHUNK).desc() if descending else F.col(CHUNK).asc()
    cw = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, CHUNK, agg("_cmax").over(cw).alias("_carry")).where(F.col("_carry").isNotNull())
    joined = windowed.join(carry, on=[*keys, CHUNK], how="left")
    return joined.withColumn(out, pick("_within", "_carry")).drop("_v", "_within", "_carry")
