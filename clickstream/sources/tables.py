"""Readers for the project's tables and adapters that turn them into hits.

A *hits* DataFrame has the columns ``client string, ts timestamp, uri string``
(more columns may follow).  Every operator in :mod:`clickstream.operators`
takes hits, so any table of timestamped events can be sessionized once it is
mapped to those three columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ACCESS_LOG = "lb_access_log"
LOG_MANIFEST = "lb_log_files"
PAGE_HITS = "page_hits"
EVENTS = "events"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def hits_from_table(df: DataFrame, client: str = "client", ts: str = "ts", uri: str = "uri") -> DataFrame:
    """Rows with client, time and URL all present, renamed to the hits layout.

    Every remaining row is one hit; repeated rows each count.  Values are used
    exactly as stored (no trimming or case folding).
    """
    return (df.where(F.col(client).isNotNull() & F.col(ts).isNotNull() & F.col(uri).isNotNull())
              .select(F.col(client).cast("string").alias("client"),
                      F.col(ts).alias("ts"),
                      F.col(uri).cast("string").alias("uri")))


def page_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGE_HITS)


def page_hit_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported application hits as a hits DataFrame."""
    return hits_from_table(page_hits(spark, tables_dir))


def ntz_as_utc(col: Column) -> Column:
    """Read a ``timestamp_ntz`` wall-clock value as a UTC instant.

    Built from the calendar date and the time of day, so the session time zone
    (and its daylight-saving gaps) cannot shift the result.
    """
    micros = (F.unix_date(col.cast("date")).cast("bigint") * F.lit(86_400_000_000)
              + (F.hour(col) * 3600 + F.minute(col) * 60).cast("bigint") * F.lit(1_000_000)
              + (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("bigint"))
    return F.timestamp_micros(micros)


def event_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared ``events`` table as hits: users are clients, event types are URLs."""
    ev = read_table(spark, tables_dir, EVENTS)
    return (ev.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull())
              .select(F.col("user_id").cast("string").alias("client"),
                      ntz_as_utc(F.col("ts")).alias("ts"),
                      F.col("event_type").alias("uri")))
