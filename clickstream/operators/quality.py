"""Data-quality checks on the delivered log, its manifest and the exported hits.

These explain what the traffic figures rest on: how many lines were rejected
and why, which files arrived short or late, which lines were written twice,
which exported hits were redelivered or cannot be sessionized, and which
clients and URLs hide behind several spellings.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickstream.functions.logline import KEPT, REJECT_REASONS
from clickstream.operators.load import HOUR_US, utc_floor

OUTCOMES = (KEPT,) + REJECT_REASONS
LATE_DELIVERY_S = 3600
LATE_HIT_S = 300


def reject_reason_counts(parsed: DataFrame) -> DataFrame:
    """Lines per outcome (kept or a reject reason), all five outcomes present."""
    spark = parsed.sparkSession
    counts = parsed.groupBy(F.coalesce("reject_reason", F.lit(KEPT)).alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"))
    outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return (F.broadcast(outcomes).join(counts, "outcome", "left")
             .select("outcome", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def file_completeness(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per log file in either table: deliveries, reported and present lines, status."""
    earliest_key = F.struct("delivered_at", "delivery_id")
    deliveries = manifest.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.min_by("line_count", F.when(F.col("line_count").isNotNull(), earliest_key)).alias("reported_lines"))
    present = lines.groupBy("log_file").agg(F.count_distinct("line_no").alias("lines_present"))
    joined = deliveries.join(present, "log_file", "full")
    deliveries_n = F.coalesce("deliveries", F.lit(0)).cast("bigint")
    present_n = F.coalesce("lines_present", F.lit(0)).cast("bigint")
    status = (F.when(deliveries_n == 0, "no_manifest").when(present_n == 0, "no_lines")
               .when(F.col("reported_lines").isNull(), "unreported")
               .when(present_n < F.col("reported_lines"), "short")
               .when(present_n > F.col("reported_lines"), "over").otherwise("complete"))
    return joined.select("log_file", deliveries_n.alias("deliveries"), "first_delivered_at",
                         F.col("reported_lines").cast("int"), present_n.alias("lines_present"), status.alias("status"))


def late_lines(kept: DataFrame, manifest: DataFrame) -> DataFrame:
    """Kept lines whose time is before the start of the hour their file covers."""
    starts = manifest.groupBy("log_file").agg(F.min("interval_start").alias("interval_start"))
    joined = kept.join(starts, "log_file")
    lateness = F.unix_micros("interval_start") - F.unix_micros("ts")
    return (joined.where(F.col("ts") < F.col("interval_start"))
                  .select("log_file", "line_no", "ts", "interval_start", lateness.alias("lateness_us")))


def late_deliveries(manifest: DataFrame, limit_s: int = LATE_DELIVERY_S) -> DataFrame:
    """Deliveries landing more than ``limit_s`` after their interval, flagging redeliveries.

    The window is per log file, which has a handful of deliveries at most.
    """
    delay = (F.unix_micros("delivered_at") - F.unix_micros("interval_end")) / 1_000_000
    order = Window.partitionBy("log_file").orderBy("delivered_at", "delivery_id")
    ranked = manifest.select("delivery_id", "log_file", "interval_end", "delivered_at",
                             delay.alias("delay_s"), (F.row_number().over(order) > 1).alias("redelivery"))
    return ranked.where(F.col("delay_s") > limit_s)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts found at two or more distinct positions.

    Copies of a position (redelivered files) are allowed in the input.  Counted
    per ``(line, file)`` first, with map-side partial aggregation, then per
    line; a text repeated in every file has one row per file in the second step.
    """
    per_file = lines.groupBy("line", "log_file").agg(F.count_distinct("line_no").alias("_n"))
    agg = per_file.groupBy("line").agg(F.sum("_n").cast("bigint").alias("positions"),
                                       F.count(F.lit(1)).alias("files"))
    return agg.where(F.col("positions") >= 2)


def quarantine_reason(client: str = "client", ts: str = "ts", uri: str = "uri"):
    return (F.when(F.col(client).isNull(), "null_client").when(F.col(ts).isNull(), "null_ts")
             .when(F.col(uri).isNull(), "null_uri"))


def page_hit_quarantine(page_hits: DataFrame) -> DataFrame:
    """Exported hits missing a client, time or URL, with the first missing field."""
    reason = quarantine_reason()
    return page_hits.where(reason.isNotNull()).select("hit_id", "received_at", reason.alias("reason"))


def dedup_by_first_arrival(page_hits: DataFrame) -> DataFrame:
    """One row per ``hit_id``: the copy with the earliest ``received_at``.

    ``min_by`` aggregates partially on the map side, so a hit redelivered many
    times is reduced before the shuffle.
    """
    cols = [c for c in page_hits.columns if c != "hit_id"]
    first = page_hits.groupBy("hit_id").agg(
        F.min_by(F.struct(*cols), F.struct("received_at", *[c for c in cols if c != "received_at"])).alias("_row"))
    return first.select("hit_id", *[F.col("_row")[c].alias(c) for c in cols])


def lateness_profile(page_hits: DataFrame, late_s: int = LATE_HIT_S) -> DataFrame:
    """Per UTC hour of ``ts``: hits, hits arriving over ``late_s`` late, and the largest lateness."""
    rows = page_hits.where(F.col("ts").isNotNull())
    lateness_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return rows.groupBy(utc_floor(F.col("ts"), HOUR_US).alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(lateness_us > late_s * 1_000_000).cast("bigint").alias("late_hits"),
        (F.max(lateness_us) / 1_000_000).alias("max_lateness_s"))


def canonical_client(col):
    """Client without surrounding spaces and without a leading ``::ffff:`` (any case)."""
    return F.regexp_replace(F.trim(col), "^(?i)::ffff:", "")


@F.pandas_udf(StringType())
def nfc_lower(s: pd.Series) -> pd.Series:
    """Unicode NFC followed by full Unicode lower-casing."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).lower())


def spelling_variants(rows: DataFrame, column: str, canonical) -> DataFrame:
    """Canonical values reached from two or more distinct raw spellings.

    Raw values are counted first (partial aggregation), so the canonical form
    -- possibly a Python function -- runs once per distinct raw value, not per row.
    """
    raw = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    agg = raw.groupBy(canonical(F.col(column)).alias("canonical")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("bigint").alias("rows"))
    return agg.where(F.col("spellings") >= 2)
