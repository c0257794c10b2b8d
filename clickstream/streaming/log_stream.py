"""Streaming and incremental ingestion of the balancer log.

Both keep three outputs under one folder, each partitioned by the batch that
wrote it:

* ``hits/`` -- kept lines: ``log_file, line_no, client, ts, uri``;
* ``quarantine/`` -- rejected lines with their reason;
* ``minutes/`` -- per batch, kept lines per ``(minute, client)``, from which
  requests and distinct clients per minute are read.

A batch writes its own partitions with dynamic overwrite, so a batch that is
run again (after a failure, or on restart) replaces what it wrote before
instead of adding to it.  Positions already written by another batch are
skipped, so a file that arrives twice adds nothing.  Only positions of the
files present in a batch are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.functions.logline import parse_lines
from clickstream.operators.load import MINUTE_US, utc_floor
from clickstream.operators.metrics import global_rank
from clickstream.plans.session_store import _exists
from clickstream.runtime import ensure_checkpoint_dir, written_once
from clickstream.sources.logs import spread_positions

LINE_COLUMNS = ["log_file", "line_no", "line"]

POSITION_SCHEMA = "log_file string, line_no int, batch_id string"
QUARANTINE_SCHEMA = "log_file string, line_no int, line string, reject_reason string, batch_id string"
MINUTE_SCHEMA = "minute timestamp, client string, n bigint, batch_id string"
REGISTRY_SCHEMA = "delivery_id bigint, log_file string, ingested boolean, batch_id string"


def _write_batch(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def registered_batch() -> Column:
    """The partition that a registry row's delivery was stored in; old registries gave each delivery its own."""
    return F.coalesce("batch_id", F.concat(F.lit("delivery-"), F.col("delivery_id").cast("string")))


class LineStore:
    """Kept and rejected log lines, written batch by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        ensure_checkpoint_dir(spark)

    def _part(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _has_files(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self._part(name)).schema
            return True
        except Exception:
            return False

    def _seen_positions(self, files: DataFrame, batch_id: str) -> DataFrame | None:
        parts = []
        for name in ("hits", "quarantine"):
            if _exists(self.spark, self._part(name)):
                stored = self.spark.read.schema(POSITION_SCHEMA).parquet(self._part(name))
                parts.append(stored.where(F.col("batch_id") != batch_id).select("log_file", "line_no"))
        if not parts:
            return None
        seen = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return seen.join(files, "log_file", "left_semi")

    def merge(self, lines: DataFrame, batch_id: str) -> None:
        """Parse and store lines ``log_file, line_no, line`` as batch ``batch_id``.

        Positions that other batches have stored are skipped.
        """
        batch_id = str(batch_id)
        batch = lines.select(*LINE_COLUMNS).dropDuplicates(["log_file", "line_no"]).checkpoint()
        seen = self._seen_positions(batch.select("log_file").distinct(), batch_id)
        if seen is not None:
            batch = batch.join(seen, ["log_file", "line_no"], "left_anti")
        for name, rows in self._outputs(parse_lines(batch).checkpoint()).items():
            _write_batch(rows.withColumn("batch_id", F.lit(batch_id)), self._part(name))

    def registry(self) -> DataFrame:
        """Deliveries processed so far: ``delivery_id, log_file, ingested, batch_id``."""
        if not _exists(self.spark, self._part("registry")):
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self._part("registry"))

    def next_batch(self) -> str:
        """Name of the batch after those in the registry; a batch that was stopped gives its name to the next."""
        return f"batch-{self.registry().where('ingested').select(registered_batch()).distinct().count()}"

    def merge_deliveries(self, lines: DataFrame) -> None:
        """Parse and store lines ``log_file, line_no, line, delivery_id`` as the next batch.

        The caller hands in each file from one delivery only, so stored positions need
        no lookup.  The batch's partitions are replaced whole, with all that a stopped
        batch may have left there.  Lines are parsed where they are read, and only
        rejected ones are kept as text.
        """
        parsed = parse_lines(spread_positions(lines.select(*LINE_COLUMNS, "delivery_id")))
        slim = parsed.select("log_file", "line_no", "client", "ts", "uri", "delivery_id", "reject_reason",
                             F.when(F.col("reject_reason").isNotNull(), F.col("line")).alias("line"))
        batch_id = self.next_batch()
        for name, rows in self._outputs(written_once(slim.dropDuplicates(["log_file", "line_no"]), "parsed-lines"),
                                        ("delivery_id",)).items():
            rows.write.mode("overwrite").parquet(f"{self._part(name)}/batch_id={batch_id}")

    def _outputs(self, parsed: DataFrame, extra_cols: tuple[str, ...] = ()) -> dict[str, DataFrame]:
        kept = parsed.where(F.col("reject_reason").isNull())
        return {
            "hits": kept.select("log_file", "line_no", "client", "ts", "uri", *extra_cols),
            "quarantine": parsed.where(F.col("reject_reason").isNotNull()).select("log_file", "line_no", "line", "reject_reason"),
            "minutes": kept.groupBy(utc_floor(F.col("ts"), MINUTE_US).alias("minute"), "client").agg(F.count(F.lit(1)).alias("n")),
        }

    def hits(self, batches: DataFrame | None = None) -> DataFrame:
        schema = "log_file string, line_no int, client string, ts timestamp, uri string"
        probe = self.spark.read.parquet(self._part("hits")) if self._has_files("hits") else None
        if probe is not None and "delivery_id" in probe.columns:
            schema += ", delivery_id bigint"
        df = self.spark.read.schema(schema + ", batch_id string").parquet(self._part("hits"))
        if batches is not None:
            df = df.join(batches, "batch_id", "left_semi")
        return df.drop("batch_id")

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self._part("quarantine")).drop("batch_id")

    def requests_per_minute(self) -> DataFrame:
        """Requests and distinct clients per minute over everything merged so far."""
        parts = self.spark.read.schema(MINUTE_SCHEMA).parquet(self._part("minutes"))
        return parts.groupBy("minute").agg(F.sum("n").cast("bigint").alias("requests"),
                                           F.count_distinct("client").alias("clients"))


def stream_log_lines(spark: SparkSession, source: str, schema, store_path: str, checkpoint_location: str,
                     max_files_per_trigger: int | None = None) -> LineStore:
    """Run a file stream of line tables (Parquet, ``log_file, line_no, line``) into a :class:`LineStore`.

    Uses the ``availableNow`` trigger: processes what has landed, in as many
    micro-batches as ``max_files_per_trigger`` asks for, then stops.  Running it
    again with the same checkpoint location picks up only new files.
    """
    store = LineStore(spark, store_path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).select(*LINE_COLUMNS)
    query = (stream.writeStream
                   .foreachBatch(lambda df, epoch: store.merge(df, f"epoch-{epoch}"))
                   .option("checkpointLocation", checkpoint_location)
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def ingest_deliveries(spark: SparkSession, manifest: DataFrame, lines: DataFrame, store_path: str,
                      batch_size: int | None = None) -> LineStore:
    """Ingest log files in the order of their deliveries (``delivered_at``, then ``delivery_id``).

    All deliveries that the store's registry doesn't name are taken in one batch, so the
    lines are read once however many there are.  ``batch_size`` cuts them into batches of
    so many deliveries, each with a read of its own, so that less is done again after a stop.

    The registry (``registry/``) is written after a batch's data and names the partitions
    that count, so :func:`committed_hits` never shows a batch half written.  After a stop,
    deliveries that are not in the registry are done again, however the batches are cut
    then and whatever has arrived meanwhile.  A file already ingested from an earlier
    delivery is skipped; hits carry the delivery that they came from.
    """
    store = LineStore(spark, store_path)
    done = store.registry()
    order = ["delivered_at", "delivery_id"]
    pending = manifest.select("delivery_id", "log_file", "delivered_at").join(done, "delivery_id", "left_anti")
    first = (pending.join(done, "log_file", "left_anti").groupBy("log_file")
                    .agg(F.min(F.struct(*order))["delivery_id"].alias("_first")))
    planned = pending.join(first, "log_file", "left").select(
        "delivery_id", "log_file", "delivered_at", F.equal_null("delivery_id", "_first").alias("ingested"))
    if batch_size is None:
        planned = planned.withColumn("_batch", F.lit(0))
    else:
        planned = global_rank(planned, [F.col(c) for c in order]).withColumn("_batch", F.expr(f"(rank - 1) div {int(batch_size)}"))
    planned = written_once(planned, "pending-deliveries")
    batches = planned.agg(F.max("_batch")).first()[0]
    for number in range(0 if batches is None else batches + 1):
        batch = planned.where(F.col("_batch") == number)
        files = batch.where("ingested").select("log_file", "delivery_id").distinct()
        batch_id = store.next_batch()
        if not files.isEmpty():
            store.merge_deliveries(lines.join(F.broadcast(files), "log_file"))
        (batch.select("delivery_id", "log_file", "ingested", F.lit(batch_id).alias("batch_id"))
              .coalesce(1).write.mode("append").parquet(f"{store.path}/registry"))
    return store


def committed_hits(spark: SparkSession, store: LineStore) -> DataFrame:
    """Hits of the batches that the registry names."""
    return store.hits(store.registry().where("ingested").select(registered_batch().alias("batch_id")).distinct())
