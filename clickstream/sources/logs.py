"""Access-log sources: delivered log files and the stored line table.

Two shapes of input carry raw lines:

* log files as delivered (plain or gzipped text, any number of files or
  folders), read with Spark's text source -- one row per line;
* a line table ``(log_file, line_no, line)`` where a file that was delivered
  twice has its rows twice.  Positions ``(log_file, line_no)`` identify a line.

Both end up as ``log_file string, line_no int, value/line string``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstream.functions.logline import parse_lines
from clickstream.sources.tables import ACCESS_LOG, read_table


#: Lines of a file that share a join key while lines are numbered, as a power of two.
STRETCH_BITS = 16


def read_log_files(spark: SparkSession, paths: str | Iterable[str], root: str | None = None, numbered: bool = True) -> DataFrame:
    """Read delivered log files as text: ``log_file, line_no, value``, or ``log_file, value`` if not ``numbered``.

    ``paths`` may name files, folders or globs; ``.gz`` files are decompressed
    by Spark's codec support.  Lines are split on ``\\n`` only, so a ``\\r``
    before it stays in the value, and blank lines are rows.  ``line_no`` is the
    1-based position in the file, also when a large plain file is read as several splits.
    ``log_file`` is the file's path, relative to ``root`` when given.
    """
    if isinstance(paths, str):
        paths = [paths]
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(list(paths))
                  .select(F.col("_metadata.file_path").alias("_path"),
                          F.col("_metadata.file_block_start").alias("_block"),
                          F.monotonically_increasing_id().alias("_pos"),
                          "value"))
    name = F.col("_path")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        name = F.regexp_replace(name, "^(file:)?/*" + _regex_escape(prefix.lstrip("/")), "")
    if not numbered:
        return lines.select(name.alias("log_file"), "value")
    return _with_line_numbers(lines).select(name.alias("log_file"), "line_no", "value")


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` from the lines counted per stretch of a file split and the sum of the stretches before it.

    A task reads a split from its start to its end, so positions within a stretch follow each
    other.  Stretches have a bounded number of lines: no task holds a whole file, and only one
    row per stretch is sorted by file.
    """
    stretch = F.shiftright(F.col("_pos").bitwiseAND((1 << 33) - 1), STRETCH_BITS)
    placed = lines.withColumn("_stretch", stretch)
    key = ["_path", "_block", "_stretch"]
    earlier = Window.partitionBy("_path").orderBy("_block", "_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(*key).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .select(*key, (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    return placed.join(starts, key).withColumn("line_no", (F.col("_pos") + F.col("_shift")).cast("int"))


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored line table, each position once: ``log_file, line_no, line``.

    Rows equal in ``(log_file, line_no)`` are copies from a redelivered file,
    identical in every column, so ``distinct`` keeps one of each with a hash
    aggregate (map-side first, which drops most copies before the shuffle).
    The shuffle is keyed on whole rows, unique apart from those copies, so it
    cannot skew.
    """
    return spread_positions(read_table(spark, tables_dir, ACCESS_LOG).select("log_file", "line_no", "line")).distinct()


def scanned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line table as the text reader would give it: ``log_file, line_no, value``."""
    return log_lines(spark, tables_dir).select("log_file", "line_no", F.col("line").alias("value"))


def ingest(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse a line DataFrame: its columns plus ``client, ts, uri, reject_reason``."""
    return parse_lines(lines, line)


def kept_hits(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines that pass validation, as ``client, ts, uri``."""
    return parse_lines(lines, line).where(F.col("reject_reason").isNull()).select("client", "ts", "uri")


def rejected_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines that fail validation: ``log_file, line_no, line, reject_reason``."""
    parsed = parse_lines(lines, line)
    return (parsed.where(F.col("reject_reason").isNotNull())
                  .select("log_file", "line_no", F.col(line).alias("line"), "reject_reason"))


def spread_positions(df: DataFrame) -> DataFrame:
    """Hash-partition rows by position when the scan is too narrow for the cluster.

    A small table is one file and one task; parsing is CPU work, so the rows are
    spread over the default parallelism first.  The partitioning is by
    ``(log_file, line_no)``, so a later per-position ``distinct`` needs no second
    shuffle.  Scans that are already wide enough are left as they are.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, "log_file", "line_no")
    return df


def parsed_table_lines(spark: SparkSession, tables_dir: str, more: Iterable[str] = ()) -> DataFrame:
    """Every stored row parsed, copies included: ``log_file, line_no, line, client, ts, uri, reject_reason``.

    ``more`` names further fields of the access log.
    """
    raw = read_table(spark, tables_dir, ACCESS_LOG).select("log_file", "line_no", "line")
    return parse_lines(spread_positions(raw), more=more)


def log_hits(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ("client", "ts", "uri")) -> DataFrame:
    """Kept lines of the stored log, each position once: ``log_file, line_no`` and ``columns``.

    Rows are parsed where they are read and projected to the columns the
    caller needs before ``distinct`` drops the copies of redelivered files, so
    the shuffle carries those columns only, not the raw line.  Copies are
    identical in every column, so this keeps exactly one row per position.
    ``columns`` may name any field of the access log.
    """
    parsed = parsed_table_lines(spark, tables_dir, [c for c in columns if c not in ("client", "ts", "uri")])
    kept = parsed.where(F.col("reject_reason").isNull())
    return kept.select("log_file", "line_no", *columns).distinct()


def log_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``log_file, line_no, reject_reason`` (null when kept), each position once."""
    return parsed_table_lines(spark, tables_dir).select("log_file", "line_no", "reject_reason").distinct()


def log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected positions with their line and reason; only rejected rows are shuffled."""
    parsed = parsed_table_lines(spark, tables_dir)
    return (parsed.where(F.col("reject_reason").isNotNull())
                  .select("log_file", "line_no", "line", "reject_reason").distinct())
