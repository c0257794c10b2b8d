"""Removal of boilerplate lines that repeat across many sites.

A navigation bar, licence notice or syndicated paragraph shows up as the same
line on many different sites.  For every line the number of distinct sites is
estimated with a HyperLogLog sketch, which partial aggregation merges however
many documents share the line.  Where the estimate is too close to the threshold
to trust, the sites are counted exactly.

How much repetition makes a line boilerplate depends on its length:

* A line of a word or two turns up on many sites by chance once there are enough
  documents.  It must also be in a fixed share of all documents, which does not
  grow with their number.
* Other lines must be on ``SITES`` sites.
* A passage of over 50 words is repeated by copying alone, so a second document
  that has it is enough, on the same site or another.

Each such line stays in the document with the smallest id that has it and goes from
all others, so its text is kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.runtime import ensure_checkpoint_dir

#: Distinct sites from which a line is boilerplate.
SITES = 10
#: Lines of up to so many words must be in this share of all documents as well.
SHORT_WORDS, SHORT_SHARE = 2, 0.01
#: Lines of more words than this are boilerplate from the second document.
LONG_WORDS = 50
#: Sketches have 2^8 registers, for a standard error of about 6.5 %.
SKETCH_LOG_SIZE = 8
#: Estimates within four standard errors of the threshold are checked exactly.
UNSURE = 0.26
#: Parts that the documents sharing a line are dealt over when lines are looked up.
PARTS = 64


def line_key(line: Column) -> Column:
    """Hash by which lines are compared: exact text but for white space at either end."""
    return F.xxhash64(_stripped(line))


def _stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\f\v"))


def _words(line: Column) -> Column:
    """Number of words of a stripped line, up to one more than ``LONG_WORDS``.

    Chinese and Japanese characters count as words.  Scripts and strings without
    spaces count as a word for every twelve characters.
    """
    parts = F.size(F.split(line, r"(?<=[\u3040-\u30ff\u3400-\u9fff])(?!$)\s*|\s+", LONG_WORDS + 1))
    return F.least(F.greatest(parts, F.floor(F.length(line) / 12)), F.lit(LONG_WORDS + 1)).cast("int")


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """``line, id, site, words`` for every different line of a document that has more than white space."""
    line = F.explode(F.array_distinct(F.transform(F.split(text_col, "\n"), _stripped))).alias("text")
    return (docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), line).where("text <> ''")
            .select(line_key(F.col("text")).alias("line"), "id", "site", _words(F.col("text")).alias("words")))


def _found_in(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """``lines`` whose ``line`` is in ``listed``, with its columns.

    The short list is repeated for every part, so that a line found in a large share of
    all documents is not looked up in one task.
    """
    part = F.pmod(F.xxhash64("id", "site"), F.lit(PARTS)).cast("int")
    repeated = listed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return lines.withColumn("part", part).join(repeated, ["line", "part"]).drop("part")


def widespread_lines(docs: DataFrame, min_sites: int | None = None, id_col: str = "doc_id", text_col: str = "text",
                     site_col: str = "source") -> DataFrame:
    """``line, first_id`` of every boilerplate line.

    That is every line on at least ``min_sites`` distinct sites, whatever its length, or
    without ``min_sites`` every line repeated as much as its length asks for.  ``line`` is the :func:`line_key`.  Documents without a site count for none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _lines(docs, id_col, text_col, site_col)
    sites = SITES if min_sites is None else min_sites
    copied, frequent = F.lit(False), F.lit(True)
    if min_sites is None:
        least = SHORT_SHARE * docs.count()
        copied = (F.col("words") > LONG_WORDS) & F.coalesce(F.col("first_id") < F.col("last_id"), F.lit(False))
        frequent = (F.col("words") > SHORT_WORDS) | (F.col("found") >= least)
    spread = (lines.groupBy("line")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG_SIZE)).alias("sites"),
                   F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                   F.max("words").alias("words"), F.count("*").alias("found"))
              .withColumn("copied", copied)
              .where(F.col("copied") | frequent & (F.col("sites") >= sites * (1 - UNSURE)))
              .select("line", "sites", "first_id", "copied").checkpoint())
    unsure = spread.where(~F.col("copied") & (F.col("sites") < sites * (1 + UNSURE)))
    exact = (_found_in(lines, unsure.select("line"))
             .select("line", "site").distinct().groupBy("line").agg(F.count("site").alias("exact_sites")))
    return (spread.join(exact, "line", "left")
            .where(F.col("copied") | (F.coalesce("exact_sites", "sites") >= sites)).select("line", "first_id"))


def remove_widespread_lines(docs: DataFrame, min_sites: int | None = None, id_col: str = "doc_id", text_col: str = "text",
                            site_col: str = "source") -> DataFrame:
    """Every row of ``docs`` without its boilerplate lines, and how many went in ``removed_lines``.

    With ``min_sites``, lines of any length are boilerplate from that many sites on.
    A document that consists of boilerplate alone is kept with an empty text, a null text
    stays null, and line breaks between the lines that stay are unchanged.  Rows with a
    null id keep all lines.  Rows that repeat an id are treated as one document.  A column
    called ``removed_lines`` is replaced; all others are passed through.
    """
    boilerplate = widespread_lines(docs, min_sites, id_col, text_col, site_col).checkpoint()
    key, surplus = (name + "_" * max(map(len, docs.columns)) for name in ("id", "surplus"))  # longer than any column's name
    found = (_found_in(_lines(docs, id_col, text_col, site_col), boilerplate).where("id <> first_id")
             .groupBy(F.col("id").alias(key)).agg(F.collect_set("line").alias(surplus)))
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(surplus, line_key(line)))
    listed = F.col(surplus).isNotNull() & F.col(text_col).isNotNull()
    joined = docs.drop("removed_lines").withColumn(key, F.col(id_col)).join(found, key, "left")
    return (joined.withColumn("removed_lines", F.when(listed, F.size(lines) - F.size(kept)).otherwise(0).cast("long"))
            .withColumn(text_col, F.when(listed, F.array_join(kept, "\n")).otherwise(F.col(text_col)))
            .drop(key, surplus))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that are repeated too often for their length."""
    return remove_widespread_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
