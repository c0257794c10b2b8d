"""Training-corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of the
``documents`` table and ``sf_dir`` the folder of the other tables, and returns what
it keeps in the same columns.  The last stage returns tokens instead.

``docs`` is a stored table, so that its rows can be numbered where an id won't do: rows with a
null or repeated ``doc_id`` are judged each for itself.  Null and empty texts are in no language
and go in the first stage; the others would keep them.  Empty tables pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm import byte_bpe, decontaminate, language_id, line_dedup, simhash
from clickstream.runtime import scratch_path


ROW = "row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no language that the labelled documents teach; fill in missing language labels."""
    found = language_id.identify_languages(docs, language_id.train(docs)).where("NOT lang_rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many sources share out of all documents but the first that has them."""
    cleaned = line_dedup.remove_widespread_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group: that with the smallest id, or the first without one if none has any."""
    rows = _numbered(docs)
    groups = simhash.simhash_groups(rows, shingle_words=4, max_distance=4, id_col=ROW).select(ROW, "component_id")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(best.alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or paraphrased."""
    rows = _numbered(docs)
    leaks = decontaminate.find_benchmark_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=ROW)
    return rows.join(leaks.select(ROW).distinct(), ROW, "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, their number, and the text that they decode to."""
    ranks = byte_bpe.read_ranks(byte_bpe.rank_file())
    return byte_bpe.encode_texts(docs, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        byte_bpe.decode_tokens(F.col("token_ids"), ranks).cast("string").alias("text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
