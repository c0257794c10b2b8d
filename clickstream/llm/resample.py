"""Quality selection by importance resampling.

Two bags of hashed word n-grams are modelled: one of texts known to be good, one of the
whole corpus.  A document's log weight is how much likelier its n-grams are under the
first than under the second.  Adding Gumbel noise to the log weights and taking the
largest draws a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.runtime import ensure_checkpoint_dir

BUCKETS = 1 << 16
#: Labelled rows that the target model is fitted on, at most about this many.
TARGET_ROWS = 20_000
_TOKENS = re.compile(r"\w+|[^\w\s]+")


class _Hashes(dict):
    def __missing__(self, token: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[token] = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return value


def ngram_buckets(text: str | None, known: dict[str, int]) -> np.ndarray:
    """Buckets of the text's words, marks and pairs of neighbours, repeats included."""
    tokens = _TOKENS.findall(text.lower()) if text else []
    hashes = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
    pairs = (hashes[:-1] * 31 + hashes[1:] * 1_000_003) >> 7
    return np.concatenate([hashes, pairs]) % BUCKETS


def ngram_model(texts: DataFrame) -> np.ndarray:
    """Smoothed log probability of each bucket in the ``text`` column."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, known = np.zeros(BUCKETS, np.int64), _Hashes()
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(ngram_buckets(text, known), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones(BUCKETS)
    counts[rows["bucket"]] += rows["n"]
    return np.log(counts / counts.sum())


def log_weights(docs: DataFrame, ratio: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id, log_weight``: log of how much likelier a text's n-grams are under the first model than under the second."""
    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        known = _Hashes()
        return pd.Series([ratio[ngram_buckets(text, known)].sum() for text in texts], dtype=float)

    return docs.select(F.col(id_col).alias("id"), weigh(F.col(text_col)).alias("log_weight"))


def largest(rows: DataFrame, key: str, count: int) -> DataFrame:
    """The ``count`` rows with the largest ``key``, ties broken by the smaller ``id``, without sorting all rows.

    Histograms narrow down the key of the last row taken; only rows in its bin are sorted.
    """
    if count <= 0:
        return rows.limit(0)
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None:
        return rows
    above = 0  # rows with a larger key than high
    while high > low:
        width = (high - low) / 1000
        place = F.least(F.floor((F.col(key) - low) / width), F.lit(999)) if width > 0 else F.lit(0)
        bins = (rows.where(F.col(key).between(low, high)).groupBy(place.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).orderBy(F.desc("bin")).collect())
        for found in bins:
            if above + found["n"] >= count:
                break
            above += found["n"]
        else:
            return rows
        if found["n"] <= 10_000 or (found["low"], found["high"]) == (low, high):
            low, high = found["low"], found["high"]
            break
        low, high = found["low"], found["high"]
    last = rows.where(F.col(key).between(low, high)).orderBy(F.desc(key), "id").limit(count - above)
    return rows.where(F.col(key) > high).unionByName(last)


def resample(docs: DataFrame, good: DataFrame, share: float, seed: int = 0, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """A sample of ``share`` of the rows of ``docs`` that resembles the ``text`` of ``good``.

    Returns ``id_col, log_weight, sampling_key`` of the rows drawn.  The same seed draws the
    same sample.  A text without words has log weight 0.  Rows that repeat an id and text are
    drawn together, as far as the size allows.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ratio = ngram_model(good) - ngram_model(docs.select(F.col(text_col).alias("text")))
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    keyed = (log_weights(docs, ratio, id_col, text_col)
             .withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint())
    return largest(keyed, "sampling_key", round(share * keyed.count())).withColumnRenamed("id", id_col)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``docs`` joined with a random sample of about ``rows`` of ``labels``, small enough to broadcast."""
    share = min(1.0, rows / max(labels.count(), 1))
    return docs.join(F.broadcast(labels.sample(share, seed=11)), "doc_id")


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn to resemble those labelled as good; the labels also set how many are drawn."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality").dropna()
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    good = labelled_sample(docs, labels.where("quality = 1"), TARGET_ROWS)
    return resample(docs, good, share)
