"""SimHash near-duplicate documents, searched with pivot distance tables.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its
word shingles, so similar texts differ in few bits.  Documents whose
fingerprints differ in at most ``max_distance`` bits are linked.

Finding the links takes three steps:

1. *Blocks.*  Cut the 64 bits into ``max_distance + match_blocks`` blocks.  Two
   linked fingerprints differ in at most ``max_distance`` of them, so they agree
   in at least ``match_blocks`` whole blocks.  Every choice of that many blocks is
   a key, and only fingerprints that share a key are compared.
2. *Pivots.*  For each fingerprint the Hamming distances to fixed reference
   fingerprints are computed once.  By the triangle inequality two fingerprints
   whose distances to any pivot differ by more than ``max_distance`` cannot be
   linked.  A bucket is sorted by the first distance, which ends the scan early,
   and the largest difference over all pivots discards most other pairs.
3. *Verification* of the pairs that are left, on the fingerprints themselves.

Equal fingerprints are joined as one row, and a bucket hands on one link per
member instead of all pairs, so the output stays linear in the input.  Buckets
larger than ``bucket_rows`` are cut into chunks, and each pair of chunks is a
task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm.components import connected_components, local_roots
from clickstream.runtime import ensure_checkpoint_dir

HASH_SEED = 42
#: Reference fingerprints: hashes of small numbers, so that they lie about 32 bits apart.
PIVOTS = np.array([xxhash.xxh64_intdigest(bytes([i]), seed=HASH_SEED) for i in range(16)], dtype=np.uint64)
#: Where bits of value 1 stand in every byte, highest bit first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text as an unsigned 64-bit number; zero without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - last].tolist(), (ends[last:] - 1).tolist())], dtype=">u8")
    octets = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
    ones = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(ones.ravel() * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, bits`` for every row of ``docs``; ``bits`` is the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_col), bits(F.col(text_col).cast("binary")).alias("bits"))


def _block_keys(bits: Column, blocks: int, match_blocks: int) -> Column:
    """One number per choice of ``match_blocks`` out of ``blocks`` blocks, naming the choice and its bits."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, match_blocks)):
        mask = sum(chosen)
        keys.append(F.xxhash64(F.lit(number), bits.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    return F.array(*keys)


def link_fingerprints(prints: DataFrame, max_distance: int, match_blocks: int = 2,
                      bucket_rows: int = 10_000) -> DataFrame:
    """Links ``a, b`` between the ``rep`` ids of ``prints(bits, rep)`` that connect all rows
    at most ``max_distance`` bits apart.

    ``bits`` must be unique.  Not every close pair is returned, but any two close
    rows are connected over returned links, and every link is a close pair or joins
    rows connected by close pairs.  Raise ``match_blocks`` for more rows: 2 suits some
    hundred million fingerprints' worth of keys, 4 tens of billions.
    """
    keyed = prints.select(F.explode(_block_keys(F.col("bits"), max_distance + match_blocks, match_blocks)).alias("key"),
                          "bits", "rep")
    crowded = (keyed.groupBy("key").count().where(F.col("count") > bucket_rows)
               .select("key", F.ceil(F.col("count") / bucket_rows).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("bits", F.lit(1)), F.col("chunks")).cast("int")
    first_pivot = int(PIVOTS[:1].view(np.int64)[0])
    buckets = (keyed.join(crowded, "key", "left")
               .withColumn("chunk", F.when(F.col("chunks").isNull(), 0).otherwise(chunk))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("chunks"), F.lit(1)) - 1)))
               .select("key", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
                       F.bit_count(F.col("bits").bitwiseXOR(F.lit(first_pivot))).alias("distance"), "bits", "rep")
               .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "distance"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            group = _group_numbers(rows)
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
            yield _bucket_links(rows.iloc[:whole], group[:whole], max_distance)
            waiting = rows.iloc[whole:]
        if waiting is not None:
            yield _bucket_links(waiting, _group_numbers(waiting), max_distance)

    rep_type = prints.schema["rep"].dataType.simpleString()
    return buckets.mapInPandas(search, f"a {rep_type}, b {rep_type}")


def _group_numbers(rows: pd.DataFrame) -> np.ndarray:
    """Consecutive numbers of the buckets in sorted rows."""
    parts = rows[["key", "low", "high"]].to_numpy()
    return np.concatenate([[0], np.cumsum((parts[1:] != parts[:-1]).any(axis=1))]) if len(parts) else np.empty(0, int)


def _bucket_links(rows: pd.DataFrame, group: np.ndarray, max_distance: int) -> pd.DataFrame:
    """One link per row that is close to an earlier row of its bucket, directly or over others."""
    bits = rows["bits"].to_numpy(np.int64).view(np.uint64)
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    root = np.arange(len(bits))
    left, shift = np.arange(len(bits)), 0
    while len(left):
        shift += 1
        left = left[left + shift < len(bits)]
        right = left + shift
        within = (group[left] == group[right]) & (table[right, 0] - table[left, 0] <= max_distance)
        left = left[within]  # rows are sorted, so a row out of reach here has no later partner either
        a = left[root[left] != root[left + shift]]
        a = a[np.abs(table[a] - table[a + shift]).max(axis=1, initial=0) <= max_distance]
        a = a[np.bitwise_count(bits[a] ^ bits[a + shift]) <= max_distance]
        if len(a):
            root = local_roots(a, a + shift, root)
    reps = rows["rep"].to_numpy()
    linked = root != np.arange(len(root))
    return pd.DataFrame({"a": reps[root[linked]], "b": reps[linked]})


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id",
                   text_col: str = "text", match_blocks: int = 2, bucket_rows: int = 10_000) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Returns ``id_col, fingerprint`` (16 lowercase hex digits) ``, component_id`` (the
    smallest id reachable over links, the row's own included), one row per input row.
    A null or empty text has fingerprint zero and is linked like any other.  Rows that
    repeat an id share a group if their texts do.  Rows with a null id get the group of
    their text's other rows, or null if there are none.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).toDF("id", "bits").checkpoint()
    reps = prints.where("id IS NOT NULL").groupBy("bits").agg(F.min("id").alias("rep")).checkpoint()
    groups = connected_components(link_fingerprints(reps, max_distance, match_blocks, bucket_rows))
    grouped = (reps.join(groups, reps.rep == groups.node, "left")
               .select("bits", F.coalesce("component", "rep").alias("component_id")))
    return (prints.join(grouped, "bits", "left")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                    "component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash groups of the whole ``documents`` table: 4-word shingles, at most 4 differing bits."""
    return simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4, max_distance=4)
