"""Proofs against a tree that plain Python builds, for many shapes of groups."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickstream.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root over ``nodes`` and, for each, the siblings to its left and right on every level."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for at, leaves in enumerate(under[start:start + 8]):
                for leaf in leaves:
                    proofs[leaf].append(("".join(run[:at]), "".join(run[at + 1:])))
            above.append(digest("".join(run)))
            joined.append(sum(under[start:start + 8], []))
        nodes, under = above, joined
    return nodes[0], proofs


def brute_force(records):
    groups = defaultdict(list)
    for group, key, leaf in records:
        groups[group].append((key is not None, key, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    climbed = [climb([leaf for *_, leaf in sorted(groups[g], key=lambda r: (r[0], r[1] or 0, r[2]))]) for g in order]
    root, upper = climb([subroot for subroot, _ in climbed])
    return sorted((str(g), str(key), leaf, subroot, root, tuple(proof + way))
                  for g, (subroot, proofs), way in zip(order, climbed, upper)
                  for (_, key, leaf), proof in zip(sorted(groups[g], key=lambda r: (r[0], r[1] or 0, r[2])), proofs))


@pytest.mark.parametrize("sizes, levels", [([1], 3), ([1, 1], 3), ([9], 3), ([1, 7, 8, 9, 65, 513], 1), ([700, 3], 2), ([600, 5, 64], 1),
                                           ([1 + i % 3 for i in range(75)], 2)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, sizes, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rng = random.Random(len(sizes))
    records = [(f"ü{g}" if g else None, i if i else None, digest(f"{g}/{i}")) for g, n in enumerate(sizes) for i in range(n)]
    records += records[:1]  # a repeated record
    rng.shuffle(records)
    frame = spark.createDataFrame([(*r, "x", 1) for r in records], "lang string, doc_id int, leaf string, root string, place int")
    proven = merkle.merkle_proofs(frame)
    assert proven.columns == ["lang", "doc_id", "leaf", "place", "subroot", "root", "proof"]
    rows = proven.withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    got = sorted((str(r.lang), str(r.doc_id), r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in rows)
    assert got == brute_force(records)
    assert all(r.folded == r.root for r in rows)


def test_an_altered_record_fails(spark):
    docs = spark.createDataFrame([(i, "en", f"Text {i}") for i in range(20)], "doc_id int, lang string, text string")
    proven = merkle.merkle_proofs(docs.withColumn("leaf", merkle.record_digest(F.col("doc_id"), F.col("text"))))
    altered = merkle.record_digest(F.col("doc_id"), F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text")))
    failed = proven.where(merkle.fold_proof(altered, F.col("proof")) != F.col("root")).collect()
    assert [r.doc_id for r in failed] == [7]


def test_digests_of_fields_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, None, "ñ"), (None, "", "a:b")], "a int, b string, c string")
    got = [r[0] for r in rows.select(merkle.record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [digest("1:1-2:ñ"), digest("-0:3:a:b")]
    assert merkle.merkle_proofs(rows.limit(0).select("a", "b", F.col("c").alias("leaf")), "a", "b").count() == 0
