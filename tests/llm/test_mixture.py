"""Source targets against repeated resharing, and samples against their inclusion probabilities."""

import random
import re
from collections import Counter

from clickstream.llm.mixture import TURNS, mix_sources, mixed_documents, pareto_sample, source_targets


def reshared(sizes, weights, most):
    """Targets by sharing out what full sources can't take until none is above its limit."""
    target, left, unfilled = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and unfilled:
        total, over = sum(weights[s] for s in unfilled), 0.0
        for s in list(unfilled):
            target[s] += left * weights[s] / total
            if target[s] >= most * sizes[s]:
                over += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                unfilled.discard(s)
        left = over
    return target


def test_targets_equal_repeated_resharing(spark):
    rng = random.Random(3)
    for count in (1, 2, 7, 20):
        names = [None] + [f"s{i}" for i in range(count - 1)]
        sizes = {s: rng.choice([0, 1, 50, 2000, 40_000]) for s in names}
        weights = {s: rng.choice([0.5, 1.0, 2.0, 9.0]) for s in names}
        rows = source_targets(spark.createDataFrame([(s, weights[s], sizes[s]) for s in names],
                                                    "source string, weight double, source_size long")).collect()
        want = reshared(sizes, weights, 3)
        assert len(rows) == count
        for row in rows:
            assert abs(row.target - want[row.source]) <= 1e-6 * max(1, want[row.source])


def test_inclusion_frequencies_and_fixed_size(spark):
    expected = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0, 1.5, 2.25, 0.75] * 6
    draws = 400  # samples drawn side by side, each a stratum of its own
    rows = [(draw * 60 + i, f"{draw}-{i}", draw or None, 10, e) for draw in range(draws) for i, e in enumerate(expected)]
    sample = pareto_sample(spark.createDataFrame(rows, "row long, id string, stratum int, size long, expected double")).collect()
    assert len(sample) == len(rows)
    sizes, copies = Counter(), Counter()
    for r in sample:
        sizes[r.row // 60] += r.copies
        copies[expected[r.row % 60]] += r.copies
    assert set(sizes.values()) == {int(sum(expected))}
    for kind in set(expected):
        mean = copies[kind] / draws / expected.count(kind)
        assert abs(mean - kind) <= 0.03 * (kind % 1 > 0), (kind, mean)


def check_mix(rows, texts, sources):
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == words
    totals, taken, longest = Counter(), Counter(), Counter()
    for r in rows:
        totals[sources[r.doc_id]] += r["size"]
        taken[sources[r.doc_id]] += r.taken
        longest[sources[r.doc_id]] = max(longest[sources[r.doc_id]], r["size"])
        assert r.taken % max(r["size"], 1) == 0 and r.taken <= 3 * r["size"]
    names = sorted((s for s in totals if s is not None), key=lambda s: s.encode()) + [None] * (None in totals)
    want = reshared(totals, {s: TURNS[i % 3] for i, s in enumerate(names)}, 3)
    for r in rows:
        source = sources[r.doc_id]
        assert r.source_size == totals[source] and abs(r.target - want[source]) < 1e-6 * max(1, want[source])
        assert r.taken >= int(want[source] / max(totals[source], 1) + 1e-9) * r["size"]
    return totals, taken, want


def test_mix_of_all_documents(spark, root):
    for folder in ("sf0.01", "odd"):
        docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/{folder}/documents.parquet").collect()}
        rows = mixed_documents(spark, f"{root}/{folder}").collect()
        _, taken, want = check_mix(rows, {i: d.text for i, d in docs.items()}, {i: d.source for i, d in docs.items()})
        for source, target in want.items():
            assert abs(taken[source] - target) <= max(0.01 * target, 30), (source, taken[source], target)
        again = mixed_documents(spark, f"{root}/{folder}").repartition(7).collect()
        assert sorted(rows) == sorted(again)


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, size int, row string, stratum int"
    texts = [None, "", " \t\n", "one", "one two  three", "word " * 30_000, "x y", "x y"]
    rows = [(i, t, "ab"[i % 2] if i else None, 1, "r", 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, "null id", "a", 1, "r", 2), (7, "same id", "a", 1, "r", 2)], schema)
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights).collect()
    assert Counter(r.doc_id for r in mixed) == Counter([*range(8), None, 7])
    assert all(0 <= r.taken <= 3 * r["size"] for r in mixed)
    assert mix_sources(docs.limit(0), weights).count() == 0
    assert all(r.taken == 0 for r in mix_sources(docs, weights.limit(0)).collect())
