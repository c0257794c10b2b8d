"""Importance resampling: exact top rows, sampling proportions, held-out quality."""

import math
import random
from collections import Counter

import pytest

from clickstream.llm.resample import BUCKETS, _Hashes as Hashes, largest, ngram_buckets, quality_sample, resample


@pytest.mark.parametrize("values", [[0.0] * 50, [1e9] + [random.Random(1).gauss(0, 1) for _ in range(25_000)],
                                    [float(i % 7) for i in range(21_000)], []])
def test_largest_equals_sorting(spark, values):
    rows = spark.createDataFrame(list(enumerate(values)), "id int, key double")
    for count in (0, 1, len(values) // 3, len(values), len(values) + 5):
        want = sorted(range(len(values)), key=lambda i: (-values[i], i))[:count]
        assert sorted(r.id for r in largest(rows, "key", count).collect()) == sorted(want)


def test_sample_resembles_the_target(spark):
    rng = random.Random(3)
    kinds = {0: "good clear plain prose text", 1: "junk spam buy click now"}
    docs = [(i, " ".join(rng.choices(kinds[i % 2].split(), k=30)), 1.0) for i in range(600)]
    docs += [(1000, None, 1.0), (1001, "", 1.0), (1002, "good " * 100_000, 1.0), (None, "junk spam", 1.0)]
    table = spark.createDataFrame(docs, "doc_id int, text string, log_weight double")
    good = spark.createDataFrame([(kinds[0],)] * 50, "text string")
    drawn = resample(table, good, 0.5)
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == 302 and sum(i is not None and i < 600 and i % 2 == 0 for i in ids) > 290
    assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in resample(table, good, 0.5).collect())
    assert resample(table.limit(0), good, 0.5).count() == 0 and resample(table, good.limit(0), 1.0).count() == len(docs)


def test_weights_are_log_likelihood_ratios(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("one two three four, five six".split(), k=rng.randrange(40))) for _ in range(60)]
    good = texts[:20]

    def log_probability(corpus):
        counts = Counter(b for text in corpus for b in ngram_buckets(text, Hashes()).tolist())
        return lambda b: math.log((counts[b] + 1) / (sum(counts.values()) + BUCKETS))

    target, raw = log_probability(good), log_probability(texts)
    drawn = resample(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
                     spark.createDataFrame([(t,) for t in good], "text string"), 1.0)
    found = {r.doc_id: r.log_weight for r in drawn.collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        buckets = ngram_buckets(text, Hashes()).tolist()
        assert math.isclose(found[i], sum(target(b) - raw(b) for b in buckets), abs_tol=1e-9)


def test_good_documents_are_kept(spark, root):
    kept = {r.doc_id for r in quality_sample(spark, f"{root}/sf0.01").collect()}
    labels = spark.read.parquet(f"{root}/sf0.01/labels.parquet").collect()
    good, bad = ([r.doc_id in kept for r in labels if r.quality == q] for q in (1, 0))
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) < 0.3
