"""Near-duplicate vectors against all pairwise cosines."""

import math

import numpy as np
import pytest

from clickstream.llm import vector_dedup


def usable(v):
    return v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v)


def slow(rows, min_cosine):
    good = [(i, np.array(v, float)) for i, v in rows if usable(v)]
    links = {i: set() for i, _ in rows}
    for n, (i, v) in enumerate(good):
        for j, w in good[n + 1:]:
            if len(v) == len(w) and v @ w / math.sqrt(v @ v) / math.sqrt(w @ w) >= min_cosine:
                links[i].add(j)
                links[j].add(i)
    group = {}
    for i in sorted(links):
        waiting = [i]
        while waiting:
            if (j := waiting.pop()) not in group:
                group[j] = i
                waiting += links[j]
    return {i: (len(links[i]), group[i], group[i] == i) for i in links}


@pytest.mark.parametrize("block,leaf", [(4096, 512), (64, 16)])
def test_equals_all_pairs(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_dedup, "STRETCH_ROWS", 2 * block)
    monkeypatch.setattr(vector_dedup, "LEAF_ROWS", leaf)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 12))
    vectors = [(centres[rng.integers(40)] + rng.normal(size=12) * rng.choice([0.05, 0.3, 0.6])).tolist() for _ in range(500)]
    vectors += [vectors[0]] * 60 + [[1e-100] * 12, [3e100] * 12, [0.0] * 12, None, [], [float("nan")] + [1.0] * 11,
                                    [float("inf")] * 12, [None] + [1.0] * 11, [1.0, 0.0], [1.0, 0.1]]
    rows = [(1000 - i, v) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(i, v, -1) for i, v in rows], "vec_id long, embedding array<double>, links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert got == slow(rows, 0.9)


def test_empty_table_and_null_ids(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = vector_dedup.near_duplicate_vectors(spark.createDataFrame([(None, [1.0]), (2, [1.0]), (2, [1.0])], schema)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in rows) == [(0, 0, 0), (2, 1, 2), (2, 1, 2)]
