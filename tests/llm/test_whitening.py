"""Eigenpairs against numpy's own solver, and whitened vectors against a direct computation."""

import numpy as np
import pytest

from clickstream.llm.whitening import eigenvalues_above, fit_whitening, leading_eigenvectors, usable_vectors, whitened_embeddings


def symmetric(rng, values):
    q = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    return (q * np.array(values)) @ q.T


SPECTRA = [[5.0], [3.0, 3.0], [1.0] * 12, [9, 9, 9, 4, 4, 1, 0, 0], [1 + 1e-7 * i for i in range(10)], list(range(1, 65)),
           [1e6, 1e3, 1, 1e-3, 1e-5], [0.0, 0.0], [2.0, 0.0, 0.0]]


@pytest.mark.parametrize("values", SPECTRA)
def test_eigenpairs(values):
    rng = np.random.default_rng(len(values))
    matrix = symmetric(rng, values)
    matrix = (matrix + matrix.T) / 2
    falling = np.sort(values)[::-1]
    found, vectors = leading_eigenvectors(matrix, 8)
    assert len(found) == min(8, np.count_nonzero(falling))
    assert np.allclose(found, falling[:len(found)], rtol=1e-9, atol=1e-12 * falling[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) <= 1e-11 * max(falling[0], 1e-300)


def test_inertia_counts():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 30):
        matrix = rng.standard_normal((n, n))
        matrix = matrix + matrix.T
        values = np.linalg.eigvalsh(matrix)
        for shift in (-1.0, 0.0, 0.5, *(values[:-1] + values[1:]) / 2):
            assert eigenvalues_above(matrix, shift) == (values > shift).sum()
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def direct(rows):
    """Whole-number vectors, their exact deviations and whitened components by numpy's own eigenvectors."""
    sound = {i: np.floor(np.array(v, float) * 1024).astype(np.int64) + 100_000 for i, v in rows
             if v is not None and None not in v and np.isfinite(v).all()}
    x, n = np.array(list(sound.values())), len(sound)
    away = n * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh((away / n).T @ (away / n) / n)
    return dict(zip(sound, zip((away ** 2).sum(axis=1), (away / n) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])))), values[::-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_embeddings(spark, root, folder):
    want, values = direct([(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/{folder}/embeddings.parquet").collect()])
    rows = whitened_embeddings(spark, f"{root}/{folder}").collect()
    assert len(rows) == 8 * len(want) and {r.n for r in rows} == {len(want)}
    signs = {}
    for r in sorted(rows, key=lambda r: -abs(r.whitened)):
        deviation, components = want[r.vec_id]
        sign = signs.setdefault(r.component, np.sign(r.whitened * components[r.component - 1]))
        assert r.deviation == deviation and abs(r.whitened - sign * components[r.component - 1]) < 1e-7
        assert abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-9
    assert len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-9


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None, 2.0], [nan, 1.0, 1.0], [inf, 0.0, 0.0], [1.0, 2.0], [0.0, 0.0, 0.0], [1.0, 0.0, 5.0], [1.0, 0.0, 5.0], [3.0, 1.0, 5.0]]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(odd)], "vec_id int, vector array<double>, place int, total string")
    sound = usable_vectors(table, "vector")
    assert sorted(r.vec_id for r in sound.collect()) == [6, 7, 8, 9]
    model = fit_whitening(sound)
    assert model.number == 4 and model.components.shape == (3, 2) and model.identity_error(sound) < 1e-12
    assert len(sound.select(model.transform(sound.vector)).first()[0]) == 2
    for same in (sound.limit(0), sound.where("vec_id = 7")):
        assert len(fit_whitening(same).variances) == 0
        assert [r[0] for r in same.select(fit_whitening(same).transform(same.vector)).collect()] == [[]] * same.count()
