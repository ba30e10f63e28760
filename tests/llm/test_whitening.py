import math

import numpy as np
import pytest

from lakeshore.llm import factor, whitening

ROWS = "vec_id long, embedding array<float>, x string, component int"


@pytest.mark.parametrize("n, d", [(500, 64), (500, 7), (5, 12), (2, 3), (400, 1)])
def test_factor_gives_eigenvectors(n, d):
    rng = np.random.default_rng(d)
    rows = rng.normal(size=(n, d)) * 10.0 ** -np.arange(d).clip(0, 4)
    rows -= rows.mean(0)
    scatter = rows.T @ rows
    triangle = factor.pivoted_cholesky(scatter)
    assert triangle.shape[1] == min(d, n - 1) and np.allclose(triangle @ triangle.T, scatter, atol=1e-12 * scatter.max())
    values, vectors = factor.jacobi(triangle)
    assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1][:len(values)], rtol=1e-9, atol=1e-12 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
    assert np.allclose(scatter @ vectors, vectors * values, atol=1e-10 * values[0])


def test_factor_of_nothing():
    values, vectors = factor.jacobi(factor.pivoted_cholesky(np.zeros((3, 3))))
    assert len(values) == 0 and vectors.shape == (3, 0)


def test_whitens_all_usable_rows(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.1, 0.1] + 5).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist()) for i in range(50)]
    odd = [(800, None), (801, []), (802, [None] * 6), (803, [math.nan] * 6), (804, [math.inf, *[1.0] * 5]), (None, vectors[1].tolist()), (3, vectors[3].tolist())]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], ROWS).repartition(5)
    got = whitening.whiten_embeddings(table).collect()

    whole = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v in rows}
    whole[None] = whole[1]
    fit = np.unique(list(whole.values()), axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * (len(rows) + 2)
    signs = {}
    for r in got:
        x, k = whole[r.vec_id], -r.component
        assert r.n == n and r.deviation == sum(int(n * a - s) ** 2 for a, s in zip(x, sums)) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        want = (x - sums / n) @ directions[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-8)


def test_few_directions_and_empty_tables(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0], "", 0) for i in range(9)], ROWS)
    assert {r.component for r in whitening.whiten_embeddings(line).collect()} == {1}
    assert whitening.whiten_embeddings(line.where("vec_id = 3")).count() == 0
    assert whitening.whiten_embeddings(line.limit(0)).count() == 0


def test_deviations_beyond_a_long_are_null():
    x = np.array([[1, 0], [2**20, 0]])
    assert whitening._deviations(x, 2**12, np.zeros(2, np.int64)).to_pylist() == [2**24, None]
