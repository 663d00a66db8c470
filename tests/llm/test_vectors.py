"""Hard negatives and whitening against plain NumPy, on invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import negatives, whitening
from ratewise.session import new_path


def first_negatives(rows, anchors, positives, count):
    """Every anchor's rows by sorting all scores."""
    out = []
    for a, label, vector in anchors:
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -n) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:count]
            out += [(a, positive, rank, i, -p, n) for rank, (i, n) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("size,scale", [(8, 3), (13, 100_000)])
def test_hard_negatives_equal_a_full_sort(spark, size, scale):
    rng = np.random.default_rng(size)
    vectors = np.floor(rng.normal(size=(400, size)) * scale + scale / 2).astype(int)
    vectors[100:220] = vectors[90]
    rows = [(i, int(i % 7 == 0) + int(i % 5 == 0), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None, [1] * size), (910, 1, None), (920, 1, [None] * size), (None, 1, [1] * size), (930, 1, [])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "id long, label int, vector array<long>, data string, slot int")
    want = first_negatives(rows, rows[::10], 3, 4)
    for block_rows in (90, 1000):
        found = negatives.hard_negatives(df, F.col("id") % 10 == 0, new_path(spark, "test"), 3, 4, block_rows=block_rows)
        assert sorted(map(tuple, found.collect())) == want
    assert negatives.hard_negatives(df.limit(0), F.col("id") % 10 == 0, new_path(spark, "test")).count() == 0


def test_lookups_give_inner_products():
    rng = np.random.default_rng(0)
    a, b = rng.integers(-(1 << 20), 1 << 20, (5, 21)), rng.integers(-700, 300, (3000, 21))
    packed = negatives.pack_planes(b, negatives.plane_count(b.min(), b.max()))
    assert packed.shape == (3000, 11, 3) and (negatives.inner_products(negatives.subset_sums(a), packed) == a @ b.T).all()
    assert [negatives.plane_count(*x) for x in [(0, 0), (-1, 0), (0, 1), (-128, 127), (-129, 0)]] == [1, 1, 2, 8, 9]


def matrices():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 9, 40):
        basis = np.linalg.qr(rng.normal(size=(n, n)))[0]
        for values in (rng.random(n) * 9, np.arange(n) // 3, np.zeros(n), 1 + 1e-9 * np.arange(n), np.eye(n)[0]):
            yield basis * values @ basis.T
        yield np.diag(np.arange(n) % 4.0)


def test_components_of_matrices_with_equal_and_close_eigenvalues():
    for matrix in matrices():
        matrix = (matrix + matrix.T) / 2
        k, size = min(len(matrix), 12), np.abs(matrix).max() or 1
        values, vectors = whitening.leading_components(matrix, k)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-13 * len(matrix) * size)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * size)
        assert np.allclose(vectors @ vectors.T, np.eye(k), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) * 50) + 1_000_000
    vectors[:, 5] = vectors[:, 4]
    vectors[200:300] = vectors[7]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, []), (904, [1.0] * 5)]
    df = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)] + [(*r, "y", 2) for r in odd],
                               "vec_id long, vector array<double>, whitened string, n int").repartition(5)
    model = whitening.fit_whitening(df)
    assert model.moments.n == 500 and len(model.projection) == 5 and abs(model.explained.sum() - 1) < 1e-12
    found = whitening.whiten(df, model, whitening.squared_deviation(model).alias("deviation"))
    rows = sorted(found.collect())
    values = np.array([r.whitened for r in rows])
    assert [r.vec_id for r in rows] == list(range(500))
    assert np.allclose(values.T @ values / 500, np.eye(5), atol=1e-10) and whitening.identity_error(found, 5) < 1e-10
    whole = [[int(x) for x in v] for v in vectors]
    sums = [sum(column) for column in zip(*whole)]
    assert [r.deviation for r in rows] == [sum((500 * x - s) ** 2 for x, s in zip(v, sums)) for v in whole]


def test_whitening_without_variance_or_rows(spark):
    df = spark.createDataFrame([(1, [3.0, 4.0])] * 9, "vec_id long, vector array<double>")
    for rows in (df, df.limit(0)):
        model = whitening.fit_whitening(rows)
        assert len(model.projection) == 0 and whitening.identity_error(whitening.whiten(rows, model), 0) == 0
    assert [r.whitened for r in whitening.whiten(df, whitening.fit_whitening(df)).collect()] == [[]] * 9
