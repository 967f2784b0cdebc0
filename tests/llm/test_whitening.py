"""Leading components and whitened vectors against a full eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.whitening import count_below, leading_components, tridiagonal, whiten


def _covariance(values, seed=1):
    axes, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return axes @ np.diag(values) @ axes.T, axes.T


def test_counts_of_eigenvalues_below_a_shift():
    matrix, _ = _covariance([5.0, 4.0, 4.0, 1.0, 0.5, 0.0])
    parts = tridiagonal(matrix)
    assert [count_below(*parts, s) for s in (-1, 0.25, 0.75, 3.9, 4.1, 6)] == [0, 1, 2, 3, 5, 6]


@pytest.mark.parametrize("values", [
    [9.0, 7.0, 5.0, 3.0, 1.0], [1.0 + 1e-9, 1.0, 0.5], [2.0, 2.0, 2.0, 2.0], [1e12, 1.0, 1e-3], [3.0], [4.0, 1.0, 0.0, 0.0], [0.0, 0.0],
])
def test_leading_components_are_eigenvectors(values):
    matrix, axes = _covariance(values)
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, 3)
    positive = [v for v in values if v > 0][:3]
    assert np.allclose(found, positive, rtol=1e-9, atol=1e-12 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(positive)), atol=1e-10)
    assert np.abs(matrix @ vectors.T - vectors.T * found).max(initial=0) <= 1e-13 * max(values)


def _vectors(spark):
    random = np.random.default_rng(3)
    good = [(i, (random.standard_normal(4) * [3, 2, 1, 0.5]).tolist()) for i in range(60)]
    odd = [(70, None), (71, [1.0, None, 0.0, 0.0]), (72, [float("nan"), 0.0, 0.0, 0.0]), (73, [float("inf"), 0.0, 0.0, 0.0]), (74, []), (75, [1.0])]
    good += [good[0], (None, good[1][1])]  # a repeated row and a null id take part
    return spark.createDataFrame(good + odd, "vec_id long, embedding array<double>").repartition(3), good


def test_whitened_vectors(spark):
    df, good = _vectors(spark)
    x = np.floor(1024 * np.array([v for _, v in good])).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    rows = whiten(df.withColumn("n", F.lit("x")).withColumn("component", F.lit(0)), components=3).collect()
    assert len(rows) == 3 * n and {r.n for r in rows} == {n}
    assert all(r.identity_error < 1e-9 for r in rows)
    expected = {}
    for (key, _), row in zip(good, x):
        for c in (1, 2, 3):
            expected[key, c] = (abs((row - sums / n) @ axes[:, -c] / np.sqrt(values[-c])), ((n * row - sums) ** 2).sum(), values[-c] / values.sum())
    for r in rows:
        whitened, deviation, explained = expected[r.vec_id, r.component]
        assert abs(r.whitened) == pytest.approx(whitened, abs=1e-9)
        assert int(r.deviation) == int(deviation) and r.explained == pytest.approx(explained)


def test_no_variance_gives_no_rows(spark):
    df, good = _vectors(spark)
    for rows in (df.limit(0), df.where("vec_id = 1"), df.where("vec_id >= 70")):
        assert whiten(rows).collect() == []
