"""Whitened components against numpy over all rows, and hard eigenproblems."""

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm import whitening


def whole(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    return df.select("vec_id", whitening.fixed_point(F.col("embedding"), 1024, 100_000).alias("x"))


def test_components_equal_those_of_the_whole_matrix(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [None, [], [None] * 6, [float("nan")] * 6, [1.0, float("inf"), 0.0, 0.0, 0.0, 0.0], [1.0], vectors[0]]
    df = whole(spark, vectors + odd)
    fit = whitening.fitted(df, "x", 4)
    x = np.floor(np.array(vectors + [vectors[0]]) * 1024).astype(np.int64) + 100_000
    assert fit.rows == 501 and (fit.sums == x.sum(axis=0)).all()
    expected = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(fit.variances, expected[:4], rtol=1e-12) and np.isclose(fit.total, expected.sum())
    rows = df.select("vec_id", whitening.whitened(F.col("x"), fit).alias("w"),
                     whitening.deviation(F.col("x"), fit).alias("d")).orderBy("vec_id").collect()
    kept = [r for r in rows if r.w is not None]
    assert [r.vec_id for r in kept] == [*range(500), 506]
    centred = x - x.mean(axis=0)
    assert np.allclose(np.array([r.w for r in kept]), centred @ fit.axes / np.sqrt(fit.variances), atol=1e-9)
    exact = ((501 * x.astype(object) - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(r.d) for r in kept] == exact.tolist()
    stored = df.select(whitening.whitened(F.col("x"), fit).alias("w")).where("w is not null")
    assert whitening.identity_error(stored, "w", 4) < 1e-9


def test_no_vectors_and_no_variance(spark):
    assert whitening.fitted(whole(spark, []), "x", 8) is None
    assert whitening.fitted(whole(spark, [None]), "x", 8) is None
    assert not len(whitening.fitted(whole(spark, [[1.0, 2.0]] * 3), "x", 8).variances)


def test_clustered_eigenvalues_are_told_apart():
    rng = np.random.default_rng(7)
    q = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    values = np.r_[5 + 1e-7 * np.arange(5), 3, 3, 3, np.linspace(1e-3, 1, 22)]
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    found, x = whitening.eigenvectors(a)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14)
    assert np.abs(x.T @ x - np.eye(30)).max() < 1e-15 * 4
    assert np.abs(a.astype(np.longdouble) @ x - x * found).max() < 1e-14
    # Each of the five close vectors is near its own, within what rounding of the matrix moves it.
    close = np.abs(q[:, :5].T @ x[:, :5][:, ::-1])
    assert np.diag(close).min() > 1 - 1e-6
