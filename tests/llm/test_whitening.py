"""Whitened vectors against a decomposition of their covariance matrix."""

from __future__ import annotations

import numpy as np

from eventlake.llm.whitening import fit_whitening, identity_error, usable_vectors, whitened, whitened_embeddings


def table(spark, vectors, kind="double"):
    return spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)],
                                 f"vec_id long, embedding array<{kind}>, component string").repartition(3)


def project(df, fitted):
    rows = usable_vectors(df).select("vec_id", whitened(fitted)("embedding").alias("w")).collect()
    return {r["vec_id"]: r["w"] for r in rows}


def test_equals_the_decomposed_covariance(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 6)) * [50, 20, 9, 4, 1, 0.01] @ np.linalg.qr(draw.normal(size=(6, 6)))[0] + 1e5
    df = table(spark, vectors)
    fitted = fit_whitening(df, 6)
    values, directions = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert np.allclose(fitted.variances, values[::-1], rtol=1e-6)
    assert np.allclose(np.abs(np.sum(fitted.components * directions[:, ::-1], axis=0)), 1, atol=1e-9)
    assert np.isclose(fitted.total_variance, values.sum())
    assert identity_error(df, fitted) < 1e-9
    found = project(df, fitted)
    w = np.array([found[i] for i in range(len(vectors))])
    assert np.allclose(np.cov(w.T, bias=True), np.eye(6), atol=1e-9) and np.allclose(w.mean(axis=0), 0, atol=1e-8)


def test_nearly_flat_vectors(spark):
    """Their covariance matrix has lost the last directions; the factors still have them."""
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(400, 4)) * [1, 1e-3, 1e-6, 1e-9] @ np.linalg.qr(draw.normal(size=(4, 4)))[0]
    fitted = fit_whitening(table(spark, vectors), 4)
    exact = np.linalg.svd(vectors - vectors.mean(axis=0))[1] ** 2 / len(vectors)
    assert np.allclose(fitted.variances, exact, rtol=1e-3)
    assert identity_error(table(spark, vectors), fitted) < 1e-4


def test_components_without_variance_are_null(spark):
    line = [[float(i), 2.0 * i, 7.0] for i in range(20)]
    found = project(table(spark, line), fit_whitening(table(spark, line)))
    assert all(w[0] is not None and w[1:] == [None, None] for w in found.values())
    same = table(spark, [[0.1, 0.7]] * 3)
    fitted = fit_whitening(same)
    assert project(same, fitted) == {i: [None, None] for i in range(3)} and identity_error(same, fitted) is None


def test_unusable_vectors_take_no_part(spark):
    good = [[1.0, 2.0], [2.0, 5.0], [4.0, 1.0], [4.0, 1.0]]
    odd = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]
    mixed = table(spark, good + odd)
    assert set(project(mixed, fit_whitening(mixed))) == {0, 1, 2, 3}
    assert np.allclose(fit_whitening(mixed).variances, fit_whitening(table(spark, good)).variances)
    assert fit_whitening(table(spark, odd)) is None and fit_whitening(mixed.limit(0)) is None


def test_report_of_a_table(spark, work):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(50, 10)).astype(np.float32)
    table(spark, [*vectors.tolist(), None], "float").write.parquet(f"{work}/embeddings.parquet")
    rows = whitened_embeddings(spark, work).collect()
    x = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64) + 100_000
    away = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(rows) == 50 * 8 and {r["n"] for r in rows} == {50}
    assert all(r["deviation"] == away[r["vec_id"]] for r in rows)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert all(np.isclose(r["explained"], values[r["component"] - 1] / values.sum(), rtol=1e-9) for r in rows)
    assert {r["identity_error"] < 1e-9 for r in rows} == {True}


def test_empty_table(spark, work):
    table(spark, [None], "float").write.parquet(f"{work}/embeddings.parquet")
    assert whitened_embeddings(spark, work).collect() == []
