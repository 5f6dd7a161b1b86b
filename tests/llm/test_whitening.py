from __future__ import annotations

import math

import numpy as np
import pytest

from adlens.llm.whitening import Spectrum, fit_whitening, whiten, whitened_embeddings, whole_steps


@pytest.mark.parametrize("size", [1, 2, 5, 40])
@pytest.mark.parametrize("shape", ["full", "flat", "wide", "constant"])
def test_updates_keep_the_sums_of_squares(size, shape):
    rng, total, rows = np.random.default_rng(size), Spectrum.empty(size), []
    for _ in range(5):
        x = rng.integers(-50, 50, (rng.integers(1, 90), size)).astype(float)
        if shape == "flat":
            x[:, size // 2 :] = 3
        if shape == "wide":
            x *= 10.0 ** rng.integers(-3, 4, size)
        if shape == "constant":
            x[:] = x[0]
        rows.append(x)
        total.add(len(x), x.mean(axis=0), np.linalg.qr(x - x.mean(axis=0), mode="r"))
    x = np.vstack(rows)
    wanted = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
    assert total.n == len(x) and np.allclose(total.mean, x.mean(axis=0))
    assert np.allclose(total.axes @ np.diag(total.spread) @ total.axes.T, wanted, atol=1e-8 * max(abs(wanted).max(), 1))
    assert np.allclose(total.axes.T @ total.axes, np.eye(size), atol=1e-12)


def test_whitened_embeddings_equal_a_direct_decomposition(spark, scratch):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) @ np.diag([3, 2, 1.5, 1, 0.4, 0.1])).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate([*vectors, *vectors[:50], *odd])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(7).write.parquet(f"{scratch}/embeddings.parquet")
    got = whitened_embeddings(spark, scratch).collect()

    x = np.floor(256 * np.array(vectors + vectors[:50])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    wanted = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.full((350, 4), np.nan)
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum()) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-9)
    assert len(got) == 350 * 4
    assert np.allclose(found * np.sign((found * wanted).sum(axis=0)), wanted, atol=1e-9)


def test_vectors_that_do_not_vary_have_no_components(spark):
    vectors = whole_steps(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "id long, v array<double>"), "id", "v")
    model = fit_whitening(vectors, 4)
    assert model.n == 1 and len(model.variances) == 0
    assert whiten(vectors, model).isEmpty()
    assert fit_whitening(vectors.limit(0)) is None
