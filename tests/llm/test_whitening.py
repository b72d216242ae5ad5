"""Exact product sums and whitened vectors against plain numpy, with odd vectors among them."""

from __future__ import annotations

import numpy as np
import pytest

from claimsight.llm import whitening


@pytest.mark.parametrize("largest", [1, 5000, 2**60])
def test_product_sums_are_exact(largest):
    x = np.random.default_rng(1).integers(-5000, 9000, (130, 5))
    x[3, 2] = largest
    sums, products = whitening.cross_products(x)
    exact = x.astype(object)
    assert sums == list(exact.sum(axis=0)) and (products == exact.T.dot(exact)).all()


def test_whitened_vectors_equal_numpy(spark):
    vectors = np.random.default_rng(2).standard_normal((400, 10)) @ np.diag(range(1, 11))
    odd = [None, [], [1.0] * 9 + [None], [float("nan")] + [0.0] * 9, [float("inf")] * 10, [1e300] * 10]
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)] + [(-1 - i, v, 0.5) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double").repartition(3)
    got = whitening.whitened_components(table).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(vectors * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / n) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(got) == 3200 and set(got["n"]) == {400}
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(400, 8)), np.abs(expected), atol=1e-9)
    assert (got["deviation"].to_numpy()[::8] == ((n * x - sums) ** 2).sum(axis=1)).all()
    assert np.allclose(got["explained"][:8], (values / values.sum())[::-1][:8]) and got["identity_error"].max() < 1e-9


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    rows = whitening.whitened_components(same).collect()
    assert [(r["component"], r["deviation"], r["whitened"], r["identity_error"]) for r in rows] == [(1, 0, None, None), (2, 0, None, None)] * 2
    assert whitening.whitened_components(same.limit(0)).count() == 0
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>")
    rows = whitening.whitened_components(flat).collect()
    assert sorted(abs(r["whitened"]) for r in rows if r["component"] == 1) == pytest.approx([1, 1])
    assert rows[0]["explained"] == 1 and rows[0]["identity_error"] < 1e-9
