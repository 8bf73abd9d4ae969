"""Whitening against a dense eigensolver on small made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flightlake.llm.whitening import whiten


def table(spark, vectors, **names):
    rows = [(i, v) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("n", F.lit("mine"))


def dense(vectors):
    """Whole numbers, their mean, and eigenpairs of their covariance by falling eigenvalue."""
    x = np.floor(np.array(vectors) * 1024) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, values[::-1], axes[:, ::-1]


def test_components_equal_those_of_a_dense_solver(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((600, 40)) * np.linspace(1, 0.6, 40)).tolist()
    odd = [None, [], [1.0, None] * 20, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [1.0, 2.0], vectors[0]]
    x, values, axes = dense(vectors + [vectors[0]])
    found = whiten(table(spark, vectors + odd).repartition(5)).toPandas()
    assert len(found) == 8 * 601 and set(found.n) == {601}
    assert found.identity_error.max() < 1e-9 and found.identity_error.nunique() == 1
    ids = sorted(found.vec_id.unique())
    assert ids == [*range(600), 606]
    sums = [int(s) for s in x.sum(axis=0)]
    exact = [sum((601 * int(a) - s) ** 2 for a, s in zip(row, sums)) for row in x]
    for k, part in found.groupby("component"):
        part = part.sort_values("vec_id")
        expected = (x - x.mean(axis=0)) @ axes[:, k - 1] / np.sqrt(values[k - 1])
        got = part.whitened.to_numpy()
        assert np.abs(got * np.sign(got @ expected) - expected).max() < 1e-8
        assert np.allclose(part.explained, values[k - 1] / values.sum(), rtol=1e-10)
        assert part.deviation.tolist() == exact


def test_no_more_components_than_directions(spark):
    line = [[float(i), 2.0 * i, 0.0] for i in range(20)]
    found = whiten(table(spark, line)).toPandas()
    assert set(found.component) == {1} and abs(found.explained[0] - 1) < 1e-12
    assert abs(found.whitened.var(ddof=0) - 1) < 1e-9
    assert whiten(table(spark, [[0.5, 0.5]] * 4)).count() == 0
    assert whiten(table(spark, line).limit(0)).count() == 0


def test_huge_entries_have_no_64_bit_deviation(spark):
    found = whiten(table(spark, [[1e30, 0.0], [0.0, 1.0], [-1e30, 2.0]])).collect()
    assert {r.deviation for r in found if r.vec_id != 1} == {None}
    assert {r.component for r in found} == {1}


def test_equal_variances_still_give_independent_coordinates(spark):
    corners = [[float(a), float(b), float(c)] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    found = whiten(table(spark, corners)).toPandas().pivot(index="vec_id", columns="component", values="whitened")
    assert np.abs(np.cov(found.to_numpy().T, bias=True) - np.eye(3)).max() < 1e-9
