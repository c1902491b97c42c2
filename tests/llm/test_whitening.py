"""Whitening against a direct eigenvalue solution, on made-up vectors far from the origin."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import whitening as wh
from mercato.llm.spectral import leading_components, polar_factor

VECTORS = "vec_id long, embedding array<double>"


def rotated(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize(
    "values",
    [[3.0], [2.0, 1.0], [5.0, 5.0, 5.0], [9.0, 4.0, 4.0, 4.0, 1e-9], list(np.geomspace(1e6, 1e-6, 40)), [7.0, 1.0, 0.0, 0.0, 0.0, 0.0]],
    ids=["single", "pair", "equal", "cluster", "wide", "low rank"],
)
def test_components_are_eigenvectors(values):
    a = rotated(values)
    found, vectors = leading_components(a, 4)
    assert found == pytest.approx(sorted(values, reverse=True)[:4], abs=1e-13 * max(values) * len(values))
    assert vectors @ vectors.T == pytest.approx(np.eye(len(found)), abs=1e-13)
    assert a @ vectors.T == pytest.approx(vectors.T * found, abs=1e-13 * max(values) * len(values))


def test_components_where_the_first_cut_meets_an_eigenvalue():
    assert leading_components(np.diag([1.0, 3.0, 5.0]), 3)[0] == pytest.approx([5, 3, 1])


def test_polar_factor_of_a_symmetric_matrix_is_its_sign():
    a = rotated([4.0, 1e-8, -1e-3, -2.0])
    values, vectors = np.linalg.eigh(a)
    assert polar_factor(a) == pytest.approx(vectors @ np.diag(np.sign(values)) @ vectors.T, abs=1e-6)


def test_whitened_vectors_match_a_direct_solution(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((700, 12)) @ rng.standard_normal((12, 12)) + 1e5
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], VECTORS).repartition(5)
    model = wh.fit(df, components=5)
    done = df.select("vec_id", wh.whitened(F.col("embedding"), model).alias("w"))
    got = np.array([r.w for r in done.orderBy("vec_id").collect()])
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.abs(got) == pytest.approx(np.abs(wanted), abs=1e-7)
    assert model.explained == pytest.approx(values[::-1][:5] / values.sum())
    assert wh.identity_error(done, "w") < 1e-10


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0, 2.0, 3.0]),
            (7, [1.0, 5.0]), (7, [1.0, 5.0]), (None, [1.0, 9.0])]
    df = spark.createDataFrame(rows, VECTORS).withColumn("w", F.lit("x"))
    kept = wh.usable_vectors(df, "embedding")
    assert sorted((r.vec_id or 0) for r in kept.collect()) == [0, 7, 7]
    model = wh.fit(kept)
    assert model.rows == 3 and len(model.variances) == 1 and abs(model.components[0]).tolist() == [0.0, 1.0]
    assert wh.fit(df.limit(0)) is None
    assert wh.usable_vectors(df.where("vec_id < 6"), "embedding").count() == 0
    alike = wh.fit(kept.where("vec_id = 7"))
    assert alike.rows == 2 and len(alike.variances) == 0
