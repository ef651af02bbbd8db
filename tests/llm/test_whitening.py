"""Whitening against numpy's own eigenvectors, and rows that cannot be used. All vectors are made up for the tests."""

import numpy as np
import pytest

from plotline.llm.whitening import jacobi, pivoted_cholesky, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def test_factor_and_rotations_give_the_eigenvectors():
    points = np.random.default_rng(0).normal(size=(40, 6)) @ np.diag([9, 5, 1, 0.1, 0, 0])
    matrix = points.T @ points
    factor = pivoted_cholesky(matrix)
    assert factor.shape[1] == 4 and np.allclose(factor @ factor.T, matrix)
    values, vectors = jacobi(factor)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[:1:-1])
    assert np.allclose(matrix @ vectors, vectors * values)


def test_whitened_rows_equal_numpy(spark):
    vectors = (np.random.default_rng(1).normal(size=(200, 8)) * np.arange(1, 9)).astype(np.float32)
    vectors = [*vectors, vectors[3], vectors[3], [-0.0] * 8]
    unusable = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0]]
    found = sorted(whiten(table(spark, [*vectors, *unusable]), 4).collect())
    assert [row["vec_id"] for row in found] == list(range(len(vectors)))
    x = np.floor(256 * np.stack(vectors).astype(float))
    fit = np.unique(x, axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(0)) @ components[:, :3:-1] / np.sqrt(values[:3:-1])
    assert np.allclose(np.abs([row["whitened"] for row in found]), np.abs(expected))
    assert found[0]["n"] == len(fit) == 201 and found[0]["identity_error"] < 1e-9
    assert np.allclose(found[0]["explained"], values[:3:-1] / values.sum())
    deviation = ((len(fit) * x - fit.sum(0)) ** 2).sum(1)
    assert [row["deviation"] for row in found] == deviation.astype(int).tolist()


def test_large_entries_stay_exact(spark):
    vectors = [[3e9, 1.0], [-3e9, 2.0], [1e9, 5.0]]
    found = whiten(table(spark, vectors), 2).collect()
    assert found[0]["identity_error"] < 1e-4 and found[0]["deviation"] is None


@pytest.mark.parametrize("vectors, rows", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 3)])
def test_nothing_to_learn_from(spark, vectors, rows):
    found = whiten(table(spark, vectors)).collect()
    assert len(found) == rows and all(row["whitened"] == [] for row in found)
