"""Whitening against numpy's own eigenvectors and exact integer sums."""

import numpy as np
import pytest

from fieldflow.llm.whitening import components, polar_factor, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("values", [
    [2.0], [0.0, 0.0, 0.0], [1, 1, 2, 2, 3], np.linspace(0, 4, 33), 10.0 ** np.linspace(-12, 2, 24)])
def test_components_solve_the_matrix(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = components(matrix)
    scale = max(np.abs(matrix).max(), 1)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * scale)


def test_polar_factor_is_the_sign_of_the_matrix():
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(6, 6)))
    assert np.allclose(polar_factor(turn * [5, 1, 1e-6, -1e-3, -2, -9] @ turn.T),
                       turn * [1, 1, 1, -1, -1, -1] @ turn.T, atol=1e-9)


def test_whitened_rows_equal_a_direct_computation(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 8)) * np.arange(1, 9)).astype("float32")
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(i, rows[0][1], "x") for i in range(300, 340)]  # copies count once
    odd = [(900, None, "x"), (901, [], "x"), (902, [None] * 8, "x"), (903, [float("nan")] * 8, "x"),
           (904, [float("inf")] * 8, "x"), (905, [1.0] * 3, "x")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    x = np.floor(vectors.astype("float64") * 256).astype("int64")
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(rows)
    for row in found:
        own = x[row.vec_id if row.vec_id < 300 else 0]
        value, axis = values[-row.component], axes[:, -row.component]
        assert row.n == n and row.deviation == int(((n * own - sums) ** 2).sum())
        assert abs(row.whitened) == pytest.approx(abs((own - sums / n) @ axis) / np.sqrt(value), abs=1e-9)
        assert row.explained == pytest.approx(value / values.sum()) and row.identity_error < 1e-9


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(3)], SCHEMA)
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in whiten(table).collect()] == [
        (1, 0, None, None)] * 6
    assert whiten(table.limit(0)).count() == 0
    assert whiten(table.select("vec_id", "component").selectExpr(
        "vec_id", "CAST(null AS array<float>) AS embedding")).count() == 0
