"""Whitened components against a dense eigendecomposition, and the bidiagonal solver on hard matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rowmill.llm import bidiagonal, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string"


def orthogonal(rng, rows, columns):
    return np.linalg.qr(rng.normal(size=(rows, columns)))[0]


def matrices():
    rng = np.random.default_rng(1)
    yield "plain", rng.normal(size=(200, 30))
    yield "falling", rng.normal(size=(200, 30)) * 10.0 ** -np.arange(30)
    yield "few_directions", rng.normal(size=(200, 4)) @ rng.normal(size=(4, 30))
    yield "all_equal", orthogonal(rng, 60, 12) @ orthogonal(rng, 12, 12)
    yield "equal_groups", orthogonal(rng, 60, 9) @ np.diag([3, 3, 3, 2, 2, 2, 1, 1, 1e-6]) @ orthogonal(rng, 9, 9)
    yield "one_column", rng.normal(size=(20, 1))
    yield "zero", np.zeros((5, 5))


@pytest.mark.parametrize("rows", [pytest.param(m, id=n) for n, m in matrices()])
def test_singular_values_and_vectors(rows):
    r = np.linalg.qr(rows, mode="r")
    squares, v = bidiagonal.right_singular(r, r.shape[1])
    size = max(squares[0], 1e-300)
    assert np.allclose(squares / size, np.linalg.svd(r, compute_uv=False) ** 2 / size, atol=1e-13)
    assert np.abs(v.T @ v - np.eye(len(v))).max() < 1e-12
    assert np.abs(r.T @ r @ v - v * squares).max() <= 1e-12 * size


def test_small_singular_values_keep_their_digits():
    a, b = 10.0 ** -np.arange(0, 24, 2), 10.0 ** -np.arange(1, 23, 2)
    exact = math.prod(a.tolist()) ** 2
    assert math.prod(bidiagonal.squared_singular_values(a, b).tolist()) == pytest.approx(exact, rel=1e-12)


def test_components_equal_a_dense_fit(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 20)) * np.linspace(3, 0.5, 20)).astype(np.float32).tolist()
    # A third of the rows repeat one vector; some have no vector or entries that are missing or not finite.
    odd = [None, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]]]
    rows = [(i, v, 0, "x") for i, v in enumerate([*vectors, *[vectors[7]] * 150, *odd])] + [(None, vectors[3], None, None)]
    got = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA)).toPandas()
    usable = np.array([*vectors, *[vectors[7]] * 150, vectors[3]])
    x = np.floor(64 * usable).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, centre = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit, rowvar=False, bias=True))
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    want = (x - centre / n) @ directions / np.sqrt(values)
    got = got.sort_values(["vec_id", "component"], na_position="last")
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(-1, 16)), np.abs(want), atol=1e-8)
    assert (got["deviation"].to_numpy().reshape(-1, 16) == np.square(n * x - centre).sum(axis=1)[:, None]).all()
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-12
    assert np.allclose(got["explained"].to_numpy().reshape(-1, 16), values / np.var(fit, axis=0).sum())


def test_tables_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, ""), (3, None, 0, "")], SCHEMA)
    assert whitening.whitened_components(table).count() == whitening.whitened_components(table.where("false")).count() == 0


def test_lengths_must_agree(spark):
    with pytest.raises(ValueError, match="one length"):
        whitening.whitened_components(spark.createDataFrame([(1, [1.0], 0, ""), (2, [1.0, 2.0], 0, "")], SCHEMA))
