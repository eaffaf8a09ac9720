"""Components by spectral division against a library solver, and whitening on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm import whitening

VECTORS = "vec_id long, embedding array<float>, component string, n int"


def test_polar_factor_turns_eigenvalues_into_signs():
    draw = np.random.default_rng(1)
    turn = np.linalg.qr(draw.normal(size=(30, 30)))[0]
    values = np.concatenate([np.geomspace(1e-9, 5, 15), -np.geomspace(1e-9, 5, 15)])
    found = whitening.polar_factor(turn * values @ turn.T)
    assert np.abs(found - turn * np.sign(values) @ turn.T).max() < 1e-6
    assert np.abs(found @ found - np.eye(30)).max() < 1e-12


@pytest.mark.parametrize("values", [np.arange(40) + 1.0, np.geomspace(1e-8, 1e4, 40), np.r_[np.zeros(30), 1, 2, 3, 9]])
def test_components_match_a_library_solver(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    a = turn * values @ turn.T
    found, vectors = whitening.components(a, 4)
    want = np.linalg.eigh(a)
    assert np.allclose(found, want[0][::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs(np.einsum("ij,ij->j", vectors, want[1][:, ::-1][:, :4])), 1, atol=1e-12)


@pytest.mark.parametrize("a", [np.eye(5), np.zeros((3, 3)), np.ones((6, 6)), np.array([[0.0, 1], [1, 0]]), np.array([[2.0]])])
def test_equal_eigenvalues_still_give_a_basis(a):
    values, vectors = whitening.components(a, len(a))
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-12)


@pytest.fixture(scope="module")
def given():
    draw = np.random.default_rng(3)
    good = (draw.normal(size=(400, 6)) * [5, 3, 2, 1, 0.5, 0.1]).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(good)]
    rows += [(1000 + k, good[0].tolist()) for k in range(200)]  # a third of the rows is one vector
    odd = [None, [], [1.0] * 5, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    return good, rows, rows + [(2000 + k, v) for k, v in enumerate(odd)]


def test_whitened_vectors(spark, given):
    good, kept, rows = given
    vectors = spark.createDataFrame([(*r, "clash", 1) for r in rows], VECTORS).repartition(4)
    fitted = whitening.fit_list(vectors)
    model = whitening.fit(fitted)
    x = np.floor(256 * good.astype(float)).astype(np.int64)
    assert model.n == 400 and (model.sums == x.sum(axis=0)).all()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert np.allclose(model.explained, values[:4] / values.sum())
    assert whitening.identity_error(fitted, model) < 1e-10
    found = whitening.whiten(vectors, model).toPandas()
    assert sorted(found["vec_id"].unique()) == [k for k, _ in kept] and len(found) == 4 * len(kept)
    deviation = ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    first = found[found["component"] == 1].set_index("vec_id")
    assert (first.loc[range(400), "deviation"] == deviation).all()
    assert first["whitened"].loc[1000] == first["whitened"].loc[0]
    for c in range(4):
        want = (x - x.mean(axis=0)) @ axes[:, c] / np.sqrt(values[c])
        got = found[found["component"] == c + 1].set_index("vec_id")["whitened"].loc[range(400)].to_numpy()
        assert np.allclose(np.abs(got), np.abs(want)) and abs(got @ want) == pytest.approx(np.linalg.norm(got) * np.linalg.norm(want))


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(k, [float(k % 2) * 3e6], "", 0) for k in range(3)]
    vectors = spark.createDataFrame(rows, VECTORS)
    model = whitening.fit(whitening.fit_list(vectors))._replace(n=10**4, sums=np.array([10**4 * 384_000_000]))
    assert [r["deviation"] for r in whitening.whiten(vectors, model).collect()] == [None] * 3


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "", 0)], [(1, None, "", 0)]])
def test_tables_without_variance_have_no_components(spark, rows):
    vectors = spark.createDataFrame(rows, VECTORS)
    fitted = whitening.fit_list(vectors)
    model = whitening.fit(fitted)
    assert whitening.whiten(vectors, model).count() == 0
    assert whitening.identity_error(fitted, model) == 0
