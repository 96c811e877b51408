"""Whitening against a direct computation on made-up integer vectors."""

import numpy as np
import pytest

from ledgerline.llm.symmetric_eigen import leading_eigenpairs
from ledgerline.llm.whitening import whitened

SCHEMA = "vec_id long, vector array<long>, component int, n long"  # the last two clash with result names


def made_up_vectors(rows=300, dims=7, rank=7):
    rng = np.random.default_rng(2)
    mixed = rng.standard_normal((rows, rank)) @ rng.standard_normal((rank, dims))
    return (1_000_000 + np.floor(64 * mixed)).astype(int)


def run(spark, vectors, **settings):
    rows = [(i, v if v is None else [None if x is None else int(x) for x in v], 0, 0) for i, v in enumerate(vectors)]
    return whitened(spark.createDataFrame(rows, SCHEMA), **settings).toPandas().sort_values(["vec_id", "component"])


def test_components_match_a_direct_computation(spark):
    x = made_up_vectors()
    vectors = [*x, *x[:40], x[0], None, [None, *x[0][1:]], x[0][:3], []]
    found = run(spark, vectors, components=4)
    rows = np.vstack([x, x[:40], x[:1]])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (rows - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert found.vec_id.tolist() == np.repeat(np.arange(341), 4).tolist()
    assert found.component.tolist() == [1, 2, 3, 4] * 341
    assert set(found.n) == {n}
    assert found.deviation.tolist() == np.repeat(((n * rows - sums) ** 2).sum(axis=1), 4).tolist()
    y = found.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(y * np.sign((y * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum())
    assert found.identity_error.max() < 1e-9


def test_directions_without_variance_have_no_component(spark):
    found = run(spark, made_up_vectors(rank=1, dims=2)[:, :1].repeat(3, axis=1))
    assert set(found.component) == {1}
    assert found.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[5, 5]], [[1, 2]] * 30])
def test_nothing_to_whiten_gives_an_empty_result(spark, vectors):
    assert len(run(spark, vectors)) == 0


def test_a_deviation_beyond_a_long_is_null(spark):
    far = [[0, 0], [1, 1], [2**40, 0]]
    found = run(spark, far)
    assert found[found.vec_id == 2].deviation.isna().all()


@pytest.mark.parametrize("kind", ["spread", "equal", "clusters", "zero", "one"])
def test_eigenpairs(kind):
    rng = np.random.default_rng(3)
    basis, _ = np.linalg.qr(rng.standard_normal((40, 40)))
    values = {
        "spread": np.arange(1.0, 41),
        "equal": np.full(40, 3.0),
        "clusters": np.repeat([9.0, 9 + 1e-9, 1, 0], 10),
        "zero": np.zeros(40),
        "one": np.eye(40)[0],
    }[kind]
    matrix = basis * values @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 16)
    assert np.allclose(found, np.sort(values)[::-1][:16], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(16), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
